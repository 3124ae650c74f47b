"""Composite plans: feature tables, model training and scoring, backtests and the jobs
that run them over a folder of input tables."""
