"""DataFrame operators of the forecasting jobs: panel building, windows, selection,
enrichment, folds, encodings, metrics and profiles."""
