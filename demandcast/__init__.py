"""demandcast: daily demand forecasting over item-store sales panels, written for Spark.

The library turns a raw, dirty sales feed into a zero-filled daily panel, profiles and
selects the series worth forecasting, enriches them with store, item, promotion and
holiday context, builds lag, rolling-window, year-ago and calendar features, trains tree
models with MLlib, backtests them walk-forward and reports forecast errors.

Every operator is a function from DataFrames to a DataFrame (or a Column builder), so
Catalyst plans the whole chain and the work scales out with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
