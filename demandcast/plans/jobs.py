"""Jobs over a folder of input tables: each takes ``(spark, tables_dir)`` and returns a
DataFrame. Jobs that persist a table write it below the session's shared folder (see
:mod:`demandcast.storage`) and return what they wrote, read back.

The tables are read with fixed schemas from ``{tables_dir}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import calendar_features
from demandcast.operators import metrics as M
from demandcast.operators import profile as P
from demandcast.operators.demand_groups import group_by_demand
from demandcast.operators.encoding import CATEGORY_COLUMNS, fit_target_encoding, ordered_target_encode
from demandcast.operators.enrich import attach_attributes, transactions_change
from demandcast.operators.folds import TEST_START, assign_test_folds, backtest_splits, backtest_splits_with_gap, fold_bounds
from demandcast.operators.holidays import holiday_counts, holiday_distance, holiday_flags, store_holidays
from demandcast.operators.panel import daily_unit_sales, densify, selection_input
from demandcast.operators.selection import (
    sale_gaps,
    select_stable,
    selection_summary,
    series_profile,
    trim_upper_tail,
)
from demandcast.operators.stockouts import likely_stockouts
from demandcast.operators.windows import (
    add_horizon_targets,
    add_lags,
    add_rolling_stats,
    add_year_ago_lags,
    lag_columns,
    rolling_columns,
    series_window,
    year_ago_columns,
)
from demandcast.plans.features import (
    build_script_features,
    dense_selected_panel,
    enrich_panel,
)
from demandcast.sources.feed import current_records, ingest_history, sales_history, validate_feed
from demandcast.sources.tables import read_table
from demandcast.storage import dataset_tag, materialize, shared_path


def output_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job writes table ``name`` for the inputs in ``tables_dir``."""
    return shared_path(spark, "tables", dataset_tag(tables_dir), name)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- feed and history


def ingest_sales_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve re-deliveries and corrections of the feed and write the typed history."""
    return ingest_history(spark, _t(spark, tables_dir, "store_item_sales"), output_path(spark, tables_dir, "sales_history"))


def validate_sales_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine current records lacking a key or value, naming an unknown store or
    repeating a series day; write clean and bad records; return (id, reason)."""
    return validate_feed(
        spark,
        _t(spark, tables_dir, "store_item_sales"),
        _t(spark, tables_dir, "stores"),
        output_path(spark, tables_dir, "clean_sales"),
        output_path(spark, tables_dir, "quarantined_sales"),
    )


def key_multiplicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (item, store, date) key of the feed as delivered, and how many keys have each."""
    return P.key_multiplicity(_t(spark, tables_dir, "store_item_sales"))


def describe_sales_deciles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics and exact deciles of unit sales over the current records."""
    return P.describe(sales_history(_t(spark, tables_dir, "store_item_sales")), "unit_sales")


def null_and_flag_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of NULLs per column and of true flags, for the history, transactions and holidays."""
    history = current_records(_t(spark, tables_dir, "store_item_sales"))
    return P.union_all(
        [
            P.null_and_flag_rates(history, "store_item_sales"),
            P.null_and_flag_rates(_t(spark, tables_dir, "store_transactions"), "store_transactions"),
            P.null_and_flag_rates(_t(spark, tables_dir, "holidays_events"), "holidays_events"),
        ]
    )


def date_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date, distinct dates and rows of every dated table."""
    names = ["store_item_sales", "sells", "store_transactions", "oil_prices", "holidays_events"]
    return P.union_all([P.date_coverage(_t(spark, tables_dir, n).select("date"), n) for n in names])


def cardinalities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of current records, items, stores, series and product families."""
    return P.cardinalities(current_records(_t(spark, tables_dir, "store_item_sales")), _t(spark, tables_dir, "products"))


def approx_sales_deciles_by_family_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of unit sales per product family."""
    return P.approx_deciles_by_family(
        sales_history(_t(spark, tables_dir, "store_item_sales")), _t(spark, tables_dir, "products")
    )


def approx_distinct_series_per_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and approximate distinct items per store."""
    return P.approx_distinct_items_per_store(sales_history(_t(spark, tables_dir, "store_item_sales")))


# ---------------------------------------------------------------- script panel (sells)


def daily_unit_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily total per series and date of ``sells``."""
    return daily_unit_sales(_t(spark, tables_dir, "sells"))


def densify_unit_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled panel of ``sells``: every series on every date present."""
    return densify(_t(spark, tables_dir, "sells"))


def _script_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return densify(_t(spark, tables_dir, "sells"))


def rolling_window_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """abs_change and rolling statistics over 7, 14 and 21 rows of the ``sells`` panel."""
    out = add_rolling_stats(_script_panel(spark, tables_dir))
    return out.select("unit_id", "date", "unit_sales", "abs_change", *rolling_columns("unit_sales"))


def lag_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lags 0..14 and consecutive lag ratios of the ``sells`` panel."""
    return add_lags(_script_panel(spark, tables_dir)).select("unit_id", "date", *lag_columns("unit_sales"))


def year_ago_lags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lags 358..372 rows of the ``sells`` panel."""
    return add_year_ago_lags(_script_panel(spark, tables_dir)).select("unit_id", "date", *year_ago_columns("unit_sales"))


def horizon_targets_job(spark: SparkSession, tables_dir: str, horizons=(7,)) -> DataFrame:
    """The 7-rows-ahead label of every ``sells`` panel row."""
    out = add_horizon_targets(_script_panel(spark, tables_dir), horizons=horizons)
    return out.select("unit_id", "date", "unit_sales", *[f"target_{h:02d}" for h in horizons])


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts and cyclical encodings of every distinct date of ``sells``."""
    dates = _t(spark, tables_dir, "sells").select("date").distinct()
    return dates.select("date", *calendar_features("date"))


def build_script_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 91-column feature table of the training and inference scripts."""
    return build_script_features(_t(spark, tables_dir, "sells"))


def moving_average_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score a 7-row trailing mean as the 7-row-ahead forecast of every series:
    rows scored, WAPE and MAE."""
    panel = densify(_selection_rows(spark, tables_dir).select("unit_id", "date", "unit_sales"))
    spec = series_window()
    frame = spec.rowsBetween(-6, Window.currentRow)
    scored = panel.select(
        F.when(F.count("unit_sales").over(frame) == 7, F.avg("unit_sales").over(frame)).alias("prediction"),
        F.lead("unit_sales", 7).over(spec).alias("target_07"),
    ).where(F.col("prediction").isNotNull() & F.col("target_07").isNotNull())
    return scored.agg(
        F.count(F.lit(1)).alias("rows_scored"), M.wape().alias("wape"), M.mae().alias("mae")
    )


# ---------------------------------------------------------------- selection and panel


def _selection_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current records, materialized once: resolving the feed is the costliest
    shuffle of the whole chain, and profiles read the result more than once."""
    return materialize(spark, selection_input(_t(spark, tables_dir, "store_item_sales")), "selection-input")


def sale_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous sale date and gap in days for every sale day of every series."""
    return sale_gaps(_selection_rows(spark, tables_dir))


def series_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale days, first and last sale, mean gap, presence and recency per series."""
    return series_profile(_selection_rows(spark, tables_dir))


def selection_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many series pass each stability rule and all of them."""
    return selection_summary(series_profile(_selection_rows(spark, tables_dir)))


def series_profile_histograms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-bin histograms of mean gap, presence and recency over the series."""
    return P.histograms(series_profile(_selection_rows(spark, tables_dir)))


def trim_upper_tail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose mean gap lies below the exact 95th percentile of mean gaps."""
    profile = series_profile(_selection_rows(spark, tables_dir))
    return trim_upper_tail(profile.select("unit_id", "mean_gap"), "mean_gap", 0.95)


def select_stable_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stable series, written as a Parquet table and read back."""
    path = output_path(spark, tables_dir, "selected_sales")
    select_stable(_selection_rows(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stable series, materialized once: the panel, its date dictionary and
    the attribute joins all start from them."""
    return materialize(spark, select_stable(_selection_rows(spark, tables_dir)), "selected-sales")


def _dense_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dense_selected_panel(_selected(spark, tables_dir))


def build_dense_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled daily panel of the selected series, written and read back."""
    path = output_path(spark, tables_dir, "dense_panel")
    panel = _dense_panel(spark, tables_dir).drop("onpromotion")
    panel.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def attach_store_item_attributes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product family and class, and store city, state, type and cluster on the panel."""
    panel = attach_attributes(_dense_panel(spark, tables_dir), _t(spark, tables_dir, "products"), _t(spark, tables_dir, "stores"))
    return panel.select("unit_id", "date", "unit_sales", "family", "class", "city", "state", "type", "cluster")


def promotion_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 promotion flag of every panel row."""
    return _dense_panel(spark, tables_dir).select("unit_id", "date", "onpromotion")


def build_enriched_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 93-column feature table of the experiments."""
    selected = _selected(spark, tables_dir)
    return enrich_panel(
        dense_selected_panel(selected),
        _t(spark, tables_dir, "holidays_events"),
        _t(spark, tables_dir, "products"),
        _t(spark, tables_dir, "stores"),
        dates=selected,
    )


def _enriched(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Some columns of the enriched feature table, materialized once for jobs that read
    them repeatedly; Spark computes no feature that is left out."""
    return materialize(spark, build_enriched_features_job(spark, tables_dir).select(*columns), "enriched-features")


# ---------------------------------------------------------------- holidays and context


def store_locale_holidays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed holidays per store and sales date, by the store's own city and state."""
    dates = _t(spark, tables_dir, "store_item_sales").select("date")
    return store_holidays(dates, _t(spark, tables_dir, "stores"), _t(spark, tables_dir, "holidays_events"))


def holiday_flags_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed holidays per distinct sales date, whatever their locale."""
    return holiday_flags(_t(spark, tables_dir, "store_item_sales").select("date"), _t(spark, tables_dir, "holidays_events"))


def holiday_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days to the next and since the last observed holiday, per distinct sales date."""
    return holiday_distance(_t(spark, tables_dir, "store_item_sales").select("date"), _t(spark, tables_dir, "holidays_events"))


def holiday_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed holidays per locale and date."""
    return holiday_counts(_t(spark, tables_dir, "holidays_events"))


def transactions_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's tickets relative to its previous recorded day."""
    return transactions_change(_t(spark, tables_dir, "store_transactions"))


def describe_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket statistics with quartiles, overall and per store."""
    return P.describe_transactions(_t(spark, tables_dir, "store_transactions"))


def _panel_with_flags(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The dense panel and the holiday count of each of its dates (taken from the
    selected rows, which have the same dates, so the panel is not computed twice)."""
    selected = _selected(spark, tables_dir)
    flags = holiday_flags(selected.select("date"), _t(spark, tables_dir, "holidays_events"))
    return dense_selected_panel(selected), flags


def mean_by_holiday_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' mean sales on days with 0, 1, 2 or more holidays."""
    return P.mean_by_holiday_level(*_panel_with_flags(spark, tables_dir))


def _daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per day straight from the selected sales: the panel adds only zeros to them."""
    selected = _selected(spark, tables_dir)
    return P.daily_totals(selected, holiday_flags(selected.select("date"), _t(spark, tables_dir, "holidays_events")))


def daily_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales of the selected series per day, with the holiday count."""
    return _daily_totals(spark, tables_dir)


def monthly_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales of the selected series per calendar month."""
    return P.monthly_totals(_selected(spark, tables_dir))


def oil_sales_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the daily oil price with total daily sales of the selected series."""
    return P.oil_sales_correlation(_daily_totals(spark, tables_dir), _t(spark, tables_dir, "oil_prices"))


def cluster_unit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected series and their stores per store cluster."""
    return P.cluster_unit_counts(_selected(spark, tables_dir), _t(spark, tables_dir, "stores"))


def describe_sales_by_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of panel sales per family, class, state, cluster, promotion and
    holiday count, ranked by median."""
    return P.describe_by_group(_enriched(spark, tables_dir, ["unit_sales", *P.GROUP_COLUMNS]))


# ---------------------------------------------------------------- folds and encodings


def _test_folds(panel: DataFrame) -> DataFrame:
    return assign_test_folds(panel.select("date"), TEST_START)


def assign_test_folds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test dates from the test start, numbered into folds of 92 panel dates (the
    panel's dates are those of the selected rows)."""
    return _test_folds(_selected(spark, tables_dir))


def fold_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates, first and last date of every fold."""
    return fold_bounds(_test_folds(_selected(spark, tables_dir)))


def backtest_splits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled panel rows paired with the folds they train or test."""
    selected = _selected(spark, tables_dir)
    panel = dense_selected_panel(selected)
    labelled = add_horizon_targets(panel, horizons=(7,)).where(F.col("target_07").isNotNull())
    return backtest_splits(labelled.select("unit_id", "date"), _test_folds(selected)).select("unit_id", "date", "fold", "role")


def backtest_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same folds, without training rows whose label is dated in the test block."""
    selected = _selected(spark, tables_dir)
    panel = dense_selected_panel(selected)
    labelled = add_horizon_targets(panel, horizons=(7,)).where(F.col("target_07").isNotNull())
    splits = backtest_splits_with_gap(labelled.select("unit_id", "date"), selected, _test_folds(selected))
    return splits.select("unit_id", "date", "fold", "role")


def group_series_by_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stable series with a similar demand pattern before the test period."""
    panel = dense_selected_panel(_selected(spark, tables_dir))
    return group_by_demand(panel.where(F.col("date") < F.lit(TEST_START)))


def target_encode_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target-encoding lookup of family, city, state and type, fitted before the test start."""
    rows = _enriched(spark, tables_dir, ["date", "unit_sales", *CATEGORY_COLUMNS]).where(F.col("date") < F.lit(TEST_START))
    return fit_target_encoding(rows, CATEGORY_COLUMNS, "unit_sales")


def ordered_target_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-by-row target encoding of family, city, state and type in (unit, date) order."""
    rows = _enriched(spark, tables_dir, ["unit_id", "date", "unit_sales", *CATEGORY_COLUMNS])
    return ordered_target_encode(rows).select("unit_id", "date", *[f"{c}_enc" for c in CATEGORY_COLUMNS])


# ---------------------------------------------------------------- stored forecasts


def _forecast_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "forecast_log")


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.post_process(_forecast_log(spark, tables_dir))


def clip_round_forecasts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecasts clipped at zero and rounded half to even."""
    return _processed(spark, tables_dir).select("unit_id", "date", "model", "target_07", "prediction")


def row_ape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row error of every post-processed stored forecast."""
    return _processed(spark, tables_dir).select("unit_id", "date", "model", "target_07", "prediction", "ape")


def forecast_error_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WAPE, strict median APE and MAE of the raw stored forecasts per model."""
    return M.error_summary(_forecast_log(spark, tables_dir), ["model"])


def ape_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of post-processed row errors per model."""
    return M.ape_distribution(_processed(spark, tables_dir))


def monthly_wape_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WAPE per forecast month and model."""
    return M.monthly_wape(_processed(spark, tables_dir))


def monthly_median_ape_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median row error per forecast month and model."""
    return M.monthly_median_ape(_processed(spark, tables_dir))


def median_monthly_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the medians across months of monthly WAPE and median APE."""
    return M.median_monthly_metrics(_processed(spark, tables_dir))


def forecast_vs_actual_daily_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily actual and post-processed forecast totals per model."""
    return M.daily_totals_by_model(_processed(spark, tables_dir))


def sample_series_forecasts_job(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """All stored forecasts of n series picked reproducibly from a seed."""
    chosen = M.sample_units(_forecast_log(spark, tables_dir), n, seed)
    return chosen.select("unit_id", "date", "model", "target_07", "prediction")


def evaluate_backtests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the models of the stored backtests by MAPE, median APE, WAPE and MAE."""
    return M.model_comparison(_processed(spark, tables_dir))


def forecast_surplus_and_shortage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units that each model's forecasts would have over- and under-supplied per store."""
    return M.surplus_and_shortage(_forecast_log(spark, tables_dir), _t(spark, tables_dir, "products"))


def forecast_accuracy_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the stored forecasts per model and date, against the current sales history."""
    return M.accuracy_by_day(_selection_rows(spark, tables_dir), _t(spark, tables_dir, "forecast_log"))


def find_likely_stockouts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open days on which a stable series sold nothing, and the units that may have been lost."""
    return likely_stockouts(_selected(spark, tables_dir), _t(spark, tables_dir, "store_transactions"))
