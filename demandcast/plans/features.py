"""The two feature tables.

* :func:`build_script_features` - the 91-column table of the training and inference
  scripts: a zero-filled panel of one value column with lags, lag ratios, year-ago lags,
  rolling statistics and calendar features.
* :func:`build_enriched_features` - the 93-column table of the experiments: selected
  series only, with holiday counts, item and store attributes, raw calendar parts, the
  same 72 lag and rolling columns, the promotion flag and holiday distances.

Both are one per-unit shuffle followed by one sorted Window pass; all context joins are
keyed by date or by a small dimension and broadcast after a size check, so they keep
the panel's per-unit partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import CALENDAR_PARTS, calendar_features, calendar_parts
from demandcast.operators.enrich import attach_attributes
from demandcast.operators.holidays import holiday_distance, holiday_flags
from demandcast.operators.panel import densify, selection_input
from demandcast.operators.selection import select_stable
from demandcast.operators.windows import (
    add_horizon_targets,
    lag_columns,
    lag_finish,
    lag_stage,
    rolling_columns,
    rolling_finish,
    rolling_parts,
    rolling_stage,
    year_ago_columns,
    year_ago_stage,
)

SCRIPT_KEYS = ["unit_id", "date"]
ENRICHED_BASE = ["unit_id", "item_nbr", "store_nbr", "date", "unit_sales"]


def series_features(panel: DataFrame, y: str = "unit_sales", unit: str = "unit_id") -> DataFrame:
    """Add the 72 lag and rolling columns (lags and ratios, year-ago lags, abs_change and
    rolling statistics) to a zero-filled panel.

    Every window expression is in one projection, so Spark plans one Window operator
    over one sort of each unit's rows; ratios and quantiles follow in a plain projection.
    """
    staged = panel.select("*", *lag_stage(y, unit), *year_ago_stage(y, unit), *rolling_stage(y, unit))
    staged = rolling_parts(staged, y)
    return staged.select(
        *panel.columns, *lag_finish(y), *[F.col(c) for c in year_ago_columns(y)], *rolling_finish(y)
    )


def series_feature_columns(y: str = "unit_sales") -> list[str]:
    return lag_columns(y) + year_ago_columns(y) + ["abs_change"] + rolling_columns(y)


def build_script_features(sells: DataFrame, y: str = "unit_sales") -> DataFrame:
    """91 columns: unit_id, date, the value, 72 series features, 6 calendar parts and
    10 cyclical encodings. Other input columns are discarded."""
    panel = densify(sells.select("unit_id", "date", y), ["unit_id"], y)
    feats = series_features(panel, y)
    return feats.select(*SCRIPT_KEYS, y, *series_feature_columns(y), *calendar_features("date"))


def script_features_with_target(sells: DataFrame, horizon: int = 7, y: str = "unit_sales") -> DataFrame:
    """The script feature table plus the label ``target_{h:02d}`` in the same Window pass."""
    panel = densify(sells.select("unit_id", "date", y), ["unit_id"], y)
    feats = add_horizon_targets(series_features(panel, y), y, horizons=(horizon,))
    return feats.select(
        *SCRIPT_KEYS, y, *series_feature_columns(y), *calendar_features("date"), f"target_{horizon:02d}"
    )


def selected_sales(feed: DataFrame) -> DataFrame:
    """Sparse rows of the series stable enough to forecast (current records only)."""
    return select_stable(selection_input(feed))


def dense_selected_panel(selected: DataFrame) -> DataFrame:
    """Zero-filled panel of the selected series, with the 0/1 promotion flag."""
    return densify(
        selected.select("unit_id", "item_nbr", "store_nbr", "date", "unit_sales", "onpromotion"),
        ["unit_id", "item_nbr", "store_nbr"],
        "unit_sales",
        flags=("onpromotion",),
    )


def enrich_panel(
    panel: DataFrame,
    holidays: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    dates: DataFrame | None = None,
) -> DataFrame:
    """93 columns over a dense selected panel (with ``onpromotion``); see module doc.

    ``dates`` are the panel's dates; pass the sparse rows the panel was built from to
    derive them without recomputing the panel.
    """
    dates = (dates if dates is not None else panel).select("date").distinct()
    flags = F.broadcast(holiday_flags(dates, holidays))
    distance = F.broadcast(holiday_distance(dates, holidays))
    enriched = attach_attributes(panel.join(flags, "date"), products, stores)
    feats = series_features(enriched)
    return feats.join(distance, "date").select(
        *ENRICHED_BASE,
        "is_holiday",
        "family",
        "class",
        "city",
        "state",
        "type",
        "cluster",
        *calendar_parts("date"),
        *series_feature_columns("unit_sales"),
        "onpromotion",
        "d_to_holiday_future",
        "d_to_holiday_past",
    )


def build_enriched_features(
    feed: DataFrame, holidays: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Selection, densification and enrichment from the raw feed in one plan."""
    selected = selected_sales(feed)
    return enrich_panel(dense_selected_panel(selected), holidays, products, stores, dates=selected)


ENRICHED_DROP = ["unit_id", "item_nbr", "store_nbr", "date", "unit_sales", "cluster"]
SCRIPT_DROP = ["unit_id", "date", *CALENDAR_PARTS]
