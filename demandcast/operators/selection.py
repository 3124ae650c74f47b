"""Series profiling and the selection of series stable enough to forecast.

A series is kept when its sales are regular (mean gap between sale days at most 2
days), dense (present on more than 90% of the observed dates) and recent (last sale
less than 91 days before the latest date). All measures come from one aggregation per
unit on the sparse rows; the two global scalars (number of observed dates, latest date)
come from one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_MEAN_GAP = 2.0
MIN_PRESENCE = 0.9
MAX_RECENCY = 91


def global_dates(rows: DataFrame) -> tuple[int, object]:
    """Number of distinct dates and the latest date of ``rows``."""
    r = rows.agg(F.count_distinct("date").alias("n"), F.max("date").alias("m")).first()
    return int(r["n"]), r["m"]


def series_profile(rows: DataFrame, unit: str = "unit_id") -> DataFrame:
    """Per unit: sale_days, first_date, last_date, mean_gap, presence and recency.

    ``mean_gap`` = (last - first) / (sale_days - 1) days, NULL for a single sale day; it
    equals the mean of the gaps between consecutive sale days without sorting them.
    """
    n_dates, last_date = global_dates(rows)
    per_unit = rows.groupBy(unit).agg(
        F.count_distinct("date").alias("sale_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_unit.select(
        unit,
        "sale_days",
        "first_date",
        "last_date",
        F.when(
            F.col("sale_days") > 1,
            F.datediff("last_date", "first_date") / (F.col("sale_days") - 1),
        )
        .cast("double")
        .alias("mean_gap"),
        (F.col("sale_days") / F.lit(n_dates)).cast("double").alias("presence"),
        F.datediff(F.lit(last_date), F.col("last_date")).cast("int").alias("recency"),
    )


def stability_flags(
    profile: DataFrame,
    max_gap: float = MAX_MEAN_GAP,
    min_presence: float = MIN_PRESENCE,
    max_recency: int = MAX_RECENCY,
) -> DataFrame:
    """Add boolean ``regular``, ``dense``, ``recent`` and ``selected``; a missing gap fails."""
    regular = F.coalesce(F.col("mean_gap") <= max_gap, F.lit(False))
    dense = F.col("presence") > min_presence
    recent = F.col("recency") < max_recency
    return profile.select(
        "*",
        regular.alias("regular"),
        dense.alias("dense"),
        recent.alias("recent"),
        (regular & dense & recent).alias("selected"),
    )


def select_stable(
    rows: DataFrame,
    unit: str = "unit_id",
    max_gap: float = MAX_MEAN_GAP,
    min_presence: float = MIN_PRESENCE,
    max_recency: int = MAX_RECENCY,
) -> DataFrame:
    """Rows of the units that pass all three stability rules.

    The rows are shuffled once by unit; the profile aggregate and the semi join back to
    the rows then reuse that partitioning, so no further exchange is planned.
    """
    by_unit = rows.repartition(unit)
    kept = stability_flags(series_profile(by_unit, unit), max_gap, min_presence, max_recency).where("selected")
    return by_unit.join(kept.select(unit), unit, "left_semi")


def selection_summary(profile: DataFrame, **thresholds) -> DataFrame:
    """One row: units, how many pass each rule and all of them, and the dense share."""
    flags = stability_flags(profile, **thresholds)

    def n(c: str):
        return F.sum(F.col(c).cast("long"))

    return flags.agg(
        F.count(F.lit(1)).alias("units"),
        F.coalesce(n("regular"), F.lit(0)).alias("regular"),
        F.coalesce(n("dense"), F.lit(0)).alias("dense"),
        F.coalesce(n("recent"), F.lit(0)).alias("recent"),
        F.coalesce(n("selected"), F.lit(0)).alias("selected"),
    ).select("*", F.try_divide(F.col("dense"), F.col("units")).cast("double").alias("dense_share"))


def sale_gaps(rows: DataFrame, unit: str = "unit_id") -> DataFrame:
    """Per distinct unit and sale date: the previous sale date and the gap in days."""
    days = rows.select(unit, "date").distinct()
    prev = F.lag("date").over(Window.partitionBy(unit).orderBy("date"))
    return days.select(unit, "date", prev.alias("previous_sell")).select(
        unit, "date", "previous_sell", F.datediff("date", "previous_sell").cast("int").alias("date_delta")
    )


def trim_upper_tail(values: DataFrame, column: str, quantile: float = 0.95) -> DataFrame:
    """Rows whose ``column`` lies strictly below its exact, interpolated ``quantile``.

    The threshold is one exact ``percentile`` aggregate (a scalar); NULL values are skipped.
    """
    present = values.where(F.col(column).isNotNull())
    threshold = present.agg(F.percentile(column, quantile).alias("t")).first()["t"]
    if threshold is None:
        return present.where(F.lit(False))
    return present.where(F.col(column) < F.lit(threshold))
