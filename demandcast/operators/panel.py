"""From sparse sales rows to the zero-filled daily panel.

The panel has one row per series ("unit") and per date *observed in the input*: a date on
which nothing sold stays absent, and a unit gets zeros before its first and after its
last sale. Lags and windows downstream count panel rows, not calendar days.

Plan shape: the sparse rows are shuffled once, by unit. The zero rows of the grid are
generated inside the same partitions (each unit explodes the index of observed dates and
looks the date up in a broadcast date dictionary, an equi-join), so the daily sum and
every later window over the unit reuse that single partitioning. The date dictionary
holds one row per observed calendar day, so it stays small however many series and
records there are, and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.keys import unit_key
from demandcast.sources.feed import current_records

def selection_input(feed: DataFrame) -> DataFrame:
    """Sales rows used to pick and model series: current records with an item and a
    non-negative value (returns dropped, zeros kept), keyed by ``unit_id``."""
    rows = current_records(feed).where(
        F.col("item_nbr").isNotNull() & F.col("unit_sales").isNotNull() & (F.col("unit_sales") >= 0)
    )
    return rows.select(
        unit_key().alias("unit_id"), "item_nbr", "store_nbr", "date", "unit_sales", "onpromotion"
    )


def daily_unit_sales(sales: DataFrame, unit: str = "unit_id", value: str = "unit_sales") -> DataFrame:
    """One row per unit and date: the sum of that day's values, nulls ignored (0 when all
    are null). Rows without a unit are dropped."""
    return (
        sales.where(F.col(unit).isNotNull())
        .groupBy(unit, "date")
        .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(value))
    )


def panel_partitions(spark) -> int:
    """Number of per-unit partitions of the panel: the session's shuffle partition count.

    The panel is small in bytes but costly per row (dozens of window features), so the
    count is fixed rather than left to adaptive coalescing, which sizes partitions by
    bytes and would squeeze a modest panel into a single task.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def date_dictionary(sales: DataFrame) -> DataFrame:
    """Distinct observed dates numbered 1..n in ascending order, each row carrying n.

    It holds at most one row per calendar day of the history (a bound that does not
    grow with the number of series or records), so it is always broadcast. The
    numbering window has no partition key, but it runs on these distinct dates only.
    """
    dates = sales.select("date").where(F.col("date").isNotNull()).distinct()
    numbered = dates.select(
        "date",
        F.row_number().over(Window.orderBy("date")).alias("_date_idx"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n_dates"),
    )
    return F.broadcast(numbered)


def densify(
    sales: DataFrame,
    unit_cols: list[str] | None = None,
    value: str = "unit_sales",
    flags: tuple[str, ...] = (),
) -> DataFrame:
    """Zero-filled panel: every unit on every date present in ``sales``, summing duplicates.

    ``unit_cols`` names the unit key first and then any columns constant per unit (such
    as ``item_nbr`` and ``store_nbr``), which are carried along. Each boolean column in
    ``flags`` becomes a 0/1 integer: 1 when any of the day's rows is true, 0 when they
    are false or NULL and on zero-filled days.

    The sparse rows are shuffled once, by unit. Each unit's daily rows are numbered by
    the index of their date among all observed dates; every row then emits itself and
    the zero rows of the dates missing since the unit's previous row (the last row also
    those up to the final date). No grid is joined or unioned, so the result stays
    hash-partitioned by the unit key, ready for per-unit windows without another shuffle.
    """
    unit_cols = unit_cols or ["unit_id"]
    unit = unit_cols[0]
    rows = sales.where(F.col(unit).isNotNull()).select(*unit_cols, "date", value, *flags)
    dates = date_dictionary(rows)
    flag_aggs = [F.max(F.coalesce(F.col(f), F.lit(False)).cast("int")).alias(f) for f in flags]
    daily = (
        rows.repartition(panel_partitions(sales.sparkSession), unit)
        .groupBy(*unit_cols, "date")
        .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(value), *flag_aggs)
        .join(dates, "date")
    )
    in_unit = Window.partitionBy(unit).orderBy("_date_idx")
    first_idx = F.coalesce(F.lag("_date_idx").over(in_unit), F.lit(0)) + 1
    last_idx = F.when(F.lead("_date_idx").over(in_unit).isNull(), F.col("_n_dates")).otherwise(
        F.col("_date_idx")
    )
    bounded = daily.select(
        *unit_cols,
        "_date_idx",
        F.col(value).alias("_value"),
        *[F.col(f).alias(f"_flag_{f}") for f in flags],
        first_idx.alias("_first_idx"),
        last_idx.alias("_last_idx"),
    )
    filled = bounded.select(
        *unit_cols,
        F.col("_date_idx").alias("_sale_idx"),
        "_value",
        *[f"_flag_{f}" for f in flags],
        F.explode(F.sequence("_first_idx", "_last_idx")).alias("_date_idx"),
    )
    on_sale_day = F.col("_date_idx") == F.col("_sale_idx")
    return filled.join(dates, "_date_idx").select(
        *unit_cols,
        "date",
        F.when(on_sale_day, F.col("_value")).otherwise(F.lit(0.0)).alias(value),
        *[F.when(on_sale_day, F.col(f"_flag_{f}")).otherwise(F.lit(0)).alias(f) for f in flags],
    )
