"""Days on which a store was open but a regularly selling series sold nothing.

Stock levels are unknown, so these runs of days are the likely stockouts. The work grows
with the sold days, not with series times dates: every sold day looks up its store's
calendar, which counts the open days up to each date, and the run after it follows from
two of these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.operators.joins import broadcast_if_small

USUAL_DAYS = 7


def store_calendar(sold: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per store and date on which it was open or sold something.

    ``open_before`` and ``open_through`` count the store's open days before the date and up
    to it, ``open_days`` all of them; ``previous_open``, ``next_open`` and ``last_open`` are dates.
    """
    opened = transactions.select("store_nbr", "date", F.lit(1).alias("open"))
    days = opened.unionByName(sold.select("store_nbr", "date", F.lit(0).alias("open"))).groupBy("store_nbr", "date").agg(F.max("open").alias("open"))
    store, by_date = Window.partitionBy("store_nbr"), Window.partitionBy("store_nbr").orderBy("date")
    through, earlier, later = (
        by_date.rowsBetween(start, end)
        for start, end in ((Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing))
    )
    open_date = F.when(F.col("open") == 1, F.col("date"))
    return days.select(
        "store_nbr",
        "date",
        (F.sum("open").over(through) - F.col("open")).alias("open_before"),
        F.sum("open").over(through).alias("open_through"),
        F.sum("open").over(store).alias("open_days"),
        F.max(open_date).over(earlier).alias("previous_open"),
        F.min(open_date).over(later).alias("next_open"),
        F.max(open_date).over(store).alias("last_open"),
    )


def likely_stockouts(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Runs of open days without a sale, one row per run, after each series' first sale.

    ``sales`` holds ``unit_id``, ``item_nbr``, ``store_nbr``, ``date`` and ``unit_sales``;
    ``transactions`` has a row for every day on which a store was open. A day is sold if its
    sales sum to more than 0. Closed days neither count nor end a run. ``usual_units`` is the
    mean of the last 7 sold days before the run, ``lost_units`` that times the run's open days.
    """
    daily = sales.groupBy("unit_id", "item_nbr", "store_nbr", "date").agg(F.sum("unit_sales").alias("units")).where("units > 0")
    calendar = broadcast_if_small(store_calendar(sales, transactions))
    by_date = Window.partitionBy("unit_id").orderBy("date")
    runs = daily.join(calendar, ["store_nbr", "date"]).select(
        "unit_id",
        "item_nbr",
        "store_nbr",
        F.col("next_open").alias("first_date"),
        F.coalesce(F.lead("previous_open").over(by_date), F.col("last_open")).alias("last_date"),
        (F.coalesce(F.lead("open_before").over(by_date), F.col("open_days")) - F.col("open_through")).alias("open_days"),
        F.lead("date").over(by_date).isNull().alias("ongoing"),
        F.avg("units").over(by_date.rowsBetween(1 - USUAL_DAYS, 0)).alias("usual_units"),
    )
    return runs.where("open_days > 0").withColumn("lost_units", F.col("open_days") * F.col("usual_units"))
