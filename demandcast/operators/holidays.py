"""Holiday context per sales date.

Holidays are counted and located on *distinct dates*, a table with at most one row per
calendar day, and the results are joined back to the panel by date. Transferred
holidays (moved to another date) do not count on their original date; their
``Transfer`` row counts on the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def observed_holidays(holidays: DataFrame) -> DataFrame:
    """Holiday and event rows that were not moved away, of every type and locale."""
    return holidays.where(~F.col("transferred"))


def holiday_counts(holidays: DataFrame) -> DataFrame:
    """Observed holidays per locale and date, with the calendar year."""
    return (
        observed_holidays(holidays)
        .groupBy("locale_name", "date")
        .agg(F.count(F.lit(1)).alias("holidays"))
        .select("locale_name", "date", F.year("date").alias("year"), "holidays")
    )


def holiday_flags(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """``is_holiday`` per distinct date of ``dates``: observed holiday rows on that date,
    whatever their locale (two locales give 2), 0 when none. One row per date."""
    per_date = observed_holidays(holidays).groupBy("date").agg(F.count(F.lit(1)).alias("is_holiday"))
    return (
        dates.select("date")
        .distinct()
        .join(per_date, "date", "left")
        .select("date", F.coalesce(F.col("is_holiday"), F.lit(0)).cast("long").alias("is_holiday"))
    )


def holiday_distance(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Days to the nearest observed holiday on or after each date (``d_to_holiday_future``)
    and since the nearest one on or before it (``d_to_holiday_past``); 0 on a holiday,
    NULL when there is none on that side.

    Sales dates and holiday dates are stacked into one date-ordered table; a running
    ``last(..., ignorenulls)`` in each direction finds the neighbour, an as-of join in
    both directions. The frame runs over distinct dates only (one row per calendar day).
    """
    sale_days = dates.select("date").distinct().select("date", F.lit(None).cast("date").alias("_holiday"), F.lit(1).alias("_is_sale"))
    hol_days = (
        observed_holidays(holidays)
        .select("date")
        .distinct()
        .select("date", F.col("date").alias("_holiday"), F.lit(0).alias("_is_sale"))
    )
    stacked = sale_days.unionByName(hol_days)
    past = Window.orderBy(F.col("date").asc(), F.col("_is_sale").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    future = Window.orderBy(F.col("date").desc(), F.col("_is_sale").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    located = stacked.select(
        "date",
        "_is_sale",
        F.last("_holiday", ignorenulls=True).over(past).alias("_prev"),
        F.last("_holiday", ignorenulls=True).over(future).alias("_next"),
    )
    return located.where(F.col("_is_sale") == 1).select(
        "date",
        F.datediff("_next", "date").cast("int").alias("d_to_holiday_future"),
        F.datediff("date", "_prev").cast("int").alias("d_to_holiday_past"),
    )


def store_holidays(dates: DataFrame, stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """``is_holiday`` per store and distinct date: observed holidays that apply to the store.

    National ones apply everywhere, regional ones in the state and local ones in the city
    of that name, whatever the case and the spaces around it. Each store's few places meet
    the holidays by name; the calendar is spread over the stores without their sales.
    """
    name = lambda column: F.lower(F.trim(column))
    per_place = (
        observed_holidays(holidays)
        .select("date", "locale", F.when(F.col("locale") == "National", "").otherwise(name(F.col("locale_name"))).alias("place"))
        .groupBy("date", "locale", "place")
        .agg(F.count(F.lit(1)).alias("holidays"))
    )
    places = {"National": F.lit(""), "Regional": name(F.col("state")), "Local": name(F.col("city"))}
    pairs = F.array(*[F.struct(F.lit(locale).alias("locale"), place.alias("place")) for locale, place in places.items()])
    applying = stores.select("store_nbr", F.inline(pairs)).join(per_place, ["locale", "place"])
    counts = applying.groupBy("store_nbr", "date").agg(F.sum("holidays").alias("is_holiday"))
    days = dates.select("date").distinct()
    first, last = days.agg(F.min("date"), F.max("date")).first()
    calendar = stores.select("store_nbr", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date"))
    grid = calendar.join(F.broadcast(days), "date", "left_semi")
    return grid.join(counts, ["store_nbr", "date"], "left").select(
        "store_nbr", "date", F.coalesce("is_holiday", F.lit(0)).cast("long").alias("is_holiday")
    )
