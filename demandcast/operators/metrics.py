"""Forecast post-processing and error metrics.

Every metric is an aggregate over a (actual, prediction) pair of columns, grouped by any
keys, so per-model, per-month and per-day reports are single aggregations with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.forecast import clip_round, row_ape, strict_ape
from demandcast.functions.stats import DECILES, describe_columns
from demandcast.operators.joins import broadcast_if_small
from demandcast.operators.panel import daily_unit_sales
from demandcast.operators.percentiles import with_percentiles


def post_process(forecasts: DataFrame, actual: str = "target_07", prediction: str = "prediction") -> DataFrame:
    """Clip and round the prediction and add the row error ``ape`` (0/0 -> 0, x/0 -> 1)."""
    return forecasts.withColumn(prediction, clip_round(prediction)).withColumn("ape", row_ape(actual, prediction))


def wape(actual: str = "target_07", prediction: str = "prediction") -> Column:
    """sum |a - p| / sum a; NULL when sum a is 0 (the denominator keeps its sign)."""
    a, p = F.col(actual), F.col(prediction)
    return F.try_divide(F.sum(F.abs(a - p)), F.sum(a))


def mae(actual: str = "target_07", prediction: str = "prediction") -> Column:
    a, p = F.col(actual), F.col(prediction)
    return F.avg(F.abs(a - p))


def strict_median_ape(actual: str = "target_07", prediction: str = "prediction") -> Column:
    """Median of unpatched |a - p| / a: x/0 counts as +infinity, and one 0/0 makes it NULL."""
    a, p = F.col(actual), F.col(prediction)
    undefined = F.max(((a == 0) & (p == 0)).cast("int"))
    return F.when(undefined == 1, F.lit(None).cast("double")).otherwise(F.median(strict_ape(a, p)))


def error_summary(forecasts: DataFrame, keys: list[str], actual: str = "target_07", prediction: str = "prediction") -> DataFrame:
    """WAPE, strict median APE and MAE of raw forecasts per ``keys``.

    The median follows the rules of :func:`strict_median_ape`, over many tasks.
    """
    a, p = F.col(actual), F.col(prediction)
    summary = forecasts.groupBy(*keys).agg(
        wape(actual, prediction).alias("wape"),
        F.coalesce(F.max((a == 0) & (p == 0)), F.lit(False)).alias("_undefined"),
        mae(actual, prediction).alias("mae"),
    )
    median = F.when(~F.col("_undefined"), F.col("_percentiles")[0]).alias("median_ape")
    return with_percentiles(summary, forecasts, keys, strict_ape(a, p), [0.5]).select(*keys, "wape", median, "mae")


def model_comparison(processed: DataFrame, actual: str = "target_07", prediction: str = "prediction") -> DataFrame:
    """Per model, on post-processed rows: rows, MAPE, median APE, WAPE and MAE."""
    summary = processed.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("ape").alias("mape"),
        wape(actual, prediction).alias("wape"),
        mae(actual, prediction).alias("mae"),
    )
    median = F.col("_percentiles")[0].alias("median_ape")
    return with_percentiles(summary, processed, ["model"], F.col("ape"), [0.5]).select("model", "rows", "mape", median, "wape", "mae")


def ape_distribution(processed: DataFrame) -> DataFrame:
    """Per model: count, mean (MAPE), std, min, exact deciles and max of the row errors."""
    summary = processed.groupBy("model").agg(
        F.count("ape").alias("count"), F.avg("ape").alias("mean"), F.stddev_samp("ape").alias("std"), F.min("ape").alias("min"), F.max("ape").alias("max")
    )
    found = with_percentiles(summary, processed, ["model"], F.col("ape"), DECILES).withColumnRenamed("_percentiles", "_q")
    return found.select("model", *describe_columns(DECILES))


def monthly_wape(processed: DataFrame, actual: str = "target_07", prediction: str = "prediction") -> DataFrame:
    """WAPE per forecast month (1-12, pooled across years) and model."""
    return processed.groupBy(F.month("date").alias("month"), "model").agg(
        F.count(F.lit(1)).alias("rows"), wape(actual, prediction).alias("wape")
    )


def _monthly(processed: DataFrame) -> DataFrame:
    """Per forecast month and model: rows, WAPE and median row error."""
    dated = processed.withColumn("month", F.month("date"))
    summary = dated.groupBy("month", "model").agg(F.count(F.lit(1)).alias("rows"), wape().alias("wape"))
    found = with_percentiles(summary, dated, ["month", "model"], F.col("ape"), [0.5])
    return found.select("month", "model", "rows", "wape", F.col("_percentiles")[0].alias("median_ape"))


def monthly_median_ape(processed: DataFrame) -> DataFrame:
    """Median row error per forecast month and model."""
    return _monthly(processed).drop("wape")


def median_monthly_metrics(processed: DataFrame) -> DataFrame:
    """Per model: months present, the median of monthly WAPE (NULLs skipped) and of
    monthly median APE, over at most twelve months."""
    return _monthly(processed).groupBy("model").agg(
        F.count(F.lit(1)).alias("months"),
        F.median("wape").alias("median_wape"),
        F.median("median_ape").alias("median_median_ape"),
    )


def daily_totals_by_model(processed: DataFrame, actual: str = "target_07", prediction: str = "prediction") -> DataFrame:
    """Per date and model: rows, total actual and total post-processed forecast."""
    return processed.groupBy("date", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(actual).alias("actual_total"),
        F.sum(prediction).alias("forecast_total"),
    )


def sample_units(forecasts: DataFrame, n: int = 5, seed: int = 42, unit: str = "unit_id") -> DataFrame:
    """All rows of ``n`` units picked at random but reproducibly from ``seed``.

    Units are ranked by a hash of the seed and the unit key, so every unit can be
    chosen and the same seed and data give the same choice. The top-n is a partial
    top-k per task, and the chosen keys (n rows) are broadcast into a semi join.
    """
    units = forecasts.select(unit).where(F.col(unit).isNotNull()).distinct()
    ranked = units.orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col(unit))), F.col(unit))
    chosen = ranked.limit(n)
    return forecasts.join(F.broadcast(chosen), unit, "left_semi")


def surplus_and_shortage(forecasts: DataFrame, products: DataFrame, actual: str = "target_07") -> DataFrame:
    """Units over- and under-supplied per model, store and perishability, had every forecast been ordered.

    Equal rows count once. Items missing from ``products`` form groups with a null ``perishable``.
    """
    parts = F.split("unit_id", "_")
    ordered = forecasts.distinct().select(
        "model",
        parts[1].cast("long").alias("store_nbr"),
        parts[0].cast("long").alias("item_nbr"),
        F.col(actual).alias("a"),
        clip_round("prediction").alias("p"),
    )
    known = ordered.join(broadcast_if_small(products.select("item_nbr", "perishable")), "item_nbr", "left")
    over = F.col("p") - F.col("a")
    return known.groupBy("model", "store_nbr", "perishable").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.sum("a").alias("actual_units"),
        F.sum(F.greatest(over, F.lit(0.0))).alias("surplus_units"),
        F.sum(F.greatest(-over, F.lit(0.0))).alias("shortage_units"),
    )


def accuracy_by_day(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Accuracy of stored forecasts per model and date, against the sales known by now.

    Forecasts equal in every column count once, and only for dates on which ``sales`` has
    any row; a series without sales on such a date sold 0. Only sales of forecast dates are
    summed. Both lists of dates have at most one row per calendar day, so they are broadcast.
    """
    relevant = sales.join(F.broadcast(forecasts.select("date").distinct()), "date", "left_semi")
    log = forecasts.distinct().join(F.broadcast(relevant.select("date").distinct()), "date", "left_semi")
    compared = log.join(daily_unit_sales(relevant.select("unit_id", "date", F.col("unit_sales").alias("a")), value="a"), ["unit_id", "date"], "left")
    return compared.select("model", "date", F.coalesce("a", F.lit(0.0)).alias("a"), clip_round("prediction").alias("p")).groupBy("model", "date").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.sum("a").alias("actual_units"),
        F.sum("p").alias("forecast_units"),
        wape("a", "p").alias("wape"),
    )
