"""Groups of series with a similar demand pattern over the week and the year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.storage import materialize

PATTERN = 19


def demand_patterns(panel: DataFrame, unit: str = "unit_id", y: str = "unit_sales") -> DataFrame:
    """``pattern`` per series: mean sales on each weekday and in each month, over its mean sales.

    Days or months without rows are 0, and so is the whole pattern of a series that sold nothing.
    """
    day, month = F.dayofweek("date"), F.month("date")
    means = [F.avg(F.when(day == k, F.col(y))) for k in range(1, 8)] + [F.avg(F.when(month == k, F.col(y))) for k in range(1, 13)]
    series = panel.groupBy(unit).agg(F.avg(y).alias("mean"), F.array(*means).alias("means"))
    # Rounded, so that series which differ only in scale have equal patterns.
    share = lambda mean: F.coalesce(F.round(mean / F.when(F.col("mean") != 0, F.col("mean")), 9), F.lit(0.0))
    return series.select(unit, F.transform("means", share).alias("pattern"))


def group_by_demand(panel: DataFrame, groups: int = 17, unit: str = "unit_id", y: str = "unit_sales", seed: int = 42) -> DataFrame:
    """``demand_group`` of every series and the ``distance`` from its pattern to the group's mean.

    Patterns are clustered by k-means until no centre moves. There are at most ``groups``
    groups, and no more than different patterns.
    """
    patterns = demand_patterns(panel, unit, y).withColumn("features", array_to_vector("pattern"))
    patterns = materialize(panel.sparkSession, patterns, "demand-patterns")
    different = patterns.select("pattern").distinct().limit(groups).count()
    if different > 1:
        model = KMeans(k=different, seed=seed, maxIter=300, tol=0.0, initSteps=5, predictionCol="demand_group").fit(patterns)
        placed = materialize(panel.sparkSession, model.transform(patterns).select(unit, "pattern", "demand_group"), "demand-groups")
    else:
        placed = patterns.select(unit, "pattern", F.lit(0).alias("demand_group"))
    centre = F.array(*[F.avg(F.col("pattern")[k]) for k in range(PATTERN)])
    centres = placed.groupBy("demand_group").agg(centre.alias("centre"))
    apart = F.aggregate(F.zip_with("pattern", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, square: total + square)
    return placed.join(F.broadcast(centres), "demand_group").select(unit, "demand_group", F.sqrt(apart).alias("distance"))
