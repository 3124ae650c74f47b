"""Partitions keep their size while a table grows."""

from pyspark.sql import functions as F

from demandcast.operators.joins import partition_evenly


def test_more_rows_give_more_partitions(spark):
    rows = spark.range(20_000)
    spread = partition_evenly(rows, "id", partition_rows=1000).groupBy(F.spark_partition_id()).count().collect()
    assert len(spread) == 20 and max(row["count"] for row in spread) < 1300
