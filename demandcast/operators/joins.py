"""Join and shuffle helpers: broadcast a dimension only after checking its size, and keep partitions small."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) broadcast to every task; larger ones take a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000
# Rows of a partition that one task sorts or aggregates in memory.
PARTITION_ROWS = 500_000


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``dim`` for broadcast when it has at most ``max_rows`` rows.

    The count is one cheap job over the (already pruned) dimension; beyond the bound
    the hint is left off and Spark plans a shuffle join, or AQE broadcasts it if the
    runtime size turns out small.
    """
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim


def partition_evenly(rows: DataFrame, *keys: str, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """Shuffle ``rows`` by ``keys`` into partitions of about ``partition_rows`` rows, or fewer.

    Partitions sized by bytes hold very many rows of a narrow table, and their number would
    not grow with the input. ``rows`` should be cheap to count, such as a stored table.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return rows.repartition(max(least, math.ceil(rows.count() / partition_rows)), *keys)
