"""Running totals over a whole sorted table, without gathering it in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.operators.joins import broadcast_if_small
from demandcast.storage import checkpointed


def running_totals(rows: DataFrame, order_by: list[Column], values: list[str], key: str | None = None) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over all earlier rows (of the same ``key``).

    Rows are range-sorted by ``key`` and ``order_by``. Each partition sums its own rows,
    and the totals of the partitions before it are added afterwards, so the only thing
    that meets in one task is one row per partition and key. A key that holds most rows
    spans many partitions. ``values`` and ``key`` are non-null long columns. Equal rows
    may stand in either order. An empty table stays empty.
    """
    order = ([F.col(key)] if key else []) + order_by
    added = ["_part"] + [f"{v}_before" for v in values]
    schema = T.StructType(rows.schema.fields + [T.StructField(c, T.LongType(), False) for c in added])

    def within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last_key, carried = None, dict.fromkeys(values, 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy() if key else np.zeros(batch.num_rows, dtype=np.int64)
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
            columns = [pa.array(np.full(batch.num_rows, part, dtype=np.int64))]
            for v in values:
                value = batch.column(v).to_numpy()
                before = np.cumsum(value) - value
                offset = -before[starts]
                if keys[0] == last_key:
                    offset[0] += carried[v]
                before = before + offset[run]
                carried[v] = int(before[-1] + value[-1])
                columns.append(pa.array(before))
            last_key = keys[-1]
            yield pa.RecordBatch.from_arrays(batch.columns + columns, names=batch.schema.names + added)

    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    local = checkpointed(sorted_rows.mapInArrow(within_partition, schema))
    group = [key] if key else []
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = local.groupBy("_part", *group).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    offsets = totals.select(
        "_part", *group, *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values]
    )
    sums = {f"{v}_before": F.col(f"{v}_before") + F.col(f"_{v}") for v in values}
    few = broadcast_if_small(offsets) if key else F.broadcast(offsets)
    return local.join(few, ["_part", *group]).withColumns(sums).select(*rows.columns, *sums)
