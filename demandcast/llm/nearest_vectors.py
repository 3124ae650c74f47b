"""Exact search for the vectors of highest inner product.

Vectors are cut into segments. The mean and deviation of the segments of two vectors
bound their inner product, at low cost for a few long segments and more closely for many
short ones. Candidates that a bound rules out are dropped level by level, and only the
survivors are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.storage import checkpointed

SEGMENTS = (2, 8, 16)
# Vectors of one side that a task holds at a time, and queries bounded together.
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 16


def _matrix(values: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of long lists, filled up with zeros to ``width``."""
    lists = values.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that their products bound the inner product."""
    parts = vectors.reshape(len(vectors), segments, -1).astype(np.float64)
    scaled = np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1)
    return scaled * np.sqrt(parts.shape[2])


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Yield ``(query_id, ids, products)`` with the ``k`` highest inner products of each query."""
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    slack = 1e-9 * (1.0 + np.abs(levels[0][0]).max(initial=0) * np.abs(levels[0][1]).max(initial=0))
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = slice(at, at + QUERIES_AT_ONCE)
        coarse = levels[0][0][some] @ levels[0][1].T
        coarse[query_ids[some, None] == ids[None, :]] = -np.inf
        probes = np.argpartition(-coarse, min(4 * k, len(ids)) - 1, axis=1)[:, : 4 * k]
        tried = np.einsum("qd,qpd->qp", queries[some], vectors[probes]).astype(np.float64)
        tried[np.take_along_axis(coarse, probes, axis=1) == -np.inf] = -np.inf
        least = -np.sort(-tried, axis=1)[:, min(k, tried.shape[1]) - 1] if tried.shape[1] >= k else np.full(len(tried), -np.inf)
        row, column = np.nonzero((coarse >= least[:, None] - slack * 1e3 - 1e-9 * np.abs(coarse)) & (coarse > -np.inf))
        for of_queries, of_vectors in levels[1:]:
            bound = np.einsum("pd,pd->p", of_queries[some][row], of_vectors[column])
            alive = bound >= least[row] - slack * 1e3 - 1e-9 * np.abs(bound)
            row, column = row[alive], column[alive]
        products = np.einsum("pd,pd->p", queries[some][row], vectors[column])
        for q, query_id in enumerate(query_ids[some]):
            mine = row == q
            found, scores = ids[column[mine]], products[mine]
            best = np.lexsort((found, -scores))[:k]
            yield query_id, found[best], scores[best]


def quantized(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``values``, the components x as floor(256 * x).

    Vectors without an id, null ones and those with a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", values.alias("values"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors for each query.

    ``vectors`` has ``vec_id`` and ``values`` (arrays of longs; missing components of a
    shorter one are zeros). Queries and vectors meet block by block, so a task holds a
    bounded number of both. A query never finds its own id; equal scores go to the smaller
    id. Fewer vectors give fewer ranks. Repeated rows of one id can each take a rank.
    """
    rows = checkpointed(vectors.select("vec_id", "values", is_query.alias("is_query")))
    count = rows.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    blocks, query_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in count)
    own, facing = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.sequence(F.lit(0), F.lit(query_blocks - 1))
    candidates = rows.select("vec_id", "values", own.cast("int").alias("block"), F.explode(facing).alias("query_block"))
    own, facing = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)), F.sequence(F.lit(0), F.lit(blocks - 1))
    queries = rows.filter("is_query").select("vec_id", "values", F.explode(facing).alias("block"), own.cast("int").alias("query_block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        found = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        if asked.num_rows and held.num_rows:
            longest = max(t["values"].combine_chunks().value_lengths().to_numpy().max() for t in (asked, held))
            width = max(1, -(-int(longest) // SEGMENTS[-1])) * SEGMENTS[-1]
            sides = [x for t in (asked, held) for x in (_matrix(t["values"], width), t["vec_id"].to_numpy())]
            for query_id, ids, scores in best_products(*sides, k):
                for column, values in zip(found, (np.full(len(ids), query_id), ids, scores), strict=True):
                    column.append(values)
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in found], names=names)

    cells = ["block", "query_block"]
    found = queries.groupBy(*cells).cogroup(candidates.groupBy(*cells)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
