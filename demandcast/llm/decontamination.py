"""Find benchmark items that stand in documents, changed words included.

Texts are compared as words. An item that may have ``e`` edits is cut into ``e + 1`` runs
of words. Each edit can spoil one run at most, so one of them stands unchanged in every
document that holds the item. Wherever a run is met, the exact edit distance between the
item and the text around it decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.joins import broadcast_if_small
from demandcast.storage import checkpointed

# Word edits allowed, as a share of the item's words.
TOLERANCE = 0.2
# Items that one pass over the documents looks for.
ITEMS_AT_ONCE = 20_000
WORD = re.compile(r"\w+")
# Words of a run that are compared at most; the edit distance decides on the rest.
LONGEST_RUN = 8
# Bits of a run's hash that are looked up before the whole hash is.
MARKED_BITS = 22


def run_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words that begins at ``starts``."""
    value = np.zeros(len(starts), dtype=np.uint64)
    for k in range(size):
        value = (value ^ words[starts + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
    return value


def passage_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some passage of ``text``; the word 0 equals none."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for word in item:
        changed = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.concatenate([[row[0] + 1], changed])
        row = np.minimum.accumulate(row - places) + places
    return int(row.min())


class Benchmark:
    """Items ready to be found: their words as codes from 1, and the hashes of their runs."""

    def __init__(self, items: list[tuple[int, str]], tolerance: float):
        texts = [(item_id, WORD.findall(text.lower())) for item_id, text in items]
        texts = [(item_id, words) for item_id, words in texts if words]
        self.codes = {word: code for code, word in enumerate(dict.fromkeys(w for _, words in texts for w in words), 1)}
        self.ids = [item_id for item_id, _ in texts]
        self.items = [np.array([self.codes[w] for w in words]) for _, words in texts]
        self.spare = [min(int(tolerance * len(words)), len(words) - 1) for words in self.items]
        by_size = defaultdict(list)
        for number, (words, spare) in enumerate(zip(self.items, self.spare, strict=True)):
            size = min(LONGEST_RUN, len(words) // (spare + 1))
            by_size[size] += [(number, k * len(words) // (spare + 1)) for k in range(spare + 1)]
        self.tables = []
        for size, runs in sorted(by_size.items()):
            of, places = np.array(runs).T
            value = run_hashes(np.concatenate([self.items[i][k : k + size] for i, k in runs]), np.arange(len(runs)) * size, size)
            order, marked = np.argsort(value, kind="stable"), np.zeros(1 << MARKED_BITS, dtype=bool)
            marked[value & np.uint64(len(marked) - 1)] = True
            self.tables.append((size, marked, value[order], of[order], places[order]))

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Rows of an item's number, the place in ``words`` where it would begin, and the place where a run of it stands."""
        known, found = np.concatenate([[0], np.cumsum(words > 0)]), [np.zeros((0, 3), dtype=np.int64)]
        for size, marked, values, of, places in self.tables:
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            value = run_hashes(words, starts, size)
            maybe = marked[value & np.uint64(len(marked) - 1)]
            starts, value = starts[maybe], value[maybe]
            low, high = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
            times = high - low
            if times.any():
                match = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
                met = np.repeat(starts, times)
                found.append(np.stack([of[match], met - places[match], met], axis=1))
        return np.concatenate(found)


def find_items(docs: DataFrame, benchmark: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Items found in whole texts: ``doc_id``, ``item_id`` and the fewest ``edits`` in words.

    An item counts as found if at most ``tolerance`` of its words were changed, dropped or
    added. Case, punctuation and white space don't matter. Null or empty texts and items
    without words match nothing. Items are read a bounded number at a time, each with one
    pass over the documents. Rows with the same id give one row per item.
    """
    spark = docs.sparkSession
    items = ((row["item_id"], row["text"]) for row in benchmark.filter("text is not null").select("item_id", "text").toLocalIterator())
    texts = docs.filter("text is not null").select("doc_id", "text")
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, edits int"
    found = spark.createDataFrame([], kinds)
    while some := list(islice(items, ITEMS_AT_ONCE)):
        found = found.union(texts.mapInArrow(_finder(spark.sparkContext.broadcast(Benchmark(some, tolerance))), kinds))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = shared.value
        code = benchmark.codes.get
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                joined, ends = [], []
                for text in batch.column("text").to_pylist():
                    joined += [code(word, 0) for word in WORD.findall(text.lower())]
                    ends.append(len(joined))
                    joined.append(0)  # no run reaches into the next text
                words, ends = np.array(joined, dtype=np.int64), np.array(ends)
                rows = []
                met = benchmark.candidates(words)
                met[:, 2] = np.searchsorted(ends, met[:, 2], "right")
                for number, start, doc in np.unique(met, axis=0).tolist():
                    item, spare = benchmark.items[number], benchmark.spare[number]
                    begin = ends[doc - 1] + 1 if doc else 0
                    around = words[max(begin, start - spare) : min(ends[doc], start + len(item) + spare)]
                    if np.isin(item, around).sum() >= len(item) - spare and (edits := passage_distance(item, around)) <= spare:
                        rows.append((doc, benchmark.ids[number], edits))
                if rows:
                    doc, item_ids, edits = zip(*rows, strict=True)
                    arrays = [batch.column("doc_id").take(pa.array(doc)), pa.array(item_ids), pa.array(edits, pa.int32())]
                    yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "edits"])

    return find


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without an id stay."""
    found = checkpointed(find_items(docs.filter("doc_id is not null"), benchmark, tolerance).select(F.col("doc_id").alias("_found")).distinct())
    return docs.join(broadcast_if_small(found), F.col("doc_id") == F.col("_found"), "left_anti")
