"""Find passages that repeat across documents by content-defined chunks.

A gear hash rolls over the bytes of every text. A chunk begins where the hash is the
smallest within ``REACH`` bytes on both sides, so the same passage is cut at the same
places wherever it stands, and an insertion shifts only the chunks it touches. Chunks are
compared by digest. A repeated passage is a row of neighbouring repeated chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.words import text_bytes

# Chunks are at least this long and about twice as long on average, in bytes.
REACH = 24
# Repeated bytes in a row that make a passage. With the part chunks at its ends, a passage
# of 50 words has more; single lines and phrases have less.
PASSAGE_BYTES = 80
GEAR = np.random.default_rng(2024).integers(0, 2**32, 256, dtype=np.uint32)


def _smallest_before(values: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of each value and the ``reach`` - 1 before it."""
    out, width = values.copy(), 1
    while width < reach:
        step = min(width, reach - width)
        out[step:] = np.minimum(out[step:], out[:-step])
        width += step
    return out


def chunk_starts(text: bytes, reach: int = REACH) -> np.ndarray:
    """Offsets where the chunks of a UTF-8 text begin, 0 included; no character is cut."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= 2 * reach:
        return np.zeros(min(1, len(data)), dtype=np.int64)
    gear = GEAR[data]
    for step in (1, 2, 4, 8):  # the hash covers the last 16 bytes
        gear[step:] += gear[:-step] << np.uint32(step)
    gear = gear * np.uint32(0x9E3779B1)
    gear[(data & 0xC0) == 0x80] = 0xFFFFFFFF
    before = _smallest_before(gear, reach + 1)
    after = _smallest_before(gear[::-1], reach + 1)[::-1]
    inner = slice(reach, len(gear) - reach)
    lowest = gear[inner] <= after[inner]
    lowest &= gear[inner] < before[reach - 1 : -reach - 1]
    return np.concatenate([[0], np.flatnonzero(lowest) + reach])


def chunk_documents(docs: DataFrame) -> DataFrame:
    """``digest``, ``doc_id``, ``start`` and ``size`` in bytes of every chunk of every text.

    The last digest half is stored apart, so that both halves compare as numbers.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                ids, starts, sizes, digests = [], [], [], []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    begin = chunk_starts(text)
                    if len(begin):
                        end = np.append(begin[1:], len(text))
                        digests += [xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                        starts.append(begin)
                        sizes.append(end - begin)
                        ids.append(np.full(len(begin), row))
                if digests:
                    halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
                    rows = pa.array(np.concatenate(ids))
                    arrays = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc_id").take(rows)]
                    arrays += [pa.array(np.concatenate(x).astype(np.int32)) for x in (starts, sizes)]
                    yield pa.RecordBatch.from_arrays(arrays, names=["digest", "digest_end", "doc_id", "start", "size"])

    texts = docs.filter("doc_id is not null").select("doc_id", text_bytes(F.col("text")).alias("text"))
    return texts.mapInArrow(chunks, "digest long, digest_end long, doc_id long, start int, size int")


def repeated_passages(docs: DataFrame, passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """Passages that a document with a smaller id holds too, so that they can be cut.

    One row per passage: ``doc_id``, ``start`` and ``size`` in UTF-8 bytes, and
    ``first_doc_id``, the smallest id that holds one of its chunks. Each passage stays
    whole in the first document; repeats within one document are left alone. Null and
    empty texts have none, documents without an id are not looked at, and rows with the
    same id count as one document.
    """
    chunks = chunk_documents(docs)
    digest = ["digest", "digest_end"]
    shared = (
        chunks.groupBy(*digest)
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
        .filter("first_doc_id < last_doc_id")
        .drop("last_doc_id")
    )
    repeats = chunks.join(shared, digest).filter("doc_id > first_doc_id").select("doc_id", "start", "size", "first_doc_id").distinct()
    in_order = Window.partitionBy("doc_id").orderBy("start", "size")
    new = F.when(F.col("start") == F.lag(F.col("start") + F.col("size")).over(in_order), 0).otherwise(1)
    return (
        repeats.withColumn("new", new)
        .withColumn("passage", F.sum("new").over(in_order))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.sum("size").cast("int").alias("size"), F.min("first_doc_id").alias("first_doc_id"))
        .filter(F.col("size") >= passage_bytes)
        .drop("passage")
    )


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the bytes of ``passages``; other texts, null ones too, stay as they are."""
    spans = passages.groupBy(F.col("doc_id").alias("_cut_id")).agg(F.array_sort(F.collect_list(F.struct("start", "size"))).alias("_cut"))

    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, found in enumerate(batch.column("_cut").to_pylist()):
                if found and texts[row] is not None:
                    data, kept, at = texts[row].encode("utf-8"), [], 0
                    for span in found:
                        kept.append(data[at : span["start"]])
                        at = span["start"] + span["size"]
                    texts[row] = b"".join([*kept, data[at:]]).decode("utf-8", "replace")
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.join(spans, docs["doc_id"] == spans["_cut_id"], "left").drop("_cut_id").mapInArrow(cut, docs.schema)
