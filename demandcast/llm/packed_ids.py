"""Token ids of a corpus as fixed-width bit-packed blocks.

A folder of packed ids is a Parquet table with one row per block:

=============  =====================================================================
``part``       number of the sorted partition that wrote the block
``first``      ids in that partition before the block
``width``      bits per id, the fewest that hold every id of the vocabulary
``ids``        the packed ids, lowest bit first, without gaps between ids
``doc_ids``    documents of the block in order; a document is never cut
``ends``       where each of them ends, counted in ids from the start of the block
=============  =====================================================================

Partitions and blocks follow ascending ``doc_id``. As every id has the same width, any
range of ids can be unpacked by itself with a few numpy operations.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.words import text_bytes

# A block is closed once it holds so many ids.
BLOCK_IDS = 65_536
BLOCKS = "part long, first long, width int, ids binary, doc_ids array<long>, ends array<long>"
# Bytes of text encoded at a time: the more, the fewer words are encoded again.
TEXT_BYTES = 1 << 24
# Widths at which packed ids are plain integers.
WHOLE_BYTES = {8: "<u1", 16: "<u2", 32: "<u4"}


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ``ids`` into ``width`` bits each, lowest bit first."""
    if width in WHOLE_BYTES:
        return ids.astype(WHOLE_BYTES[width]).tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Ids number ``start`` to ``end`` (exclusive) of a packed block, as 32-bit integers."""
    if width in WHOLE_BYTES:
        return np.frombuffer(packed, dtype=WHOLE_BYTES[width])[start:end].astype("<u4")
    first_bit = np.arange(start, end, dtype=np.int64) * width
    data = np.frombuffer(packed + bytes(8), dtype=np.uint8)
    at, value = first_bit >> 3, np.zeros(end - start, dtype=np.uint64)
    for k in range((width + 14) // 8):
        value |= data[at + k].astype(np.uint64) << np.uint64(8 * k)
    return ((value >> (first_bit & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype("<u4")


def _spread(lists: pa.ListArray, chosen: pa.ListArray) -> pa.ListArray:
    """For every entry of ``chosen``, the ``lists`` with its numbers, joined."""
    taken = lists.take(chosen.flatten())
    return pa.ListArray.from_arrays(taken.offsets.take(chosen.offsets), taken.flatten())


def _numbered(texts: pa.StringArray) -> tuple[pa.ListArray, pa.StringArray]:
    """The words of every text as numbers, and the different words."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    return pa.ListArray.from_arrays(split.offsets, words.indices), words.dictionary


class WordEncoder:
    """Ids of whole texts by a tokenizer that drops white space and writes all letters small.

    Such a tokenizer treats words apart, and also a letter and the ASCII sign after it.
    Each different part of a word is therefore encoded once for all texts of a call.
    """

    # Without the letter \u0130, whose small form ends in a mark that joins the sign after it.
    _part_ends = "([A-Za-zÀ-ÖØ-öø-\u012f\u0131-ɏ])([!-@\\[-`{-~])"

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of every UTF-8 text, without special tokens."""
        by_text, words = _numbered(pa.array(texts, pa.binary()).view(pa.string()))
        by_word, parts = _numbered(pc.replace_substring_regex(pc.ascii_lower(words), self._part_ends, r"\1 \2"))
        different = [part.decode("utf-8", "replace") for part in parts.view(pa.binary()).to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(different, add_special_tokens=False)
        by_part = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        found = _spread(_spread(by_part, by_word), by_text)
        ids, ends = found.flatten().to_numpy(), found.offsets.to_numpy()
        return [ids[start:end] for start, end in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, which later tasks use again."""
    return WordEncoder(tokenizer_json)


def write_packed_ids(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode every whole text, append ``end_id`` and write packed blocks to ``path``.

    Documents are sorted by ``doc_id`` over all partitions; null ids come first and rows
    with the same id stay together. A null or empty text has the end id alone.
    """
    from tokenizers import Tokenizer

    size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True), end_id + 1)
    width = max(1, (size - 1).bit_length())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer_json), np.array([end_id], dtype="<u4")
        part, first, held, ids, doc_ids, ends = TaskContext.get().partitionId(), 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            row = {"part": part, "first": first, "width": width, "ids": pack(np.concatenate(ids), width), "doc_ids": doc_ids, "ends": ends}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for whole in batches:
            ends_at = np.cumsum(pc.binary_length(whole.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends_at // TEXT_BYTES)) + 1
            for at, until in pairwise([0, *cuts.tolist(), whole.num_rows]):
                batch = whole.slice(at, until - at)
                for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                    ids += [found, end]
                    held += len(found) + 1
                    doc_ids.append(doc_id)
                    ends.append(held)
                    if held >= BLOCK_IDS:
                        yield block()
                        first, held, ids, doc_ids, ends = first + held, 0, [], [], []
        if doc_ids:
            yield block()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int64()), ("first", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()), ("doc_ids", longs), ("ends", longs)])
    by_id = docs.select("doc_id", text_bytes(F.col("text")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    by_id.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_packed_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in packed blocks.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the unsigned
    CRC-32 of the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("held"))
    offsets = held.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"], dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(row["ids"], row["width"], 0, int(ends[-1]))
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                columns = [row["doc_ids"], row["offset"] + row["first"] + starts, ends - starts, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(F.broadcast(offsets), "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
