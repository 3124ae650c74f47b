"""Group documents whose word shingles overlap almost entirely.

Every different shingle set is reduced to 512 MinHash samples. Bands of four samples name
candidates; an odd sketch, the samples folded into a bitmap of parities, tells by the
population count of an XOR how similar two candidates are; the pairs it lets through are
confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.words import text_bytes, word_hashes
from demandcast.operators.joins import broadcast_if_small
from demandcast.storage import checkpointed

SHINGLE_WORDS = 5
# Least share of shingles in common, in hundredths.
SIMILARITY = 80
BANDS, BAND_SAMPLES = 32, 4  # a pair at 80% misses all bands once in 20 million cases
SAMPLES = 512
SKETCH_BITS = 2048
# Bits in which the sketches of a candidate pair may differ. A pair at 80% differs in 186 on
# average, with a deviation of 16; 266 bits stand for a similarity of 70%.
SKETCH_DISTANCE = 266
# Members of a bucket that a task compares at a time, and least number of blocks that small buckets share.
BLOCK_MEMBERS, SMALL_CELLS = 2048, 512
# Columns that name two blocks of a bucket, or a block that small buckets share.
BLOCK = ["cell", "one", "other"]

FACTORS = np.random.default_rng(7).integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the different shingles of a text's lower-cased words.

    A text of fewer words than ``size`` is one shingle, a text without words has none.
    """
    words = word_hashes(text)
    taken = min(size, len(words))
    if not taken:
        return words
    rows = np.full(len(words) - taken + 1, taken, dtype=np.uint64)
    for k in range(taken):
        rows = _mixed(rows + words[k : len(words) - taken + 1 + k])
    rows.sort()
    return rows[np.concatenate([[True], rows[1:] != rows[:-1]])]


def signature(hashes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band keys and odd sketch of a non-empty set of shingle hashes."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    samples = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    permuted = np.empty((SAMPLES, min(len(low), 128)), dtype=np.uint32)
    for at in range(0, len(low), 128):
        some = low[None, at : at + 128]
        np.multiply(some, FACTORS[:, None], out=permuted[:, : some.shape[1]])
        np.minimum(samples, permuted[:, : some.shape[1]].min(axis=1), out=samples)
    numbered = _mixed(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    parities = np.bincount((numbered >> np.uint64(40)) % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in samples[: BANDS * BAND_SAMPLES].reshape(BANDS, BAND_SAMPLES).astype(np.uint64).T:
        keys = _mixed(keys + column)
    return keys.view(np.int64), np.packbits(parities.astype(np.uint8)).tobytes()


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the whole set, ``bands`` and ``sketch``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = shingles(text, size)
                if len(found):
                    bands, sketch = signature(found)
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), bands, np.frombuffer(sketch, dtype=np.int64)))
                else:
                    rows.append((0, None, None, None))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=names)

    names = ["doc_id", "n_shingles", "digest", "bands", "sketch"]
    kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    texts = docs.select("doc_id", text_bytes(F.col("text")).alias("text"))
    return texts.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>")


def _shingle_sets(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``id`` and the full shingle ``set`` of the documents in ``ids``."""
    texts = docs.select(F.col("doc_id").alias("id"), text_bytes(F.col("text")).alias("text"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text, size).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], names=["id", "set"])

    return checkpointed(texts.join(broadcast_if_small(ids), "id").mapInArrow(sets, "id long, set binary").dropDuplicates(["id"]))


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, other))
                keep.append(bool(_similar(x, [y], similarity)[0]))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = _shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs, size)
    one = full.select(F.col("id").alias("a"), F.col("set").alias("one"))
    other = full.select(F.col("id").alias("b"), F.col("set").alias("other"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(similar, "a long, b long")


def _similar(one: np.ndarray, others: list[np.ndarray], similarity: int) -> np.ndarray:
    """Which of the non-empty sorted sets ``others`` share enough with the set ``one``."""
    sizes = np.array([len(other) for other in others])
    joined = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, joined), len(one) - 1)] == joined
    both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * both >= similarity * (len(one) + sizes - both)


def _close_in_blocks(members: DataFrame) -> DataFrame:
    """Pairs of bucket members in different components with close sketches, a row per block.

    ``members`` has ``bucket``, ``id``, ``bands``, ``sketch``, ``component`` and ``guest``,
    false in the largest component of the bucket. Guests are compared with all members.
    Large buckets are cut into blocks, and two blocks at a time are compared in memory, so
    a task holds a bounded number of sketches. Small buckets share blocks. A pair is found
    in the first of its common buckets only. Returns the block (``cell``, ``one``,
    ``other``), its pairs as the arrays ``a`` and ``b``, and their different ``ids``.
    """
    small_cells = max(SMALL_CELLS, members.count() // BLOCK_MEMBERS)
    sizes = members.groupBy("bucket").agg(
        F.ceil(F.count_if("guest") / BLOCK_MEMBERS).cast("int").alias("guest_blocks"),
        F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"),
    )
    cell = F.when(F.col("blocks") > 1, F.col("bucket")).otherwise(F.pmod("bucket", F.lit(small_cells))).alias("cell")
    rows = members.join(sizes, "bucket").select("*", cell)

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), blocks).cast("int")

    def facing(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    columns = ["bucket", "id", "component", "guest", "bands", "sketch", "cell"]
    names = [*columns, "one", "other"]
    guests = rows.filter("guest").select(*columns, own("guest_blocks"), facing("blocks")).toDF(*names)
    everyone = rows.select(*columns, facing("guest_blocks"), own("blocks")).toDF(*names)

    def compare(key: tuple, one: pa.Table, other: pa.Table) -> pa.Table:
        pairs, sides = [np.zeros((0, 2), dtype=np.int64)], []
        for table in (one, other):
            table = table.sort_by("bucket").combine_chunks()
            arrays = [table[c].combine_chunks().flatten().to_numpy().reshape(-1, n) for c, n in (("bands", BANDS), ("sketch", SKETCH_BITS // 64))]
            sides.append([table[c].to_numpy() for c in ("bucket", "id", "component", "guest")] + arrays)
        (x_buckets, x_ids, x_parts, _, x_bands, x), (y_buckets, y_ids, y_parts, y_guests, y_bands, y) = sides
        lows, highs = (np.searchsorted(y_buckets, x_buckets, side) for side in ("left", "right"))
        for at, (low, high) in enumerate(zip(lows.tolist(), highs.tolist(), strict=True)):
            new = (y_parts[low:high] != x_parts[at]) & ~(y_guests[low:high] & (y_ids[low:high] < x_ids[at]))
            near = low + np.flatnonzero(new)
            near = near[np.bitwise_count((y[near] ^ x[at]).view(np.uint64)).sum(axis=1, dtype=np.int64) <= SKETCH_DISTANCE]
            first = (y_bands[near] == x_bands[at]).argmax(axis=1)
            near = near[x_bands[at][first] == x_buckets[at]]
            pairs.append(np.stack([np.full(len(near), x_ids[at]), y_ids[near]], axis=1))
        found = np.concatenate(pairs)
        lists = [pa.array([x], pa.list_(pa.int64())) for x in (found[:, 0], found[:, 1], np.unique(found))]
        block = [pa.array([k.as_py()], kind) for k, kind in zip(key, (pa.int64(), pa.int32(), pa.int32()), strict=True)]
        return pa.Table.from_arrays(block + lists, names=[*BLOCK, "a", "b", "ids"]).slice(0, min(1, len(found)))

    compared = guests.groupBy(*BLOCK).cogroup(everyone.groupBy(*BLOCK))
    return compared.applyInArrow(compare, "cell long, one int, other int, a array<long>, b array<long>, ids array<long>")


def _confirmed_in_blocks(found: DataFrame, docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs of ``_close_in_blocks`` that are similar enough; a set goes once to each block."""
    needed = found.select(*BLOCK, F.explode("ids").alias("id"))
    sets = needed.join(_shingle_sets(needed.select("id").distinct(), docs, size), "id").select(*BLOCK, "id", "set").toDF(*BLOCK, "id", "set")

    def confirm(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        links = [np.zeros((0, 2), dtype=np.int64)]
        held = {i: np.frombuffer(s.as_buffer(), dtype=np.uint64) for i, s in zip(sets["id"].to_pylist(), sets["set"], strict=True)}
        for a, b in zip(pairs["a"], pairs["b"], strict=True):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])).tolist()
            for start, end in zip(starts, [*starts[1:], len(a)], strict=True):
                for at in range(start, end, 64):
                    others = b[at : min(end, at + 64)]
                    others = others[_similar(held[int(a[at])], [held[i] for i in others.tolist()], similarity)]
                    links.append(np.stack([np.full(len(others), a[at]), others], axis=1))
        joined = np.concatenate(links)
        return pa.Table.from_arrays([pa.array(joined.max(axis=1)), pa.array(joined.min(axis=1))], names=["a", "b"])

    return found.groupBy(*BLOCK).cogroup(sets.groupBy(*BLOCK)).applyInArrow(confirm, "a long, b long")


def _links(different: DataFrame, docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """Components (``id``, ``component``) over documents with ``different`` shingle sets.

    First the smallest id of every bucket is compared with its other members, which joins
    most groups of copies. In buckets that still hold several components, the members
    outside the largest one are then compared with all others, but for pairs within a
    component, as more links could join nothing there.
    """
    buckets = different.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members"), F.min("id").alias("leader")).filter("members > 1")
    members = checkpointed(buckets.join(shared, "bucket").select("bucket", "id", "leader", "members"))
    sketches = different.select("id", "sketch")
    one = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("one"))
    other = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("other"))
    differing = F.aggregate(F.zip_with("one", "other", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + bits)
    stars = members.filter("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    close = checkpointed(stars.join(one, "a").join(other, "b").filter(differing <= SKETCH_DISTANCE).select("a", "b"))
    links = checkpointed(_confirmed(close, docs, size, similarity))
    components = checkpointed(connected_components(links))

    rest = members.filter("members > 2").select("bucket", "id").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = rest.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
    parts = parts.agg(F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("parts")).filter("parts > 1")
    guest = (F.col("component") != F.col("largest.component")).alias("guest")
    unresolved = checkpointed(rest.join(parts, "bucket").select("bucket", "id", "component", guest))
    found = checkpointed(_close_in_blocks(unresolved.join(different, "id")))
    more = checkpointed(_confirmed_in_blocks(found, docs, size, similarity))
    return components if more.isEmpty() else checkpointed(connected_components(links.union(more)))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents linked by at least ``similarity`` hundredths of common shingles.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (true for that document). Documents with equal
    sets are one document to the search, so copies are never paired with each other. A
    text without words, or null, is linked with nothing. Rows that share an id are one
    document if their texts agree; a row without an id stands alone, with a null
    component, and is kept.
    """
    signed = checkpointed(_signatures(docs, size))
    named = signed.filter("digest is not null and doc_id is not null")
    different = checkpointed(named.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").alias("id"), "bands", "sketch")).alias("_")).select("digest", "_.*"))
    components = _links(different.select("id", "bands", "sketch"), docs, size, similarity)
    classes = different.select("digest", "id").join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id").alias("component_id")
    return signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", component, F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest id; other columns stay."""
    dropped = near_duplicates(docs, size, similarity).filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(broadcast_if_small(checkpointed(dropped)), F.col("doc_id") == F.col("_dropped"), "left_anti")
