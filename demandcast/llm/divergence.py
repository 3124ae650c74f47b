"""How much the word use of sources differs, from the counts of all words they share.

For every language there is a matrix of groups (its sources) by terms. Most of it is zero.
Its terms are dealt to blocks, and the groups to strips. In a block, each strip becomes a
quadtree that halves rows and columns until a part is all zero or small. Two trees are then
walked together: where both parts are zero, the difference of all their pairs of groups
follows from the number of terms alone; only parts that hold counts are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.words import text_bytes
from demandcast.operators.joins import broadcast_if_small
from demandcast.storage import checkpointed

# Probabilities are whole numbers out of this; every term gets PRIOR extra occurrences.
SCALE, PRIOR = 1_000_000_000, 5
BLOCK_TERMS, STRIP_GROUPS = 2048, 512
# A part of at most so many rows and columns isn't halved further.
LEAF = (32, 128)
# Different terms a task counts before it passes them on.
HELD_TERMS = 500_000

# Letters A-Z are folded, other ASCII characters separate terms.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term`` (UTF-8), its occurrences ``n`` and the documents ``docs`` that hold it.

    Terms are runs of letters A-Z and of characters beyond ASCII. The counts are partial:
    a term can come several times. Every group also has rows with an empty term. Null
    text, ``lang`` and ``source`` count as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, held) in found.items():
                terms = list(n)
                columns = [[lang] * len(terms), [source] * len(terms), terms, list(n.values()), [held[t] for t in terms]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        size = 0
        for batch in batches:
            for text, lang, source in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source")), strict=True):
                n, held = found.setdefault((lang, source), (Counter({b"": 0}), Counter({b"": 0})))
                terms = text.translate(_FOLDED).split()
                size -= len(n)
                n.update(terms)
                held.update(set(terms))
                size += len(n)
                if size > HELD_TERMS:
                    yield from rows()
                    found, size = {}, 0
        yield from rows()

    names = ["lang", "source", "term", "n", "docs"]
    types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
    empty = F.lit("")
    rows = docs.select(text_bytes(F.col("text")).alias("text"), F.coalesce("lang", empty).alias("lang"), F.coalesce("source", empty).alias("source"))
    return rows.mapInArrow(count, "lang string, source string, term binary, n long, docs long")


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, exact for counts of any size."""
    return F.expr(
        f"1 + (CAST({SCALE} AS DECIMAL(10,0)) * CAST({n} + {PRIOR} AS DECIMAL(20,0)))"
        f" div CAST({total} + {PRIOR} * {terms} AS DECIMAL(20,0))"
    )


class Strip:
    """Shares of up to ``STRIP_GROUPS`` groups in a block of terms, as a quadtree.

    A part is None if no group has any of its terms, a small matrix of shares, or its
    halves: one list for each half of the columns, with one part for each half of the rows.
    ``unseen`` holds every group's share of a term that it doesn't have.
    """

    def __init__(self, unseen: np.ndarray, row: np.ndarray, column: np.ndarray, share: np.ndarray, terms: int, height: int, width: int):
        self.unseen, self.terms = unseen, terms
        self.root = self._part(row, column, share, 0, 0, height, width)

    def _part(self, row, column, share, top, left, height, width):
        if not len(row):
            return None
        if height <= LEAF[0] and width <= LEAF[1]:
            return self._matrix(row - top, column - left, share, top, left, height, width)
        halves = []
        for at, wide in _halves(left, width, LEAF[1]):
            here = (column >= at) & (column < at + wide)
            parts = []
            for start, high in _halves(top, height, LEAF[0]):
                inside = here & (row >= start) & (row < start + high)
                parts.append(self._part(row[inside], column[inside], share[inside], start, at, high, wide))
            halves.append(parts)
        return halves

    def _matrix(self, row, column, share, top, left, height, width):
        shares = np.repeat(self.unseen[top : top + height, None], min(width, self.terms - left), axis=1)
        shares[row, column] = share
        return shares


def _halves(start: int, length: int, least: int) -> list[tuple[int, int]]:
    """The two halves of a range, or the range itself if it is short."""
    return [(start, length)] if length <= least else [(start, length // 2), (start + length // 2, length // 2)]


def strip_differences(one: Strip, other: Strip, height: int, width: int) -> np.ndarray:
    """Sum over all terms of the absolute difference in share, for every group of ``one`` and of ``other``."""
    sums = np.zeros((len(one.unseen), len(other.unseen)), dtype=np.int64)

    def walk(a, b, top_a: int, top_b: int, left: int, high: int, wide: int) -> None:
        rows_a, rows_b = slice(top_a, top_a + high), slice(top_b, top_b + high)
        terms = min(wide, one.terms - left)
        if terms <= 0 or top_a >= len(one.unseen) or top_b >= len(other.unseen):
            return
        if a is None and b is None:
            sums[rows_a, rows_b] += terms * np.abs(one.unseen[rows_a, None] - other.unseen[None, rows_b])
        elif high <= LEAF[0] and wide <= LEAF[1]:
            a = one.unseen[rows_a, None] if a is None else a
            b = other.unseen[rows_b, None] if b is None else b
            for k, shares in enumerate(a):
                sums[top_a + k, rows_b] += np.abs(b - shares).sum(axis=1)
        else:
            rows = [_halves(top, high, LEAF[0]) for top in (top_a, top_b)]
            for k, (at, half) in enumerate(_halves(left, wide, LEAF[1])):
                for i, (start_a, tall) in enumerate(rows[0]):
                    for j, (start_b, _) in enumerate(rows[1]):
                        walk(a and a[k][i], b and b[k][j], start_a, start_b, at, tall, half)

    walk(one.root, other.root, 0, 0, 0, height, width)
    return sums


def _compare_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Differences in one block of terms between the groups of two strips (or of one)."""
    lang, _, first, second = key
    is_group = rows["term"].to_numpy() < 0
    groups, cells = rows[is_group].sort_values("group"), rows[~is_group]
    # Common terms come first, so that the zeros lie together.
    _, column, found = np.unique(cells["term"].to_numpy(), return_inverse=True, return_counts=True)
    place = np.empty(len(found), dtype=np.int64)
    place[np.argsort(-found, kind="stable")] = np.arange(len(found))
    column, terms = place[column], int(groups["terms"].iloc[0])
    height = max(LEAF[0], 1 << (min(len(groups), STRIP_GROUPS) - 1).bit_length())
    width = max(LEAF[1], 1 << max(terms - 1, 0).bit_length())
    numbers, cell_groups, strips = groups["group"].to_numpy(), cells["group"].to_numpy(), {}
    for strip in {first, second}:
        mine, inside = numbers // STRIP_GROUPS == strip, cell_groups // STRIP_GROUPS == strip
        cell = (cell_groups[inside] % STRIP_GROUPS, column[inside], cells["share"].to_numpy()[inside])
        strips[strip] = Strip(groups["share"].to_numpy()[mine], *cell, terms, height, width)
    sums = strip_differences(strips[first], strips[second], height, width)
    one, other = np.nonzero(np.ones_like(sums) if first != second else np.triu(np.ones_like(sums), 1))
    return pd.DataFrame({"lang": lang, "one": one + first * STRIP_GROUPS, "other": other + second * STRIP_GROUPS, "value": sums[one, other]})


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """How far the sources of every language are apart, and by which terms each one stands out.

    Only terms in at least ``least_docs`` documents of a language count there. A group's
    share of a term is a whole number out of ``SCALE``. Part ``pair`` lists every other
    source of the language as ``item`` with the sum of all differences in share; part
    ``term`` lists up to ``most_terms`` terms that the source uses more than the language
    does. ``rank`` counts from 1 in each part: largest ``value`` first, then by ``item``.

    Null text, ``lang`` and ``source`` count as empty strings. A group without terms takes
    part with equal shares. A language without kept terms has differences of 0, one with a
    single source has no pairs. Repeated rows count each time; further columns are ignored.
    """
    by_source = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
    by_term = by_source.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).groupBy("lang", "term")
    stored = by_term.agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("groups"))
    stored = checkpointed(stored.filter((F.col("docs") >= least_docs) | (F.length("term") == 0)))
    kept = stored.filter(F.length("term") > 0)
    cells = kept.select("lang", "term", "lang_n", F.inline("groups"))

    langs = stored.filter(F.length("term") == 0).select("lang").join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total")), "lang", "left"
    ).fillna(0)
    groups = stored.filter(F.length("term") == 0).select("lang", F.inline("groups")).drop("n")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = groups.join(totals, ["lang", "source"], "left").fillna(0).join(langs, "lang").withColumn("group", number)
    groups = broadcast_if_small(checkpointed(groups))

    shares = cells.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    above = (F.col("share") - _share("lang_n", "lang_total", "terms")).alias("value")
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), above)
    pairs = _pairs(kept, groups)
    per_part = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = terms.filter("value > 0").withColumn("rank", F.row_number().over(per_part)).filter(F.col("rank") <= most_terms)
    return pairs.withColumn("rank", F.row_number().over(per_part)).unionByName(ranked)


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Every ordered pair of sources in a language with the sum of their differences."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS))
    block = F.pmod(F.xxhash64("term"), blocks)
    numbered = kept.withColumn("number", F.monotonically_increasing_id()).select("lang", "term", "number", F.inline("groups"))
    cells = numbered.join(groups, ["lang", "source"]).select(
        "lang", block.alias("block"), "group", F.col("number").alias("term"), _share("n", "total", "terms").alias("share"), F.lit(0).cast("long").alias("terms")
    )
    lang_terms = groups.select("lang", "terms").distinct()
    sizes = kept.join(lang_terms, "lang").groupBy("lang", block.alias("block")).agg(F.count(F.lit(1)).alias("held"))
    unseen = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "group", F.lit(-1).cast("long").alias("term"), _share("0", "total", "greatest(terms, 1)").alias("share"))
    unseen = unseen.join(sizes, ["lang", "block"], "left").withColumn("terms", F.coalesce("held", F.lit(0))).drop("held")

    strips = groups.groupBy("lang").agg(F.floor(F.max("group") / STRIP_GROUPS).alias("last"))
    strip = F.floor(F.col("group") / STRIP_GROUPS)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))).alias("other")
    both = cells.unionByName(unseen).join(F.broadcast(strips), "lang").select("*", strip.alias("strip"), other)
    keys = ["lang", "block", F.least("strip", "other").alias("first"), F.greatest("strip", "other").alias("second")]
    summed = both.groupBy(*keys).applyInPandas(_compare_block, "lang string, one long, other long, value long")
    summed = checkpointed(summed.groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    ordered = summed.unionByName(summed.select("lang", F.col("other").alias("one"), F.col("one").alias("other"), "value"))
    names = groups.select("lang", "group", "source")
    named = ordered.join(names.withColumnRenamed("group", "one"), ["lang", "one"])
    items = names.select("lang", F.col("group").alias("other"), F.col("source").alias("item"))
    return named.join(items, ["lang", "other"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
