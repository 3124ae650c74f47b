"""Merkle manifest of a dataset: one root for all rows and a short proof for each of them.

Rows are leaves, one tree per ``tree`` value (such as a language). Every ``RUN``
consecutive nodes are hashed to their parent until one node remains, and the trees' roots
are joined to one root in the same way.

Trees are cut into aligned blocks of ``BLOCK`` nodes. A block keeps each of its levels as
one string of hex digests, so parents are hashes of fixed-width substrings, and the
siblings of a node are the substrings beside it. The blocks' top nodes are the leaves of
the next round, so no task ever holds more than one block of a tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.running_totals import running_totals
from demandcast.operators.joins import broadcast_if_small
from demandcast.storage import checkpointed

RUN = 8
BLOCK_LEVELS = 3
BLOCK = RUN**BLOCK_LEVELS
# Characters of a hex digest.
WIDTH = 64


def row_hash(*values: Column) -> Column:
    """Hex SHA-256 of a row: ``-`` for a null, else the value's UTF-8 byte count, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Root that follows from a leaf and its proof; it differs from the manifest's if the row was changed."""
    parent = lambda node, siblings: F.sha2(F.concat(siblings["left"], node.cast("binary"), siblings["right"]), 256)
    return F.aggregate(proof, leaf, parent)


def proof_text(proof: Column) -> Column:
    """All sibling digests of a proof, level by level from the left, as one binary string."""
    return F.aggregate(proof, F.lit(b""), lambda text, siblings: F.concat(text, siblings["left"], siblings["right"]))


def merkle_manifest(leaves: DataFrame, tree: str, order_by: list[str], leaf: str = "leaf") -> DataFrame:
    """All columns of ``leaves`` with ``subroot``, ``root`` and ``proof`` of every row.

    ``leaf`` holds hex digests. ``tree`` is a string column; a null is a tree of its own and
    stands before the others, which follow by UTF-8 bytes. In a tree, rows ascend by
    ``order_by`` (nulls first) and then by ``leaf``. Repeated rows are leaves of their own.
    ``proof`` lists, level by level up to the root, the digests ``left`` and ``right`` of the
    node among its run. An input without rows gives none. Input columns named like the
    three outputs are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    # "-" and "=..." name every tree without nulls, in the same order.
    name = F.coalesce(F.concat(F.lit("="), F.col(f"row.{tree}")), F.lit("-"))
    rows = checkpointed(leaves.select(F.struct(*kept).alias("row")).withColumn("name", name))
    counts = rows.groupBy("name").agg(F.count(F.lit(1)).alias("size")).withColumn("one", F.lit(1).cast("long"))
    trees = checkpointed(running_totals(counts, [F.col("name")], ["one"]).withColumnRenamed("one_before", "tree"))
    summary = trees.agg(F.count(F.lit(1)), F.max("size")).first()
    if not summary[0]:
        empty = leaves.select(*kept).limit(0)
        path = "array<struct<left: binary, right: binary>>"
        return empty.withColumns({"subroot": F.lit(""), "root": F.lit(""), "proof": F.array().cast(path)})

    placed = rows.join(broadcast_if_small(trees.select("name", "tree")), "name").withColumn("one", F.lit(1).cast("long"))
    order = [F.col(f"row.{c}") for c in [*order_by, leaf]]
    nodes = running_totals(placed.drop("name"), order, ["one"], "tree").select(
        "tree", F.col("one_before").alias("position"), F.col(f"row.{leaf}").alias("node"), "row"
    )
    rounds = _blocks(nodes, trees.select("tree", "size"), summary[1])

    tops = rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("top").alias("node"))
    forest = tops.sparkSession.range(1).select(F.col("id").alias("tree"), F.lit(summary[0]).cast("long").alias("size"))
    joined = _blocks(tops.withColumn("row", F.lit(None).cast("string")), forest, summary[0])
    above = joined[-1].select("tree", F.col("block").alias("position"), F.col("top").alias("root"), _no_siblings().alias("proof"))
    for blocks in reversed(joined):
        above = _siblings(blocks, above, ["root"])
    above = above.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("node").alias("subroot"), "root", "proof")
    for blocks in reversed(rounds):
        above = _siblings(blocks, above, ["subroot", "root"])
    return above.select("row.*", "subroot", "root", "proof")


def _no_siblings() -> Column:
    return F.array().cast("array<struct<left: binary, right: binary>>")


def _parents(level: Column) -> Column:
    """The level above ``level``: the digests of its runs, again as one string."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (RUN * WIDTH)).cast("int") - 1)
    digests = F.transform(runs, lambda run: F.sha2(F.substring(level, run * RUN * WIDTH + 1, F.lit(RUN * WIDTH)), 256))
    return F.array_join(digests, "").cast("binary")


def _blocks(nodes: DataFrame, sizes: DataFrame, most: int) -> list[DataFrame]:
    """Blocks of every round, from the leaves to the round with one block per tree.

    ``sizes`` counts the nodes of every tree and ``most`` those of the largest one.
    """
    rounds = []
    while True:
        ordered = F.array_sort(F.collect_list(F.struct("position", "node", "row")))
        blocks = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(ordered.alias("items"))
        blocks = blocks.join(broadcast_if_small(sizes), "tree")
        # A tree of one node is finished; a small one ends within this block.
        height = reduce(lambda found, k: F.when(F.col("size") <= RUN**k, k).otherwise(found), range(BLOCK_LEVELS - 1, -1, -1), F.lit(BLOCK_LEVELS))
        blocks = blocks.select("tree", "block", "items", height.alias("height"), F.array_join("items.node", "").cast("binary").alias("level_0"))
        for level in range(BLOCK_LEVELS):
            below = F.col(f"level_{level}")
            blocks = blocks.withColumn(f"level_{level + 1}", F.when(F.col("height") > level, _parents(below)).otherwise(below))
        blocks = checkpointed(blocks.withColumn("top", F.col(f"level_{BLOCK_LEVELS}").cast("string")))
        rounds.append(blocks)
        if most <= BLOCK:
            return rounds
        most = -(-most // BLOCK)
        sizes = sizes.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"))
        nodes = blocks.select("tree", F.col("block").alias("position"), F.col("top").alias("node"), F.lit(None).cast("string").alias("row"))


def _siblings(blocks: DataFrame, above: DataFrame, roots: list[str]) -> DataFrame:
    """Nodes of all blocks with their proofs: the siblings inside the block, then those of the block's top."""

    def beside(place: Column, level: int) -> Column:
        text, node = F.col(f"level_{level}"), F.floor(place / RUN**level).cast("int")
        run = F.floor(node / RUN).cast("int") * RUN
        left = F.substring(text, run * WIDTH + 1, (node - run) * WIDTH)
        right = F.substring(text, (node + 1) * WIDTH + 1, (run + RUN - 1 - node) * WIDTH)
        return F.struct(left.alias("left"), right.alias("right"))

    def entry(item: Column, place: Column) -> Column:
        inside = F.slice(F.array(*[beside(place, level) for level in range(BLOCK_LEVELS)]), F.lit(1), F.col("height"))
        return F.struct(item["position"].alias("position"), item["node"].alias("node"), item["row"].alias("row"), F.concat(inside, F.col("proof")).alias("proof"))

    tops = above.select("tree", F.col("position").alias("block"), "proof", *roots)
    found = blocks.join(tops, ["tree", "block"]).select("tree", *roots, F.explode(F.transform("items", entry)).alias("found"))
    return found.select("tree", "found.*", *roots)
