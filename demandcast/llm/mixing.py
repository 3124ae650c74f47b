"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.running_totals import running_totals
from demandcast.llm.words import word_count
from demandcast.operators.joins import broadcast_if_small
from demandcast.storage import checkpointed

# Weights of the sources in order of their names, used again and again.
WEIGHTS = (1, 2, 3)
# How often a document can be taken at most.
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from every source: ``source``, ``rank``, ``source_size``, ``target``.

    Sources stand by code point, null last. They share the words of the whole table by
    weight, but none takes more than ``repeats`` times its own; what it leaves is shared
    out again by weight until no source is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    one = totals.withColumn("one", F.lit(1).cast("long"))
    ranked = running_totals(one, [F.col("source").asc_nulls_last()], ["one"])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("one_before") % len(weights) + 1).cast("int"))
    most = F.col("source_size") * repeats
    ranked = checkpointed(ranked.select("source", F.col("one_before").alias("rank"), "source_size", weight.alias("weight")))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(share) >= most
        now = ranked.agg(
            F.count_if(above).alias("full"),
            F.sum(F.when(above, most).otherwise(0)).alias("given"),
            F.sum(F.when(above, 0).otherwise(F.col("weight"))).alias("weights"),
        ).first()
        if now["full"] == full or not now["weights"]:
            break
        full, share = now["full"], (total - now["given"]) / now["weights"]
    target = F.least(most.cast("double"), F.col("weight") * F.lit(float(share)))
    return ranked.select("source", "rank", "source_size", target.alias("target"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``shuffle_key``, ``size`` (words), ``source_size``,
    ``target`` and ``copies``. Every source is shuffled by a hash of the ids and read up
    to ``repeats`` times over. A copy finishes when its source's words so far, divided by
    the source's target, have passed; all copies are sorted by that time and taken until
    the total budget is used up. A null or empty text has no words and is not taken.
    The same table always gives the same mix. Rows with the same id are told apart by
    their size; equal rows are taken in any order.
    """
    sizes = checkpointed(
        docs.select(
            "doc_id", "source", F.xxhash64("doc_id", F.lit(seed)).alias("shuffle_key"), word_count(F.col("text")).alias("size")
        )
    )
    targets = checkpointed(source_targets(sizes, weights, repeats))
    same_source = sizes["source"].eqNullSafe(targets["source"])
    rows = sizes.join(targets, same_source).drop(targets["source"])
    queued = running_totals(rows, [F.col("shuffle_key"), F.col("doc_id"), F.col("size")], ["size"], key="rank")
    queued = queued.withColumn("row", F.monotonically_increasing_id())
    queued = checkpointed(queued.withColumnRenamed("size_before", "ahead"))
    copies = queued.filter("size > 0 and target > 0").select(
        "row", "rank", "size", "source_size", "target", "ahead", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("copy")
    )
    finish = (F.col("copy") * F.col("source_size") + F.col("ahead") + F.col("size")) / F.col("target")
    copies = copies.select("row", "rank", "size", finish.alias("finish"))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    timed = running_totals(copies, [F.col("finish"), F.col("rank"), F.col("row")], ["size"])
    taken = timed.filter(2 * F.col("size_before") + F.col("size") <= F.lit(2 * budget)).groupBy("row").agg(F.count("*").alias("copies"))
    return queued.join(taken, "row", "left").select(
        "doc_id", "source", "shuffle_key", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies")
    )


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS, seed: int = 11) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it.

    Within a source the copies are taken in shuffled order, so the last hash of the
    last pass begun tells for each document how often it is taken, and no text moves.
    Documents of equal hash are taken alike.
    """
    mix = mix_documents(docs, weights, repeats, seed).filter("copies > 0")
    last = mix.groupBy(F.col("source").alias("mixed_source")).agg(F.max(F.struct("copies", "shuffle_key")).alias("last"))
    last = last.select("mixed_source", F.col("last.copies").alias("passes"), F.col("last.shuffle_key").alias("last_key"))
    last = broadcast_if_small(checkpointed(last))
    key = F.xxhash64(docs["doc_id"], F.lit(seed))
    copies = last["passes"] - F.when(key <= last["last_key"], 0).otherwise(1)
    columns = [docs[c] for c in docs.columns]
    return (
        docs.join(last, docs["source"].eqNullSafe(last["mixed_source"]))
        .filter(word_count(docs["text"]) > 0)
        .select(*columns, F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("_copy"))
        .drop("_copy")
    )
