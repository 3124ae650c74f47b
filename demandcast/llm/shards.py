"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.running_totals import running_totals
from demandcast.storage import checkpointed

# Bytes that a document takes beside its text.
RECORD_BYTES = 16


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` in bytes and ``text_crc32`` of every document; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + F.lit(RECORD_BYTES)
    return docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))


def assign_shards(sizes: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard.

    The rows stand in order of ``doc_id`` (null first; ties by text). Running totals of
    ``size`` are cut at equal targets, and a row goes where its middle byte falls: shards
    are contiguous and differ from the target by less than one row at either end. Rows
    larger than the target can leave a shard empty. Repeated rows each take their place.
    """
    rows = sizes.withColumn("one", F.lit(1).cast("long"))
    placed = checkpointed(running_totals(rows, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], ["size", "one"]))
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = 2 * F.col("size_before") + F.col("size")
    cut = placed.withColumn("shard", F.floor(middle * shards / (2 * total)).cast("int"))
    firsts = cut.groupBy("shard").agg(F.min("one_before").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select(
        *sizes.columns, "shard", (F.col("one_before") - F.col("first")).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Whole documents with their ``shard`` in front.

    Shards are contiguous in ``doc_id``, so the first id of each one tells where a
    document belongs and no text moves. Rows that share an id share a shard.
    """
    firsts = (
        assign_shards(document_sizes(docs), shards)
        .groupBy("shard")
        .agg(F.min("doc_id").alias("first"))
        .orderBy("shard")
        .collect()
    )
    shard = F.lit(firsts[0]["shard"] if firsts else 0)
    for row in firsts[1:]:
        if row["first"] is not None:
            shard = F.when(F.col("doc_id") >= row["first"], row["shard"]).otherwise(shard)
    return docs.select(shard.cast("int").alias("shard"), *[c for c in docs.columns if c != "shard"])
