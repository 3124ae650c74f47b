"""The raw sales feed: resolving re-deliveries and corrections, validation and upserts.

The feed delivers one row per record id and arrival. A record can arrive twice with the
same ``loaded_at`` (an exact copy) or again later with a corrected value; the *current*
record of an id is its row with the latest ``loaded_at``. Resolving it is one shuffle on
``id``, a key with at most a handful of rows, so it never skews.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.sources.tables import SALES_FEED, write_table
from demandcast.storage import list_children, materialize

FEED_COLUMNS = [f.name for f in SALES_FEED.fields]
HISTORY_COLUMNS = ["date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]
# Quarantine reasons, in the order in which they are tested.
BAD_RECORD_REASONS = ["null_item", "null_sales", "unknown_store", "repeated_day"]


def current_records(feed: DataFrame, key: str = "id", version: str = "loaded_at") -> DataFrame:
    """Keep the newest arrival of every record id (ties are exact copies, so any one is kept).

    Planned as a per-id top-1 window; Spark inserts a partial group limit before the
    shuffle, so copies and superseded versions are dropped map-side.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        feed.withColumn("_arrival_rank", F.row_number().over(newest_first))
        .where(F.col("_arrival_rank") == 1)
        .drop("_arrival_rank")
    )


def sales_history(feed: DataFrame) -> DataFrame:
    """Typed history: one row per current record, without the id and arrival time."""
    return current_records(feed).select(*HISTORY_COLUMNS)


def ingest_history(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Resolve the feed to its current records, write them to ``target`` and read them back."""
    write_table(sales_history(feed), target)
    return spark.read.parquet(target)


def flag_bad_records(current: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``reason``: why a current record cannot be used, or NULL for a clean record.

    Store membership is a left join against the distinct store numbers; the store
    dimension is tiny and fixed, so Spark broadcasts it.
    """
    known = stores.select("store_nbr").distinct().withColumn("_known_store", F.lit(True))
    series_day = Window.partitionBy("item_nbr", "store_nbr", "date")
    flagged = current.join(F.broadcast(known), "store_nbr", "left").withColumn(
        "_day_records", F.count(F.lit(1)).over(series_day)
    )
    reason = (
        F.when(F.col("item_nbr").isNull(), F.lit("null_item"))
        .when(F.col("unit_sales").isNull(), F.lit("null_sales"))
        .when(F.col("_known_store").isNull(), F.lit("unknown_store"))
        .when(F.col("_day_records") > 1, F.lit("repeated_day"))
    )
    return flagged.withColumn("reason", reason).drop("_known_store", "_day_records")


def validate_feed(
    spark: SparkSession, feed: DataFrame, stores: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write clean current records to ``clean_path`` and bad ones with their reason to
    ``quarantine_path``; return the quarantine table (``id``, ``reason``)."""
    flagged = materialize(spark, flag_bad_records(current_records(feed), stores), "flagged-sales")
    write_table(flagged.where(F.col("reason").isNull()).drop("reason"), clean_path)
    write_table(flagged.where(F.col("reason").isNotNull()).select("id", "reason"), quarantine_path)
    return spark.read.parquet(quarantine_path)


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, batch_name: str) -> None:
    """Upsert one arriving batch into the history table at ``table``, keyed by ``id``.

    The table keeps every merged batch in its own folder ``batch=<name>``; readers see the
    newest ``loaded_at`` per id (see :func:`read_merged`). Writing a batch costs only the
    batch, an older arrival can never replace a newer one, and merging the same batch
    again rewrites the same folder, so a merge is idempotent and safe to retry.
    """
    deduped = current_records(batch.select(*FEED_COLUMNS))
    write_table(deduped, posixpath.join(table, f"batch={batch_name}"))


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """Current view of a merged history table: one row per id, its newest arrival."""
    log = spark.read.schema(SALES_FEED).parquet(posixpath.join(table, "batch=*"))
    return current_records(log).select(*FEED_COLUMNS)


def merge_with_changes(spark: SparkSession, table: str, batch: DataFrame, batch_name: str) -> DataFrame:
    """:func:`merge_batch`, and what it changed in the current records.

    Every arrival that supersedes the stored version of its id gives a row with the ``sign``
    -1 and the old values, if there are any, and one with the ``sign`` 1 and its own. Exact
    copies and older arrivals change nothing. Only batches whose names sort before
    ``batch_name`` count as stored, so merging a batch again gives the same changes.
    """
    merge_batch(spark, table, batch, batch_name)
    own = f"batch={batch_name}"
    new = spark.read.schema(SALES_FEED).parquet(posixpath.join(table, own)).select(F.struct(*FEED_COLUMNS).alias("new"))
    earlier = [posixpath.join(table, name) for name in list_children(spark, table) if name.startswith("batch=") and name < own]
    log = spark.read.schema(SALES_FEED).parquet(*earlier) if earlier else spark.createDataFrame([], SALES_FEED)
    known = current_records(log.join(new, F.col("id").eqNullSafe(F.col("new.id")), "left_semi")).select(F.struct(*FEED_COLUMNS).alias("old"))
    pairs = new.join(known, F.col("new.id").eqNullSafe(F.col("old.id")), "left")
    superseding = pairs.where(F.col("old").isNull() | (F.col("new.loaded_at") > F.col("old.loaded_at")))
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("record")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("record")))
    return superseding.select(F.inline(signed)).where("record is not null").select("sign", "record.*")
