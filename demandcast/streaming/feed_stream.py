"""Streaming ingestion of the sales feed, with late records and corrections.

The feed lands as Parquet files in a folder. Three streaming jobs read it with the fixed
feed schema and no event-time cutoff, so records arriving weeks late are never dropped:

* :func:`ingest_stream` upserts every micro-batch into the history table by record id;
* :func:`store_daily_totals_stream` keeps per-store daily totals current;
* :func:`series_profile_stream` keeps the per-series sale-day profile current.

Progress lives in each query's checkpoint folder; every micro-batch writes its output
to a folder named by its batch id, so a batch replayed after a failure overwrites its
own output and nothing is lost or counted twice.

Corrections need the previous version of a record. Each micro-batch is joined to the
versions stored so far, which gives a retraction of the old version and an insertion of
the new one; totals and profiles then aggregate these signed changes.
"""

from __future__ import annotations

import posixpath
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.keys import unit_key
from demandcast.operators.metrics import accuracy_by_day
from demandcast.operators.panel import selection_input
from demandcast.operators.selection import series_profile
from demandcast.sources.feed import merge_batch, merge_with_changes, read_merged
from demandcast.sources.tables import SALES_FEED, write_table
from demandcast.storage import materialize


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream with the fixed feed schema, oldest files first."""
    reader = spark.readStream.schema(SALES_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(query_builder, checkpoint: str, once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def ingest_stream(spark: SparkSession, landing: str, history: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert every landed micro-batch into the history table by id; return its current view."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, history, batch, f"{batch_id:010d}")

    _run(read_feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(upsert), checkpoint)
    return read_merged(spark, history)


def forecast_accuracy_stream(
    spark: SparkSession, landing: str, forecasts: DataFrame, history: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Accuracy of stored forecasts per model and date, after all sales that have landed.

    The sales are upserted into ``history`` by record id, so a late record or a correction
    changes the day it belongs to, and a restart goes on where the last run stopped.
    """
    current = ingest_stream(spark, landing, history, checkpoint, files_per_batch)
    return accuracy_by_day(materialize(spark, selection_input(current), "streamed-sales"), forecasts)


def _write_batch(table: str, batch_id: int, rows: DataFrame) -> None:
    write_table(rows, posixpath.join(table, f"batch={batch_id:010d}"))


def store_daily_totals_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep per-store daily record counts and sales totals of current records."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        changes = merge_with_changes(spark, posixpath.join(table, "records"), batch, f"{batch_id:010d}")
        per_day = changes.groupBy("store_nbr", "date").agg(
            F.sum("sign").alias("records"),
            F.sum(F.col("sign") * F.col("unit_sales")).alias("sales"),
            F.sum(F.when(F.col("unit_sales").isNotNull(), F.col("sign")).otherwise(0)).alias("valued"),
        )
        _write_batch(table, batch_id, per_day)

    _run(read_feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(fold), checkpoint)
    return read_store_daily_totals(spark, table)


def read_store_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals: the signed per-batch changes summed per store and date."""
    log = spark.read.parquet(posixpath.join(table, "batch=*"))
    summed = log.groupBy("store_nbr", "date").agg(
        F.sum("records").alias("records"), F.sum("sales").alias("sales"), F.sum("valued").alias("valued")
    )
    return summed.where(F.col("records") > 0).select(
        "store_nbr",
        "date",
        F.col("records").cast("long").alias("records"),
        F.when(F.col("valued") > 0, F.col("sales")).alias("total_sales"),
    )


def series_profile_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the per-series sale-day profile of valid current records (an item, a value,
    not a return); a correction that makes a record invalid removes its day."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        changes = merge_with_changes(spark, posixpath.join(table, "records"), batch, f"{batch_id:010d}")
        valid = changes.where(
            F.col("item_nbr").isNotNull() & F.col("unit_sales").isNotNull() & (F.col("unit_sales") >= 0)
        )
        per_day = valid.groupBy(unit_key().alias("unit_id"), "date").agg(F.sum("sign").alias("records"))
        _write_batch(table, batch_id, per_day)

    _run(read_feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(fold), checkpoint)
    return read_series_profile(spark, table)


def read_series_profile(spark: SparkSession, table: str) -> DataFrame:
    """Current profile: (series, day) pairs with a positive record count, profiled."""
    log = spark.read.parquet(posixpath.join(table, "batch=*"))
    days = log.groupBy("unit_id", "date").agg(F.sum("records").alias("records")).where(F.col("records") > 0)
    return series_profile(days.select("unit_id", "date"))
