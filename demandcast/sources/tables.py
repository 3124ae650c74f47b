"""Fixed schemas of the input tables and the Parquet readers and writers built on them.

Reading with an explicit schema keeps every job independent of what a file happens to
declare, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("item_nbr", T.LongType()),
        T.StructField("unit_sales", T.DoubleType()),
        T.StructField("onpromotion", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SELLS = T.StructType(
    [
        T.StructField("unit_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("unit_sales", T.DoubleType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("item_nbr", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("class", T.IntegerType()),
        T.StructField("perishable", T.IntegerType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_nbr", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("transactions", T.IntegerType()),
    ]
)

OIL = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("dcoilwtico", T.DoubleType()),
    ]
)

HOLIDAYS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("locale_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("transferred", T.BooleanType()),
    ]
)

FORECAST_LOG = T.StructType(
    [
        T.StructField("unit_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("unit_sales", T.DoubleType()),
        T.StructField("target_07", T.DoubleType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("horizont", T.StringType()),
        T.StructField("model", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "store_item_sales": SALES_FEED,
    "sells": SELLS,
    "products": PRODUCTS,
    "stores": STORES,
    "store_transactions": TRANSACTIONS,
    "oil_prices": OIL,
    "holidays_events": HOLIDAYS,
    "forecast_log": FORECAST_LOG,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
