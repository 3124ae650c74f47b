"""Shared storage locations for tables, models and checkpoints.

Jobs that persist intermediate tables, models or streaming progress need a folder every
executor can reach. The cluster names it in ``spark.checkpoint.dir``. Models and backtest
results lie directly below it, so a later session with the same setting finds them again.
Only a local session may leave the setting out; it then uses its warehouse folder.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder as configured, the same for every session that names it.

    Raises ``RuntimeError`` on a cluster whose session names no shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(warehouse.rstrip("/"), "demandcast_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``shared_path(spark, "models", "global")``."""
    return posixpath.join(shared_root(spark).rstrip("/"), *parts)


def dataset_tag(path: str) -> str:
    """Short stable tag for an input location, used to keep outputs of different inputs apart."""
    name = posixpath.basename(path.rstrip("/")) or "root"
    digest = hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def settings_tag(settings: object) -> str:
    """Short stable tag for the settings of a job, such as a model's parameters."""
    return hashlib.sha1(repr(settings).encode("utf-8")).hexdigest()[:10]


def content_tag(spark: SparkSession, *tables: str) -> str:
    """Short tag of what table folders or files hold: it changes when any file does.

    It reads the names, sizes and times of the files, not their rows.
    """
    digest = hashlib.sha1()
    for table in tables:
        fs, hpath = _hadoop_path(spark, table)
        files = fs.listFiles(hpath, True)
        found = []
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().getName(), status.getLen(), status.getModificationTime()))
        digest.update(repr((posixpath.basename(table), sorted(found))).encode("utf-8"))
    return digest.hexdigest()[:10]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (Spark leaves ``_SUCCESS`` on commit)."""
    return path_exists(spark, posixpath.join(path, "_SUCCESS"))


def materialize(spark: SparkSession, df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table below the shared folder and read it back.

    This cuts the lineage of an expensive intermediate that several later steps read:
    it is computed exactly once, stored columnar and compressed, and survives the loss
    of any executor. Each call writes a new folder (``stage/<label>-<id>``), which the
    file system removes when the application ends.
    """
    path = shared_path(spark, "stage", f"{label}-{uuid.uuid4().hex[:16]}")
    df.write.parquet(path)
    fs, hpath = _hadoop_path(spark, path)
    fs.deleteOnExit(hpath)
    return spark.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and cut its lineage.

    For narrow intermediates: Spark removes the files once nothing refers to them any
    more, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()
