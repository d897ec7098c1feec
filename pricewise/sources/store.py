"""Materialised tables in the cluster's shared checkpoint folder.

Stages that later steps reread (the raw inputs, the joined analysis table,
the elasticity model, reports, the quarantine, exports) are written as
Parquet under one namespace folder and read back. Writing cuts the lineage,
so a lost executor only recomputes from the stored table, and later readers
get column pruning and filter pushdown from the Parquet scan.

Every save writes a new version folder `<table>/v=<time>-<id>/`; readers
take the newest version that has its `_SUCCESS` marker. Saving therefore
replaces a table for every later reader without deleting anything, and a
save stopped part-way is never read (a rerun simply writes a newer version).
Old versions stay for rollback; removing them is left to the operator.

The root comes from the session: `spark.checkpoint.dir` (or the directory
set with SparkContext.setCheckpointDir). Where neither is set and Spark runs
in this process alone, it is the session's warehouse folder; on a cluster that
folder may be local to one machine, so the job fails instead.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

NAMESPACE = "pricewise"
_VERSION_PREFIX = "v="


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "No shared storage folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach.")
    return root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system and no relative parts, the same for every spelling of it."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stored_bytes(spark: SparkSession, pattern: str) -> int:
    """Total size of the files and folders that match `pattern`."""
    fs, jpath = _fs(spark, pattern)
    return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(jpath) or [])


def content_signature(spark: SparkSession, path: str) -> tuple:
    """What changes when the content of `path` does.

    The names, sizes and times of the files and folders directly in it, and the
    number and total size of all files below.
    """
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return ()
    whole = fs.getContentSummary(jpath)
    listed = sorted((st.getPath().getName(), st.getLen(), st.getModificationTime()) for st in fs.listStatus(jpath))
    return (whole.getFileCount(), whole.getLength(), *listed)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def new_version_name() -> str:
    return f"{_VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_complete(spark: SparkSession, folder: str, prefix: str = _VERSION_PREFIX) -> str | None:
    """The newest sub-folder named `<prefix>...` that holds a `_SUCCESS` marker."""
    for name in reversed(list_dirs(spark, folder)):
        if name.startswith(prefix) and path_exists(spark, os.path.join(folder, name, "_SUCCESS")):
            return os.path.join(folder, name)
    return None


class TableStore:
    """Named, versioned Parquet tables under `folder`, or else <storage root>/pricewise/<scope>/."""

    def __init__(self, spark: SparkSession, scope: str = "default", folder: str | None = None):
        self.spark = spark
        self.base = folder or os.path.join(storage_root(spark), NAMESPACE, scope)

    def path(self, name: str) -> str:
        """The folder holding the versions of table `name`."""
        return os.path.join(self.base, name)

    def new_version(self, name: str) -> str:
        """A fresh folder for the next version of `name` (nothing exists there yet)."""
        return os.path.join(self.path(name), new_version_name())

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write `df` as the newest version of `name` and return it read back."""
        target = self.new_version(name)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def versions(self, name: str, part: str = "") -> list[str]:
        """Names of the complete versions of `name`, oldest first; `part` is the folder in them that is written last."""
        folder = self.path(name)
        return [v for v in list_dirs(self.spark, folder) if path_exists(self.spark, os.path.join(folder, v, part, "_SUCCESS"))]

    def current(self, name: str) -> str | None:
        """Folder of the newest complete version of `name`, or None."""
        return latest_complete(self.spark, self.path(name))

    def load(self, name: str) -> DataFrame:
        target = self.current(name)
        if target is None:
            raise FileNotFoundError(f"no complete version of table {name!r} under {self.path(name)}")
        return self.spark.read.parquet(target)

    def load_or_save(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The newest complete version of `name`; without one, the result of `build` is saved first."""
        target = self.current(name)
        return self.save(build(), name) if target is None else self.spark.read.parquet(target)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a small intermediate result as Parquet in the shared folder and read it back.

    Used for per-group results (group counts, percentile bounds, band cut
    keys) that many later steps read: without it every reader would carry,
    and re-run, the whole plan that produced them. One write job cuts the
    lineage, and the Parquet files give the planner exact sizes, so such
    tables can be broadcast on their measured size. Files go to
    <storage root>/pricewise/work/<application id>/<unique name>.
    """
    spark = df.sparkSession
    path = os.path.join(storage_root(spark), NAMESPACE, "work",
                        spark.sparkContext.applicationId, uuid.uuid4().hex)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
