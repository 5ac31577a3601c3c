"""Generations and manifests: replacing a table's content without overwriting it.

A maintenance job (compaction, a rebuild, expiry) never rewrites files that a
reader may be scanning. It writes a new *generation* folder under the table
root and readers pick the newest complete one. Expiry keeps most month folders
as they are, so its new generation is a *manifest*: a small list of the folders
that make up the table, some new, some reused.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_manifest"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the visible sub-folders of ``root`` (empty when it does not exist)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def new_generation(root: str) -> str:
    """Path of a fresh generation folder; names sort by creation time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/generation={stamp}-{uuid.uuid4().hex[:8]}"


def write_generation(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new generation of the table at ``root``; return its path."""
    path = new_generation(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_routed(df: DataFrame, flag: str, path: str) -> DataFrame:
    """Write rows once, with a folder for each value of the boolean ``flag``; read them back.

    Consumers of one kind of rows read only its folder, and no row is computed
    twice to tell the kinds apart.
    """
    df.write.mode("errorifexists").partitionBy(flag).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def latest_generation(spark: SparkSession, root: str) -> str | None:
    """The newest complete generation of the table at ``root``, if any."""
    for name in reversed(list_dirs(spark, root)):
        path = f"{root.rstrip('/')}/{name}"
        if name.startswith("generation=") and exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def write_manifest(spark: SparkSession, folder: str, members: list[str]) -> str:
    """Record the folders that make up one table version; return the manifest path."""
    path = f"{folder.rstrip('/')}/{MANIFEST}"
    rows = [(m,) for m in members]
    spark.createDataFrame(rows, "path string").coalesce(1).write.mode("errorifexists").text(path)
    return path


def read_manifest(spark: SparkSession, manifest: str) -> list[str]:
    """Folders listed by a manifest (one small file, bounded by the partition count)."""
    return sorted(r.value for r in spark.read.text(manifest).collect())
