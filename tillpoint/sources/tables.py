"""Readers for stored tables, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.schema import TABLES
from tillpoint.session import prepare


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from ``folder`` with its canonical schema."""
    prepare(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work.

    A table of a few large files (or a one-file micro-batch) scans as fewer
    partitions than there are cores; JSON parsing would then run on a few
    cores only. Only in that case the rows are redistributed round-robin;
    a scan that already has enough splits (the normal case at scale) is
    returned untouched, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
