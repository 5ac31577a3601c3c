"""JSON-lines export of any result: one JSON object per row, one row per line.

Timestamps are written to the microsecond and decimals as exact numbers, so
reading the files back with the result's own schema gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json_lines(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` as JSON lines at ``path``; null members are written, not dropped."""
    writer = (
        df.write.mode("errorifexists")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines written by :func:`export_json_lines` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )
