"""Reading a tier that lives in an external SQL database, in parallel ranges.

Spark splits ``[lower, upper)`` of a numeric, date or timestamp column into
``num_partitions`` strides; the first stride also takes values below ``lower``
and nulls, the last everything from its start up, so every row is read exactly
once whatever the bounds. Bounds default to the column's min and max, read
with one aggregate query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.schema import HOT


def column_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]
) -> tuple[object, object]:
    """Min and max of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).collect()[0]
    return row["LO"] if "LO" in row else row[0], row["HI"] if "HI" in row else row[1]


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int = 8,
    lower: object | None = None,
    upper: object | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``."""
    props = dict(properties or {})
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, column, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None:  # empty table
        return spark.read.jdbc(url, table, properties=props)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(num_partitions))
        .options(**props)
    )
    return reader.load()


def hot_from_jdbc(df: DataFrame) -> DataFrame:
    """Cast a hot tier read over JDBC to the declared hot schema."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in HOT.fields])
