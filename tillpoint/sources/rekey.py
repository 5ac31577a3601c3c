"""Moving a topic to new partitions by message key, in order of publication.

The new topic is a folder for each partition with gzip-compressed records. As in a
broker's log, a record has its position in a segment and each segment has a base
offset; together they give the record's offset. So offsets without gaps need neither
a second write of the records nor one task that sees a whole partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.functions import jsonfields as J
from tillpoint.schema import REGIONS
from tillpoint.session import prepare

PARTITIONS = 12
RECORDS = (
    "msg_partition int, msg_offset long, published_at timestamp, raw string, key string, new_partition int, position long"
)
SEGMENTS = "new_partition int, segment long, first_position long, records long, base_offset long"
# A record's position holds the number of the task that wrote it above this many bits.
_TASK_SHIFT = 33


def payload_text(field: str, raw: str = "raw") -> Column:
    """A text member of the message's payload, exactly as sent; null if there is none."""
    member = J.object_fields(J.parse(raw), "$.payload", [field]).getField(field)
    return F.when(J.is_text(member), J.as_type(member, "string"))


def partition_of(key: str, own: tuple[str, ...], partitions: int) -> Column:
    """The partition of a message with this key.

    Each key of ``own`` has a partition to itself. Other keys share the rest by their
    hash, and messages without a key are spread evenly over the rest.
    """
    rest = partitions - len(own)
    if rest < 1:
        raise ValueError(f"{len(own)} keys with partitions of their own need more than {partitions} partitions")
    spread = F.when(F.col(key).isNull(), F.xxhash64("msg_partition", "msg_offset")).otherwise(F.xxhash64(key))
    partition = F.lit(len(own)) + F.pmod(spread, F.lit(rest))
    for number, name in enumerate(own):
        partition = F.when(F.col(key) == name, number).otherwise(partition)
    return partition.cast("int")


def rekey_topic(
    messages: DataFrame, path: str, key: str = "region", own: tuple[str, ...] = REGIONS, partitions: int = PARTITIONS
) -> None:
    """Copy every message to a new topic at ``path``, keyed by a text field of its payload.

    Messages are copied byte for byte, broken ones too; those without the field have
    no key. Within a partition they lie in order of publication, ties by their old
    partition and offset. A busy key's partition is written by several tasks.
    """
    prepare(messages.sparkSession)
    order = ("new_partition", "published_at", "msg_partition", "msg_offset")
    keyed = messages.select("msg_partition", "msg_offset", "published_at", "raw", payload_text(key).alias("key"))
    records = (
        keyed.withColumn("new_partition", partition_of("key", own, partitions))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("position", F.monotonically_increasing_id())
    )
    writer = records.write.mode("errorifexists").option("compression", "gzip")
    writer.partitionBy("new_partition").parquet(f"{path}/records")

    written = messages.sparkSession.read.schema(RECORDS).parquet(f"{path}/records")
    segments = written.groupBy("new_partition", _segment().alias("segment")).agg(
        F.min("position").alias("first_position"), F.count(F.lit(1)).alias("records")
    )
    # One row for each task and partition that it wrote to.
    earlier = Window.partitionBy("new_partition").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("records").over(earlier), F.lit(0))
    segments.withColumn("base_offset", base).write.mode("errorifexists").parquet(f"{path}/segments")


def _segment() -> Column:
    return F.shiftright("position", _TASK_SHIFT)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """The records of a topic written by :func:`rekey_topic`, with their new offsets."""
    records = spark.read.schema(RECORDS).parquet(f"{path}/records").withColumn("segment", _segment())
    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments").drop("records")
    offset = F.col("base_offset") + F.col("position") - F.col("first_position")
    return records.join(segments, ["new_partition", "segment"]).select(
        "msg_partition", "msg_offset", "published_at", "key", "new_partition", offset.alias("new_offset"), "raw"
    )
