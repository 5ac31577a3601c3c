"""Publishing envelopes to the transaction topic, or to a folder standing in for it.

Messages are unkeyed and gzip-compressed, one JSON document per message. With
``format="kafka"`` the rows go to a topic through Spark's Kafka sink (which must
be on the classpath); with ``format="text"`` they go to gzip text files, one
message per line, which a file-stream reader can consume like a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.sources.envelope import envelope_value


def publish_events(
    tx: DataFrame,
    target: str,
    format: str = "text",
    options: dict[str, str] | None = None,
    key: str | None = None,
) -> None:
    """Encode transactions as envelopes and append them to the event stream.

    ``target`` is a topic name for ``format="kafka"`` and a folder otherwise.
    ``key`` optionally names a column to key messages by (for example region,
    which keeps one region's events in order on one partition); by default
    messages are unkeyed.
    """
    cols = [envelope_value().alias("value")]
    if key is not None:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    messages = tx.select(*cols)
    if format == "kafka":
        (
            messages.write.format("kafka")
            .option("topic", target)
            .option("kafka.compression.type", "gzip")
            .options(**(options or {}))
            .save()
        )
        return
    # Folder messages carry no key: one document per line.
    messages.select("value").write.mode("append").option("compression", "gzip").options(
        **(options or {})
    ).text(target)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages published to a folder, one ``value`` per message."""
    return spark.read.text(path)
