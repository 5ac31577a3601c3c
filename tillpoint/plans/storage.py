"""Jobs that write tables: hot appends, archive, history loads, maintenance, exports.

Each job takes ``(spark, folder, ...)`` plus an optional ``store`` folder for
what it writes; by default a fresh folder under the cluster's shared checkpoint
root. A job returns the written data read back from storage, so the result
reflects what readers of the table will see and its lineage starts at the files.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.timefns import instant
from tillpoint.operators import kpis, metrics, pricing, rollups, tiers
from tillpoint.plans import defaults as D
from tillpoint.schema import HOT, TX_COLUMNS
from tillpoint.session import work_dir
from tillpoint.sources import archive, envelope, export, history, hot, preaggregate, publish, rekey, repair, store
from tillpoint.sources.commits import CommittedTable
from tillpoint.sources.tables import read_table, spread


def _store(spark: SparkSession, store_dir: str | None, name: str) -> str:
    return store_dir.rstrip("/") if store_dir else work_dir(spark, name)


def write_hot(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Write the hot rows as one batch of the month-partitioned hot table."""
    path = f"{_store(spark, store_dir, 'write_hot')}/hot"
    hot.write_hot(read_table(spark, folder, "pos_hot"), path, batch_id=0)
    return hot.read_hot(spark, path, with_month=True)


def write_archive(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Archive strictly valid messages in hourly UTC folders; read the archive back."""
    root = _store(spark, store_dir, "write_archive")
    strict = envelope.decode_envelope_strict(spread(read_table(spark, folder, "pos_messages")))
    archive.write_archive(envelope.accepted_rows(strict).select(*TX_COLUMNS), f"{root}/archive", batch_id=0)
    return archive.read_archive(spark, f"{root}/archive")


def repair_rejected(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Repair the messages that the archive rejected and archive them; the outcome of each.

    With the ``store_dir`` of :func:`write_archive` the repaired rows join its archive,
    and a second run adds only what has become repairable since. The table under
    ``repairs`` keeps the messages set aside, each with its text and a reason.
    """
    root = _store(spark, store_dir, "repair_rejected")
    read = envelope.decode_for_repair(spread(read_table(spark, folder, "pos_messages")), keep=(*envelope.KEY, "raw"))
    read = read.withColumn("raw", F.when(~F.col("accepted"), F.col("raw")))
    decoded = store.write_routed(read, "accepted", f"{root}/decoded={uuid.uuid4().hex}")
    outcomes = repair.repair_rejected(
        decoded.where(~F.col("accepted")),
        decoded.where("accepted"),
        read_table(spark, folder, "product_catalog"),
        CommittedTable(spark, f"{root}/repairs"),
        f"{root}/archive",
    )
    return outcomes.select(*envelope.KEY, "repaired", *TX_COLUMNS)


def rekey_topic(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Move the topic to partitions keyed by region; read the new topic back."""
    path = f"{_store(spark, store_dir, 'rekey_topic')}/topic"
    rekey.rekey_topic(spread(read_table(spark, folder, "pos_messages")), path)
    return rekey.read_topic(spark, path).select(
        "msg_partition", "msg_offset", F.col("key").alias("region"), "new_partition", "new_offset", "raw"
    )


def load_history(
    spark: SparkSession,
    folder: str,
    as_of: str = D.AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Load archived transactions older than the hot cut-off into the cold table.

    The archive holds exactly the messages accepted by strict decoding, so the
    load takes those rows from the topic table and appends the ones before the
    cut-off that no earlier load into ``store_dir`` has taken, stamped with one
    commit time. Returns the rows of this load, read back.
    """
    root = _store(spark, store_dir, "load_history")
    strict = envelope.decode_envelope_strict(spread(read_table(spark, folder, "pos_messages")))
    archived = envelope.accepted_rows(strict)
    stamp = history.load_history(archived, f"{root}/history", as_of)
    return history.read_cold(spark, f"{root}/history").where(F.col("committed_at") == F.lit(stamp))


def nightly_history_load(
    spark: SparkSession, folder: str, nights: tuple[str, ...] = D.NIGHTLY_LOADS, store_dir: str | None = None
) -> DataFrame:
    """Load the archive into the cold table night after night; return the table.

    The archive is decoded once for all nights. The last load is repeated, as a
    scheduler does after a lost reply; it adds nothing.
    """
    root = _store(spark, store_dir, "nightly_history_load")
    messages = spread(read_table(spark, folder, "pos_messages"))
    strict = envelope.decode_envelope_strict(messages, keep=("published_at",))
    archived = f"{root}/accepted={uuid.uuid4().hex}"
    envelope.accepted_rows(strict).write.parquet(archived)
    accepted = spark.read.parquet(archived)
    for night in (*nights, *nights[-1:]):
        history.load_nightly(accepted, f"{root}/history", night)
    cold = history.read_cold(spark, f"{root}/history")
    return cold.select(*TX_COLUMNS, "committed_at", F.to_date("timestamp").alias("event_date"))


def versioned_history(
    spark: SparkSession, folder: str, channel_since: str = D.HISTORY_SCHEMA_CHANGE, store_dir: str | None = None
) -> DataFrame:
    """Commit the history month by month, remove repeated rows, and sum up every state of the table."""
    path = f"{_store(spark, store_dir, 'versioned_history')}/history"
    history.commit_loads(read_table(spark, folder, "pos_history"), path, instant(channel_since).date())
    history.remove_repeats(spark, path)
    return history.commit_totals(spark, path)


def compact_hourly_rollup(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Collapse hourly partial rows into one row per key, as a new generation."""
    root = f"{_store(spark, store_dir, 'compact_hourly_rollup')}/hourly_rollup"
    compacted = rollups.compact_hourly(read_table(spark, folder, "hourly_partials"))
    path = store.write_generation(compacted, root)
    return spark.read.parquet(path)


def compact_product_rollup(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Collapse product partial rows on (date, category, product_id), as a new generation."""
    root = f"{_store(spark, store_dir, 'compact_product_rollup')}/product_rollup"
    compacted = rollups.compact_product(read_table(spark, folder, "product_partials"))
    path = store.write_generation(compacted, root)
    return spark.read.parquet(path)


def rebuild_hourly_rollup(
    spark: SparkSession, folder: str, as_of: str = D.AS_OF, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the hourly rollup from both tiers at the cut-off, as a new generation."""
    root = f"{_store(spark, store_dir, 'rebuild_hourly_rollup')}/hourly_rollup"
    rebuilt = tiers.rebuild_hourly_rollup(
        read_table(spark, folder, "pos_hot"), read_table(spark, folder, "pos_history"), as_of
    )
    path = store.write_generation(rebuilt, root)
    return spark.read.parquet(path)


def metric_preaggregate(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Materialise hourly additive measures over both tiers as a table."""
    root = f"{_store(spark, store_dir, 'metric_preaggregate')}/preaggregate"
    cube = tiers.union_tiers(
        read_table(spark, folder, "pos_hot"), read_table(spark, folder, "pos_history")
    )
    path = store.write_generation(metrics.metric_preaggregate(cube), root)
    return spark.read.parquet(path)


def refresh_preaggregate(
    spark: SparkSession, folder: str, built_until: str = D.LAST_MAINTENANCE, store_dir: str | None = None
) -> DataFrame:
    """Refresh the stored pre-aggregate with new arrivals; answer the monthly report from it.

    Revenue, units, transactions and the average basket by month, region and
    category come from the stored sums and counts alone.
    """
    root = f"{_store(spark, store_dir, 'refresh_preaggregate')}/preaggregate"
    arrivals = tiers.arrivals(read_table(spark, folder, "pos_hot"), read_table(spark, folder, "pos_history"))
    until = arrivals.agg(F.unix_micros(F.max("arrived_at"))).first()[0] or 0
    everything = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=until + 1)
    preaggregate.refresh(arrivals, root, built_until)
    preaggregate.refresh(arrivals, root, everything)
    measures = ["revenue", "units_sold", "transaction_count", "avg_basket_size"]
    report = metrics.query_preaggregate(preaggregate.read(spark, root), measures, ["region", "category"], grain="month")
    return report.select(F.to_date("time").alias("month"), "region", "category", *measures)


def revenue_growth_by_region(
    spark: SparkSession, folder: str, compacted_until: str = D.LAST_MAINTENANCE, store_dir: str | None = None
) -> DataFrame:
    """Monthly revenue growth per region from the compacted rollup and later partial rows."""
    root = f"{_store(spark, store_dir, 'revenue_growth_by_region')}/hourly_rollup"
    partials = read_table(spark, folder, "hourly_partials")
    finished = F.col("hour") < F.lit(instant(compacted_until))
    store.write_generation(rollups.compact_hourly(partials.where(finished)), root)
    compacted = spark.read.parquet(store.latest_generation(spark, root))
    return kpis.revenue_growth_by_region(compacted.unionByName(partials.where(~finished)))


def export_json_lines(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Export the hot rows as JSON lines and read them back with the hot schema."""
    path = f"{_store(spark, store_dir, 'export_json_lines')}/pos_hot.jsonl"
    export.export_json_lines(read_table(spark, folder, "pos_hot"), path)
    return export.read_json_lines(spark, path, HOT)


def publish_events(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Publish every hot row as an envelope message; read the messages back."""
    path = f"{_store(spark, store_dir, 'publish_events')}/topic"
    publish.publish_events(read_table(spark, folder, "pos_hot"), path)
    return publish.read_published(spark, path)


def price_and_publish(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Price till lines, enrich and validate them, publish the valid ones.

    Rejected lines go to an error folder with their reasons. The result is the
    published payloads read back from the topic folder.
    """
    root = _store(spark, store_dir, "price_and_publish")
    lines = read_table(spark, folder, "sale_requests")
    priced = pricing.price_lines(lines)
    enriched = pricing.enrich_products(priced, read_table(spark, folder, "product_catalog"))
    checked = pricing.publish_checks(enriched).persist()
    try:
        export.export_json_lines(pricing.rejected_lines(checked), f"{root}/rejected")
        publish.publish_events(pricing.sale_transactions(checked), f"{root}/topic")
    finally:
        checked.unpersist()
    return published_payloads(spark, f"{root}/topic")


def published_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Payload fields of messages in a topic folder, money as doubles, time as ms."""
    messages = publish.read_published(spark, path).withColumnRenamed("value", "raw")
    strict = envelope.decode_envelope_strict(messages, keep=())
    return envelope.accepted_rows(strict).select(
        *[c for c in TX_COLUMNS if c != "timestamp"],
        F.unix_millis("timestamp").alias("timestamp_ms"),
    )


def read_as_of(spark: SparkSession, folder: str, commit_time: str = D.HISTORY_AS_OF) -> DataFrame:
    """The history table as it stood at a past commit time."""
    return history.read_as_of(read_table(spark, folder, "pos_history"), commit_time)


def expire_hot_table(
    spark: SparkSession, hot_root: str, as_of: str | datetime = D.AS_OF
) -> DataFrame:
    """Apply the 90-day retention to a month-partitioned hot table; return the kept rows."""
    _, kept = hot.expire_hot_table(spark, hot_root, as_of)
    return kept


def scan_history(
    spark: SparkSession, history_root: str, start: str = D.HISTORY_RANGE[0], end: str = D.HISTORY_RANGE[1]
) -> DataFrame:
    """Cold rows in an event-time range from a stored cold table."""
    return history.scan_tier(spark, history_root, start, end)
