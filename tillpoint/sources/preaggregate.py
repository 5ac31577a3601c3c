"""The stored semantic pre-aggregate, kept current by adding what has arrived.

Sums and counts are additive, so a refresh aggregates only the rows that arrived
since the last one and stores them as a further part. Readers take all complete
parts and sum over them; an event of last month that arrives today needs no
rewrite. Each part is named after the arrival time up to which it reaches.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.timefns import instant
from tillpoint.operators.metrics import metric_preaggregate
from tillpoint.sources import store

_NAME = "%Y%m%dT%H%M%S%f"


def _parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of each complete part by the arrival time that it reaches."""
    names = [n for n in store.list_dirs(spark, root) if n.startswith("until=")]
    return {n[6:].split("-")[0]: f"{root}/{n}" for n in names if store.exists(spark, f"{root}/{n}/_SUCCESS")}


def refresh(arrivals: DataFrame, root: str, until: str | datetime, **shape) -> None:
    """Add the rows that arrived before ``until`` and after the last refresh.

    ``arrivals`` are transactions with ``arrived_at``; none may still come that
    arrived before ``until``. ``shape`` names the dimensions and grain as in
    :func:`tillpoint.operators.metrics.metric_preaggregate`. A refresh that is run
    twice, or one that an earlier refresh has gone past, adds nothing.
    """
    root, end = root.rstrip("/"), instant(until)
    parts = _parts(arrivals.sparkSession, root)
    if parts and max(parts) >= end.strftime(_NAME):
        return
    fresh = arrivals.where(F.col("arrived_at") < F.lit(end))
    if parts:
        last = datetime.strptime(max(parts), _NAME).replace(tzinfo=timezone.utc)
        fresh = fresh.where(F.col("arrived_at") >= F.lit(last))
    metric_preaggregate(fresh, **shape).write.parquet(f"{root}/until={end.strftime(_NAME)}-{uuid.uuid4().hex[:8]}")


def read(spark: SparkSession, root: str) -> DataFrame:
    """All complete parts; :func:`tillpoint.operators.metrics.query_preaggregate` sums over them."""
    return spark.read.parquet(*_parts(spark, root.rstrip("/")).values())


def current(arrivals: DataFrame, root: str, **shape) -> DataFrame:
    """The stored parts, and what has arrived since in the same ``shape``.

    Only later arrivals are read from the raw rows.
    """
    spark = arrivals.sparkSession
    last = datetime.strptime(max(_parts(spark, root.rstrip("/"))), _NAME).replace(tzinfo=timezone.utc)
    later = metric_preaggregate(arrivals.where(F.col("arrived_at") >= F.lit(last)), **shape)
    return read(spark, root).unionByName(later)
