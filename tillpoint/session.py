"""Session settings every job relies on, and shared work folders.

Jobs run inside a session someone else may own, so each entry point calls
:func:`prepare` to pin the settings the semantics depend on (UTC days, exact
JSON validity, timestamp statistics in written Parquet). Intermediate tables
are written under the cluster's shared checkpoint folder, never under a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    # Days, hours and minutes are UTC calendar units.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object that repeats a key is still a valid JSON document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # INT96 timestamps carry no min/max statistics; micros do, so time
    # filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Runtime re-planning: coalesce small shuffles, split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the engine's semantics depend on."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting (a developer machine or a test) gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for intermediate tables"
            )
        root = tempfile.mkdtemp(prefix="tillpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tillpoint/{name}/{uuid.uuid4().hex}"
