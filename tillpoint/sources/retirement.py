"""Retiring hot rows: what the cold table lacks is archived there before they go."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.timefns import instant
from tillpoint.schema import HOT, MONEY_FIELDS, TX_COLUMNS
from tillpoint.session import work_dir
from tillpoint.sources import history, hot
from tillpoint.sources.commits import CommittedTable

#: Kind of the hot table's parts.
ROWS = "hot"
BLANK, ARCHIVED, ADDED = "blank", "archived", "added"


def write_hot_months(rows: DataFrame, root: str) -> None:
    """Commit hot rows to the table at ``root``, with a folder for each event month."""
    table = CommittedTable(rows.sparkSession, root)
    part = table.write(hot.laid_out(rows), ROWS, partition_by=("ym",))
    table.commit(lambda now: now.changed([part]))


def read_hot_rows(table: CommittedTable) -> DataFrame:
    return table.read(table.latest().of(ROWS), HOT).select(*HOT.fieldNames())


def retire_hot_rows(table: CommittedTable, cold_path: str, as_of: str | datetime, days: int = hot.RETENTION_DAYS) -> DataFrame:
    """Remove hot rows past their retention, after the cold table holds their transactions.

    A due row whose transaction the cold table lacks is first committed there, every
    copy of it; rows without a transaction id just go. Only then does a commit take
    the due rows from the hot table. A run that stops between the two finds its rows
    in the cold table when it is repeated, so nothing is lost or added twice.
    Returns due rows per event date: all, without an id, archived before, and added.

    Parts of the hot table without due rows stay as they are. An empty hot table
    gives no rows.
    """
    spark, parts = table.spark, table.latest().of(ROWS)
    if not parts:
        return spark.createDataFrame([], f"date date, due_rows long, {BLANK} long, {ARCHIVED} long, {ADDED} long")
    # Times count in whole seconds. A plain range and its months let the scan skip all that stays.
    end = (instant(as_of) - timedelta(days=days)).replace(microsecond=0) + timedelta(seconds=1)
    is_due = F.col("timestamp") < F.lit(end)
    due = table.read(parts, HOT).where(is_due & (F.col("ym") <= end.year * 100 + end.month))
    has_id = F.col("transaction_id") != ""
    known = history.read_cold(spark, cold_path).select("transaction_id").where(has_id).distinct().withColumn("known", F.lit(True))
    state = F.when(~has_id, BLANK).when(F.col("known"), ARCHIVED).otherwise(ADDED)
    path = work_dir(spark, "due_rows")
    due.join(known, "transaction_id", "left").withColumn("state", state).drop("known").write.parquet(path)
    judged = spark.read.parquet(path)

    added = judged.where(F.col("state") == ADDED)
    if not added.isEmpty():
        money = {c: F.col(c).cast("double") for c in MONEY_FIELDS}
        rows = added.withColumns(money).select(*TX_COLUMNS, F.lit(instant(as_of)).alias("committed_at"), F.lit(None).cast("string").alias("channel"))
        cold = CommittedTable(spark, cold_path)
        part = history.write_part(cold, rows, "region_category")
        cold.commit(lambda now: now.changed([part]))

    touched = {r[0] for r in judged.select("part").distinct().collect()}
    old = [p for p in parts if f"p{p.name}" in touched]
    if old:
        rest = table.read(old, HOT).where(~F.coalesce(is_due, F.lit(False)))
        new = table.write(hot.laid_out(rest), ROWS, partition_by=("ym",))
        table.commit(lambda now: now.changed([new], drop=old))
    count = lambda name: F.count_if(F.col("state") == name).alias(name)
    return judged.groupBy(F.to_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("due_rows"), *map(count, (BLANK, ARCHIVED, ADDED)))
