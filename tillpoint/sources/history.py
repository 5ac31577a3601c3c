"""The cold history table: loads, layouts, time-travel and evolved reads.

The table is a series of atomic commits (:mod:`tillpoint.sources.commits`), so a
reader sees a load whole or not at all and can go back to any earlier state. Every
load also stamps its rows with one ``committed_at`` instant; as long as loads only
append, "the table as it stood at time T" is a plain filter on it.
Rows keep all their values in the data files; partition folders are derived
copies (``p_region``, ``p_category``, ``p_day``), so a null or an empty region
and text with odd case or spaces read back exactly as stored.

Layouts: by region and category, matching per-region reports; the same with UTC
event days below (used by loads); by region and day; or by day alone. Those with
days let time-range scans skip folders.
A table whose layout changed is read one layout at a time and unioned.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.money import SUM_MONEY, conform_money, sum_money
from tillpoint.functions.timefns import instant
from tillpoint.schema import HISTORY, HISTORY_COLUMNS, TX_COLUMNS
from tillpoint.sources.commits import CommittedTable, Part, State

_EPOCH = datetime.fromtimestamp(0, timezone.utc)

LAYOUTS = {
    "region_category": ("p_region", "p_category"),
    "region_category_day": ("p_region", "p_category", "p_day"),
    "region_day": ("p_region", "p_day"),
    "day": ("p_day",),
}


def _partition_copies(df: DataFrame, layout: str) -> DataFrame:
    cols = {
        "p_region": F.col("region"),
        "p_category": F.col("category"),
        "p_day": F.date_format("timestamp", "yyyy-MM-dd"),
    }
    return df.withColumns({c: cols[c] for c in LAYOUTS[layout]})


def _laid_out(df: DataFrame, layout: str) -> DataFrame:
    """History rows with their folder columns, ready to be written.

    Rows are rebalanced on the folder columns first: adaptive execution gives
    each folder few, well-filled files and splits a folder that holds a large
    share of the rows over several tasks.
    """
    parts = LAYOUTS[layout]
    rows = _partition_copies(df.select(*[c for c in HISTORY_COLUMNS if c in df.columns]), layout)
    return rows.hint("rebalance", *parts).sortWithinPartitions(*parts, "timestamp")


def write_history(df: DataFrame, path: str, layout: str = "region_category") -> None:
    """Append history rows to a folder of history files, outside any committed table."""
    _laid_out(df, layout).write.mode("append").partitionBy(*LAYOUTS[layout]).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read one layout of the cold table with the declared 13-column schema.

    Files written before a column was added read that column as null.
    """
    return spark.read.schema(HISTORY).parquet(path)


def history_columns(df: DataFrame) -> DataFrame:
    return df.select(*HISTORY_COLUMNS)


def _layouts(spark: SparkSession, path: str, version: int | None = None) -> list[DataFrame]:
    """The cold table at ``path``, one frame for each layout, with its folder columns."""
    table = CommittedTable(spark, path)
    state = table.latest() if version is None else table.at(version)
    if state is None:
        raise ValueError(f"the table has no commit {version}")
    return [table.read(state.of(layout), HISTORY) for layout in LAYOUTS if state.of(layout)]


def read_cold(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The committed cold table at ``path``, now or as a past commit left it."""
    frames = [history_columns(df) for df in _layouts(spark, path, version)]
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], HISTORY)


def write_part(table: CommittedTable, rows: DataFrame, layout: str) -> Part:
    """Write history rows as a part of the cold table; a commit has to add it."""
    return table.write(_laid_out(rows, layout), layout, partition_by=LAYOUTS[layout])


def _load(
    archive: DataFrame, path: str, plan: Callable[[State], tuple[DataFrame, datetime, dict] | None], layout: str
) -> datetime | None:
    """Append what ``plan`` takes from the archive, and its notes, as one commit.

    ``plan`` gets the table's state and returns the rows, their commit time and the
    notes that tell later loads what this one has taken, or None to add nothing.
    If another load commits meanwhile, the plan is made anew.
    """
    table = CommittedTable(archive.sparkSession, path)
    while True:
        before = table.latest()
        planned = plan(before)
        if planned is None:
            return None
        rows, stamp, notes = planned
        rows = rows.select(*TX_COLUMNS, F.lit(stamp).alias("committed_at"), F.lit(None).cast("string").alias("channel"))
        part = write_part(table, rows, layout)
        after = table.commit(lambda now: now.changed([part], notes=notes) if now.version == before.version else None)
        if part in after.parts:
            return stamp


def _micros(time: datetime) -> int:
    return (time - _EPOCH) // timedelta(microseconds=1)


def load_history(
    archive: DataFrame,
    path: str,
    as_of: str | datetime,
    hot_days: int = 1,
    committed_at: datetime | None = None,
    layout: str = "region_category_day",
) -> datetime:
    """Load archived rows older than the hot cut-off that no earlier load has taken.

    ``archive`` has the topic key (``msg_partition``, ``msg_offset``) beside the
    transaction. A load commits its rows together with its cut-off and the offsets
    it has seen. So a repeated load adds nothing, one that died halfway is simply
    run again, and the next one takes the rows that have aged past the cut-off
    since then and late events in newer messages. Cut-offs may not go back. An
    archive without the key can't be told apart from earlier loads and is loaded
    whole.

    Every row of the load gets the same ``committed_at``, later than that of any
    earlier load; ``channel`` is null for archive loads. Returns that commit
    instant so callers can read back exactly this load.
    """
    limit = instant(as_of) - timedelta(days=hot_days)
    keyed = {"msg_partition", "msg_offset"} <= set(archive.columns)

    def plan(table: State) -> tuple[DataFrame, datetime, dict]:
        now = _micros(instant(committed_at or datetime.now(timezone.utc)))
        stamp = max(now, table.notes.get("committed_at", now - 1) + 1)
        rows, notes = archive.where(F.col("timestamp") < F.lit(limit)), {"committed_at": stamp}
        if keyed:
            seen = {int(p): tuple(bounds) for p, bounds in table.notes.get("seen", {}).items()}
            if any(cut > _micros(limit) for _, cut in seen.values()):
                raise ValueError("an earlier load already went past this cut-off")
            if seen:
                bounds = F.create_map(*[F.lit(x) for p, b in seen.items() for x in (p, F.struct(F.lit(b[0]), F.lit(b[1])))])
                own = F.try_element_at(bounds, F.col("msg_partition"))
                taken = (F.col("msg_offset") < own["col1"]) & (F.unix_micros("timestamp") < own["col2"])
                rows = rows.where(~F.coalesce(taken, F.lit(False)))
            # One entry for each of the topic's partitions, which its configuration bounds.
            offsets = archive.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
            notes["seen"] = seen | {p: (end, _micros(limit)) for p, end in offsets}
        return rows, _EPOCH + timedelta(microseconds=stamp), notes

    return _load(archive, path, plan, layout)


def load_nightly(archive: DataFrame, path: str, load_time: str | datetime, hot_days: int = 1) -> None:
    """Append what a nightly load at ``load_time`` takes and no earlier load has taken.

    ``archive`` has ``published_at`` beside the transaction. A load takes rows
    published before ``load_time`` whose event lies more than ``hot_days`` before
    it, so each load covers all that earlier ones did, and the last one's time
    tells which rows are new, late events included. Running a load again, at once
    or after later ones, changes nothing.
    """
    time = instant(load_time)

    def due(at: datetime) -> Column:
        return (F.col("published_at") < F.lit(at)) & (F.col("timestamp") < F.lit(at - timedelta(days=hot_days)))

    def plan(table: State) -> tuple[DataFrame, datetime, dict] | None:
        last = table.notes.get("loaded_until")
        if last is not None and last >= _micros(time):
            return None
        rows = archive.where(due(time))
        if last is not None:
            rows = rows.where(~due(_EPOCH + timedelta(microseconds=last)))
        return rows, time, {"loaded_until": _micros(time)}

    _load(archive, path, plan, "region_category_day")


def split_history(history: DataFrame) -> list[tuple[date, DataFrame]]:
    """History rows by the UTC month of their load, oldest first."""
    month = F.to_date(F.date_trunc("month", "committed_at"))
    months = sorted(r[0] for r in history.select(month).distinct().collect())
    return [(m, history.where(month == F.lit(m))) for m in months]


def commit_loads(history: DataFrame, path: str, channel_since: date) -> None:
    """Commit history to the cold table at ``path``, one commit for each month of loads.

    Loads before ``channel_since`` have no ``channel`` column and lie by region and
    category; later ones have it and lie by region and event day. A month that is
    committed already is passed over.
    """
    table = CommittedTable(history.sparkSession, path)
    for month, rows in split_history(history):
        name = month.isoformat()
        repeated = lambda state, name=name: name <= state.notes.get("load_month", "")
        if repeated(table.latest()):
            continue
        old = month < channel_since
        part = write_part(table, rows.drop("channel") if old else rows, "region_category" if old else "region_day")
        notes, event = {"load_month": name}, {"load_month": name}
        table.commit(lambda now, part=part, done=repeated, n=notes, e=event: None if done(now) else now.changed([part], notes=n, event=e))


def remove_repeats(spark: SparkSession, path: str) -> None:
    """Keep the earliest of the cold rows that agree in all transaction columns, as one commit.

    Rows stay in their layout, and rows that other writers commit meanwhile stay
    too. Without repeats nothing is committed. The earlier files remain, so earlier
    states can still be read.
    """
    table = CommittedTable(spark, path)
    before = table.latest()
    used = [layout for layout in LAYOUTS if before.of(layout)]
    frames = [history_columns(table.read(before.of(layout), HISTORY)).withColumn("layout", F.lit(layout)) for layout in used]
    if not frames:
        return
    earliest = F.min(F.struct("committed_at", "layout", "channel")).alias("earliest")
    kept = reduce(DataFrame.unionByName, frames).groupBy(*TX_COLUMNS).agg(earliest, F.count(F.lit(1)).alias("copies"))
    if kept.where("copies > 1").isEmpty():
        return
    rows = kept.select(*TX_COLUMNS, "earliest.*")
    parts = [write_part(table, rows.where(F.col("layout") == layout), layout) for layout in used]
    table.commit(lambda now: now.changed(parts, drop=before.parts))


def commit_totals(spark: SparkSession, path: str) -> DataFrame:
    """One row per commit: the rows and the revenue of the cold table right after it.

    Parts never change, so each is summed once, however many commits it is in.
    """
    table = CommittedTable(spark, path)
    states = [table.at(v) for v in range(1, table.latest().version + 1)]
    live = [(s.version, f"p{p.name}") for s in states for p in s.parts]
    amount = F.coalesce(conform_money("total_amount"), F.lit(0))
    totals = []
    for layout in LAYOUTS:
        parts = list({p for s in states for p in s.of(layout)})
        if parts:
            sums = table.read(parts, HISTORY).groupBy("part").agg(F.count(F.lit(1)).alias("n"), sum_money(amount).alias("money"))
            totals.append(sums)
    commits = spark.createDataFrame([(s.version, s.event.get("load_month")) for s in states], "version int, load_month string")
    if not totals:
        totals = [spark.createDataFrame([], "part string, n long, money decimal(38,2)")]
    members = spark.createDataFrame(live, "version int, part string").join(reduce(DataFrame.unionByName, totals), "part")
    sums = members.groupBy("version").agg(F.sum("n").alias("n"), sum_money("money").alias("money"))
    return commits.join(sums, "version", "left").select(
        "version",
        F.to_date("load_month").alias("load_month"),
        F.coalesce("n", F.lit(0).cast("bigint")).alias("table_rows"),
        F.coalesce("money", F.lit(0)).cast(SUM_MONEY).alias("table_revenue"),
    )


def read_as_of(history: DataFrame, commit_time: str | datetime) -> DataFrame:
    """The append-only table as it stood at ``commit_time``."""
    return history.where(F.col("committed_at") <= F.lit(instant(commit_time)))


def read_evolved(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read file sets written before and after a column was added, as one table.

    The declared schema includes the added column; older files read it as null.
    """
    return history_columns(spark.read.schema(HISTORY).option("mergeSchema", "true").parquet(*paths))


def read_mixed_layouts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read one table stored under several partition layouts, without migrating."""
    frames = [history_columns(read_history(spark, p)) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def scan_tier(
    spark: SparkSession, path: str, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Cold rows with ``start <= timestamp < end``, skipping folders outside it.

    When the layout has an event-day folder, the day range becomes a partition
    predicate; the exact time range is applied to the rows (and pushed to the
    Parquet scan for row-group skipping in any layout).
    """
    lo, hi = instant(start), instant(end)
    first, last = lo.strftime("%Y-%m-%d"), (hi - timedelta(microseconds=1)).strftime("%Y-%m-%d")
    ts, found = F.col("timestamp"), []
    for df in _layouts(spark, path) or [read_history(spark, path)]:
        if "p_day" in df.columns:
            df = df.where((F.col("p_day") >= F.lit(first)) & (F.col("p_day") <= F.lit(last)))
        found.append(history_columns(df.where((ts >= F.lit(lo)) & (ts < F.lit(hi)))))
    return reduce(DataFrame.unionByName, found)
