"""Repairing messages that the archive rejected, where the missing part is known from elsewhere.

Outcomes live in a table with atomic commits. A run first commits what it has
repaired and set aside, then adds the repaired rows to the archive under the run's
own number, then notes that they are there. A run that died in between is finished
by the next one, which writes the same rows over what was left half done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.schema import TX_COLUMNS, TX_DOUBLE
from tillpoint.sources import archive
from tillpoint.sources.commits import CommittedTable, Conflict, State
from tillpoint.sources.envelope import KEY

#: Kind of the table's parts: the outcomes of one run.
OUTCOMES = "outcomes"
# Fields that a till nearly always sends with the same value.
TILL_FIELDS = ("region", "store_type")

OUTCOME = T.StructType(
    [T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType())]
    + TX_DOUBLE.fields
    + [T.StructField(c, T.StringType()) for c in ("reason", "raw")]
    + [T.StructField("repaired", T.BooleanType()), T.StructField("part", T.StringType())]
)


def usual_value(accepted: DataFrame, field: str) -> DataFrame:
    """Each till's most frequent value of a field, ties to the lowest in code-point order."""
    counts = accepted.groupBy("pos_id", field).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), field))[field]
    return counts.groupBy("pos_id").agg(best.alias(f"usual_{field}"))


def repair_messages(rejected: DataFrame, accepted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill in what rejected messages lack; say which ones are whole then, and why others aren't.

    Both inputs come from :func:`~tillpoint.sources.envelope.decode_for_repair`;
    ``rejected`` has ``raw`` as well. An absent or null category comes from the product
    catalog, an absent or null region or store type is the till's usual one in accepted
    messages. A missing schema no longer matters. Nothing else is guessed: a category
    in the wrong type or a missing amount stays as it is. Messages that aren't whole
    have null values and a ``reason``.
    """
    known = catalog.select("product_id", F.col("category").alias("usual_category"))
    rows = rejected.join(known, "product_id", "left")
    for field in TILL_FIELDS:
        rows = rows.join(usual_value(accepted, field), "pos_id", "left")
    filled = {
        c: F.when(F.array_contains("absent", c), F.col(f"usual_{c}")).otherwise(F.col(c)) for c in ("category", *TILL_FIELDS)
    }
    rows = rows.withColumns(filled)
    wrong = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in TX_COLUMNS]))
    # Without a payload the decoder's reason says all there is.
    no_payload = F.when(F.col("error").startswith("schema"), F.lit("payload missing or not an object")).otherwise(F.col("error"))
    reason = F.when(F.col("absent").isNull(), no_payload).when(
        F.size(wrong) > 0, F.concat(F.lit("can't be repaired: "), F.array_join(wrong, ", "))
    )
    rows = rows.withColumn("reason", reason)
    whole = F.col("reason").isNull()
    values = [F.when(whole, F.col(c)).alias(c) for c in TX_COLUMNS]
    return rows.select(*KEY, *values, "reason", "raw", whole.alias("repaired"))


def read_outcomes(table: CommittedTable) -> DataFrame:
    """Every rejected message: repaired by any run, or set aside by the newest one."""
    parts = table.latest().of(OUTCOMES)
    rows = table.read(parts, OUTCOME)
    newest = f"p{parts[-1].name}" if parts else None
    return rows.where(F.col("repaired") | (F.col("part") == F.lit(newest))).drop("part")


def finish_archiving(table: CommittedTable, archive_path: str) -> None:
    """Add committed repairs to the archive that no run has finished adding.

    They lie below the hour folders of their event times, in folders of the run.
    Runs count downwards from -1 there, as an ingest stream counts its batches upwards.
    """
    state = table.latest()
    for part in state.of(OUTCOMES):
        if part.last > state.notes.get("archived", 0):
            rows = table.read([part], OUTCOME).where("repaired")
            archive.write_archive(rows, archive_path, batch_id=-part.last)
            table.commit(lambda now, run=part.last: now.changed(notes={"archived": max(run, now.notes.get("archived", 0))}))


def repair_rejected(
    rejected: DataFrame, accepted: DataFrame, catalog: DataFrame, table: CommittedTable, archive_path: str
) -> DataFrame:
    """Repair rejected messages and archive them; return the outcome of each.

    A message that an earlier run has repaired is passed over, so running again
    archives nothing twice. Messages set aside are tried again, as the catalog or the
    till's other messages may tell more by then.
    """
    finish_archiving(table, archive_path)
    before = table.latest()
    parts = before.of(OUTCOMES)
    if parts:
        done = table.read(parts, OUTCOME).where("repaired").select(*KEY).distinct()
        rejected = rejected.join(done, list(KEY), "left_anti")
    run = parts[-1].last + 1 if parts else 1
    part = table.write(repair_messages(rejected, accepted, catalog), OUTCOMES, run, run, partition_by=("repaired",))

    def add(now: State) -> State | None:
        return now.changed([part]) if now.version == before.version else None

    if part not in table.commit(add).parts:
        raise Conflict("another repair has run meanwhile; run this one again")
    finish_archiving(table, archive_path)
    return read_outcomes(table)
