"""The wire envelope: encode transactions, decode and check raw messages.

A message is one JSON document ``{"schema": {...}, "payload": {...}}``. The
schema member is a constant description of the eleven fields; the payload holds
the values with money as JSON numbers and the event time as epoch milliseconds.

Two decoders exist because two consumers read the same topic:

* the hot path (:func:`decode_envelope`) is lenient: every valid JSON message
  becomes a row, and a member that is absent, null or of the wrong JSON type
  takes a default ('' for text, 0 for numbers, the epoch for time);
* the archive path (:func:`decode_envelope_strict`) accepts a message only when
  both members are objects and the payload carries every field with its JSON
  type; everything else is routed to an error output with a reason.

:func:`validate_transactions` applies the API-level rules on top: the typed
fields plus the three enum domains, naming every failing field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import jsonfields as J
from tillpoint.functions.money import money
from tillpoint.functions.timefns import epoch_millis
from tillpoint.session import prepare
from tillpoint.schema import (
    ENUM_DOMAINS,
    ENVELOPE_SCHEMA_JSON,
    MONEY_FIELDS,
    TEXT_FIELDS,
    TX_COLUMNS,
)

KEY = ("msg_partition", "msg_offset")
MAX_MILLIS = (2**63 - 1) // 1000


def envelope_value() -> Column:
    """The wire envelope of the current row's eleven transaction columns.

    Money is written as the exact decimal number, the event time as epoch
    milliseconds; nulls are written as JSON null, never dropped.
    """
    payload = F.struct(
        *[F.col(c) for c in TX_COLUMNS if c != "timestamp"],
        epoch_millis("timestamp").alias("timestamp"),
    )
    return F.concat(
        F.lit('{"schema": '),
        F.lit(ENVELOPE_SCHEMA_JSON),
        F.lit(', "payload": '),
        F.to_json(payload, {"ignoreNullFields": "false"}),
        F.lit("}"),
    )


def encode_envelope(tx: DataFrame) -> DataFrame:
    """One ``value`` JSON text per transaction row, duplicates included."""
    return tx.select(envelope_value().alias("value"))


PARSED = "_v"


def parse_messages(messages: DataFrame, raw: str = "raw") -> DataFrame:
    """Messages with their parsed JSON (``_v``, null when not valid JSON).

    Persist the result to check a batch (for example its broken-message
    budget) and decode it without parsing any message twice; every decoder
    here reuses ``_v`` when it is present.
    """
    prepare(messages.sparkSession)
    return messages.withColumn(PARSED, J.parse(raw))


def _inspect(messages: DataFrame, raw: str = "raw", valid_only: bool = False) -> DataFrame:
    """Parse each message once and expose the payload members as variants.

    With ``valid_only`` a message that is not valid JSON yields no row. That is
    expressed as generating zero or one parsed value per message rather than
    as a filter: the optimizer pushes a filter below the projection that
    parses, which would parse every message twice.
    """
    prepare(messages.sparkSession)
    if PARSED in messages.columns:
        messages = messages.withColumnRenamed(PARSED, "_v_given")
        v = F.col("_v_given")
        rest = [c for c in messages.columns if c != "_v_given"]
    else:
        v = J.parse(raw)
        rest = list(messages.columns)
    if valid_only:
        parsed = messages.select(*rest, F.explode(F.filter(F.array(v), lambda x: x.isNotNull())).alias("_v"))
    else:
        parsed = messages.select(*rest, v.alias("_v"))
    return parsed.withColumns(
        {
            "_schema": J.object_fields(F.col("_v"), "$.schema", ["type"]),
            "_p": J.object_fields(F.col("_v"), "$.payload", TX_COLUMNS),
        }
    )


def _member(name: str) -> Column:
    return F.col("_p").getField(name)


def _typed_ok(name: str) -> Column:
    """True when a payload member is present with its required JSON type."""
    m = _member(name)
    if name in TEXT_FIELDS:
        return J.is_text(m)
    if name in MONEY_FIELDS:
        return J.is_number(m)
    # An integer must also fit its column (int for quantity, bigint for time).
    value = J.as_type(m, "int") if name == "quantity" else _millis_in_range(m)
    return J.is_integer(m) & value.isNotNull()


def _millis_in_range(member: Column) -> Column:
    """Epoch milliseconds that a timestamp can hold (it counts microseconds); else null."""
    millis = J.as_type(member, "bigint")
    return F.when(millis.between(-MAX_MILLIS, MAX_MILLIS), millis)


def _lenient_value(name: str) -> Column:
    m = _member(name)
    if name in TEXT_FIELDS:
        return F.when(J.is_text(m), J.as_type(m, "string")).otherwise(F.lit(""))
    if name in MONEY_FIELDS:
        return F.coalesce(
            F.when(J.is_number(m), J.as_type(m, "decimal(15,2)")), money(F.lit(0))
        )
    if name == "quantity":
        return F.coalesce(F.when(J.is_number(m), J.as_type(m, "int")), F.lit(0))
    millis = F.coalesce(F.when(J.is_number(m), _millis_in_range(m)), F.lit(0).cast("bigint"))
    return F.timestamp_millis(millis)


def _strict_value(name: str) -> Column:
    m = _member(name)
    if name in TEXT_FIELDS:
        return J.as_type(m, "string")
    if name in MONEY_FIELDS:
        return J.as_type(m, "double")
    if name == "quantity":
        return J.as_type(m, "int")
    return F.timestamp_millis(_millis_in_range(m))


def decode_envelope(messages: DataFrame, keep: tuple[str, ...] = KEY) -> DataFrame:
    """Lenient hot-path decode: one typed row per valid-JSON message.

    ``keep`` names message columns carried through (the key by default).
    Unparsable messages give no row; a message without a payload gives an
    all-default row; enum values, quantities and totals pass unchanged.
    """
    inspected = _inspect(messages, valid_only=True)
    return inspected.select(*keep, *[_lenient_value(c).alias(c) for c in TX_COLUMNS])


def decode_every_message(messages: DataFrame, keep: tuple[str, ...] = KEY) -> DataFrame:
    """Lenient decode of all messages, with ``sound``: whether the text is valid JSON.

    Sound rows are those of :func:`decode_envelope`. The others hold defaults and, in
    ``raw``, their text, which sound rows drop. So a batch can be persisted for several
    readers in little memory.
    """
    inspected = _inspect(messages)
    sound = F.col("_v").isNotNull()
    values = [_lenient_value(c).alias(c) for c in TX_COLUMNS]
    return inspected.select(*keep, F.when(~sound, F.col("raw")).alias("raw"), sound.alias("sound"), *values)


def _strict_checks(messages: DataFrame) -> DataFrame:
    inspected = _inspect(messages)
    bad_fields = F.array_compact(
        F.array(*[F.when(~_typed_ok(c), F.lit(c)) for c in TX_COLUMNS])
    )
    error = (
        F.when(F.col("_v").isNull(), F.lit("not valid JSON"))
        .when(F.col("_schema").isNull(), F.lit("schema missing or not an object"))
        .when(F.col("_p").isNull(), F.lit("payload missing or not an object"))
        .when(
            F.size("_bad") > 0,
            F.concat(F.lit("missing or mistyped fields: "), F.array_join("_bad", ", ")),
        )
    )
    return inspected.withColumn("_bad", bad_fields).withColumn("error", error)


def decode_envelope_strict(messages: DataFrame, keep: tuple[str, ...] = KEY) -> DataFrame:
    """Strict archive decode of every message, with ``accepted`` and ``error``.

    Accepted rows carry the payload values with money as doubles exactly as
    sent; rejected rows have null values and a reason in ``error``.
    """
    checked = _strict_checks(messages)
    accepted = F.col("error").isNull()
    values = [F.when(accepted, _strict_value(c)).alias(c) for c in TX_COLUMNS]
    return checked.select(*keep, *values, accepted.alias("accepted"), "error")


def decode_for_repair(messages: DataFrame, keep: tuple[str, ...] = KEY) -> DataFrame:
    """Strict decode that keeps of a rejected message whatever is right by itself.

    Accepted rows are those of :func:`decode_envelope_strict`. In a rejected message a
    value is null only if it is missing or mistyped itself, and text that spells a
    JSON number counts as that number where a number belongs. ``absent`` lists the
    fields that the payload lacks or holds as null; it is null without a payload.
    """
    checked = _strict_checks(messages)
    absent = F.array_compact(
        F.array(*[F.when(_member(c).isNull() | (J.kind(_member(c)) == "VOID"), F.lit(c)) for c in TX_COLUMNS])
    )
    members = [(_member(c) if c in TEXT_FIELDS else J.spelled_number(_member(c))).alias(c) for c in TX_COLUMNS]
    has_payload = F.col("_p").isNotNull()
    read = checked.select(
        *keep,
        F.col("error").isNull().alias("accepted"),
        "error",
        F.when(has_payload, absent).alias("absent"),
        F.when(has_payload, F.struct(*members)).alias("_p"),
    )
    values = [F.when(_typed_ok(c), _strict_value(c)).alias(c) for c in TX_COLUMNS]
    return read.select(*keep, *values, "accepted", "error", "absent")


def accepted_rows(strict: DataFrame) -> DataFrame:
    """The archive's input: accepted messages as transactions."""
    return J.rows_where(strict, lambda r: r["accepted"]).drop("accepted", "error")


def rejected_rows(strict: DataFrame) -> DataFrame:
    """The archive's error output: rejected messages with their reason."""
    return J.rows_where(strict, lambda r: ~r["accepted"])


def validate_transactions(messages: DataFrame, keep: tuple[str, ...] = KEY) -> DataFrame:
    """API-level validation of each valid-JSON message's payload.

    A field fails when absent, null or of the wrong JSON type, and the three
    enum fields also fail outside their domains (exact text). Ranges are not
    checked: an integer too large for its column is an integer, and only its typed
    value is null. ``errors`` lists the failing field names in ascending order; the
    typed values ride along so valid records can be passed on (see
    :func:`valid_records`).
    """
    inspected = _inspect(messages, valid_only=True)

    def ok(name: str) -> Column:
        whole = name in ("quantity", "timestamp")
        typed = J.is_integer_of_any_size(_member(name)) if whole else _typed_ok(name)
        if name in ENUM_DOMAINS:
            typed = typed & F.coalesce(
                J.as_type(_member(name), "string").isin(*ENUM_DOMAINS[name]), F.lit(False)
            )
        return typed

    errors = F.array_sort(
        F.array_compact(F.array(*[F.when(~ok(c), F.lit(c)) for c in sorted(TX_COLUMNS)]))
    )
    checked = inspected.withColumn("errors", errors)
    values = [
        (J.as_type(_member(c), "decimal(15,2)") if c in MONEY_FIELDS else _strict_value(c)).alias(c)
        for c in TX_COLUMNS
    ]
    return checked.select(
        *keep, (F.size("errors") == 0).alias("valid"), "errors", *values
    )


def valid_records(checked: DataFrame) -> DataFrame:
    """Valid records from :func:`validate_transactions`, typed, money exact."""
    return J.rows_where(checked, lambda r: r["valid"]).select(*TX_COLUMNS)


def invalid_records(checked: DataFrame) -> DataFrame:
    """The error output of :func:`validate_transactions`."""
    return J.rows_where(checked.select(*KEY, "valid", "errors"), lambda r: ~r["valid"]).select(
        *KEY, "errors"
    )
