"""Typed access to JSON fields through Spark's VARIANT type.

A message is parsed once (null exactly when the text is not a valid JSON
document). Members are then read by casting the variant to a
struct of variant fields, so each member keeps its JSON type: a quantity sent
as ``"3"`` is text, not a number, and can be told apart from ``3``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_KINDS = ("DOUBLE", "FLOAT")


def parse(raw: Column | str) -> Column:
    """Parsed JSON text, for :func:`object_fields`; null when the text is not one valid JSON document.

    The parser stops after the first value and ignores what follows it. So the
    text is parsed as the first element of an array that ends with the text's own
    hash: only if exactly one document stands before the hash is it the second
    element. The array is bound to a lambda variable, which keeps one parse. The
    document stays in the array, as taking it out would copy all of it.
    """
    text = F.col(raw) if isinstance(raw, str) else raw
    end = F.xxhash64(text).cast("string")
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    whole = F.transform(
        F.array(framed),
        lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == end, v),
    )
    return F.get(whole, F.lit(0))


def object_fields(parsed: Column, path: str, names: Iterable[str]) -> Column:
    """The JSON object at ``path`` of a text from :func:`parse`, as a struct of variant members.

    Null when there is nothing at ``path`` or it is not an object; a missing
    member is a null field.
    """
    ddl = ", ".join(f"`{n}`: variant" for n in names)
    return F.try_variant_get(parsed, f"$[0]{path.removeprefix('$')}", f"struct<{ddl}>")


def kind(member: Column) -> Column:
    """The JSON type of a variant member: STRING, BIGINT, DECIMAL(p,s), VOID..."""
    return F.schema_of_variant(member)


def is_text(member: Column) -> Column:
    return F.coalesce(kind(member) == F.lit("STRING"), F.lit(False))


def is_integer(member: Column) -> Column:
    return F.coalesce(kind(member).isin(*INTEGER_KINDS), F.lit(False))


def is_integer_of_any_size(member: Column) -> Column:
    """Like :func:`is_integer`, and true for integers of up to 38 digits that no column holds."""
    beyond = kind(member).rlike(r"^DECIMAL\(\d+,0\)$") & as_type(member, "bigint").isNull()
    return is_integer(member) | F.coalesce(beyond, F.lit(False))


def is_number(member: Column) -> Column:
    """True for JSON numbers: integers, decimals (DECIMAL(p,s)) and doubles."""
    number = kind(member).isin(*INTEGER_KINDS, *FLOAT_KINDS) | kind(member).startswith("DECIMAL(")
    return F.coalesce(number, F.lit(False))


# The grammar of a JSON number, without spaces around it.
NUMBER_TEXT = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def spelled_number(member: Column) -> Column:
    """The member, or the number that it spells if it is a text like ``"3"``."""
    text = F.when(is_text(member), as_type(member, "string"))
    return F.coalesce(F.when(text.rlike(NUMBER_TEXT), F.try_parse_json(text)), member)


def as_type(member: Column, ddl: str) -> Column:
    """Cast a variant member to a Spark type; null when it does not fit."""
    return F.try_variant_get(member, "$", ddl)


def rows_where(df: DataFrame, condition: Callable[[Column], Column]) -> DataFrame:
    """The rows of ``df`` meeting ``condition`` (a function of the row struct).

    Written as a generator of zero or one row per input row instead of a
    filter: the optimizer pushes a filter below the projection that computes
    its columns and substitutes their expressions, so a condition on parsed
    JSON would parse every message again. A generator keeps one evaluation.
    """
    packed = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.explode(F.filter(F.array(packed), condition)).alias("_row")).select("_row.*")
