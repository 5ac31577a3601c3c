"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints at most ``2 * h`` bits apart have a common neighbour at most
``h`` bits from each. So every distinct fingerprint emits all values within
``h`` bits, the values are shuffled, and fingerprints that meet at a value are
verified and linked. At most as many distinct fingerprints can meet at a value
as lie in a ball around it, so no group grows with the corpus; copies of a text
share one fingerprint and count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.components import connected_components, cut_lineage

_SEED = 42
_BITS = 64
#: Shingle codes whose bits are counted at once.
_STEP = 1 << 16
#: Stands for a missing id while ids are compared: larger than every id.
_NO_ID = (1 << 63) - 1


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of the lower-cased text's word shingles, as a signed integer.

    A bit is set if more than half the shingles' hashes have it. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle, len(words))
    hashed = xxhash.xxh64_intdigest
    pairs = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    codes = np.fromiter((hashed(data[a:b], _SEED) for a, b in pairs), np.uint64, len(words) - size + 1)
    counts = np.zeros(_BITS, np.int64)
    for at in range(0, len(codes), _STEP):
        part = codes[at : at + _STEP].astype("<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(codes), bitorder="little")
    return int(bits.view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [fingerprint(x.as_py(), shingle) for x in batch["text"].cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["text_code"], pa.array(values, pa.int64())], ["id", "text_code", "fingerprint"])


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    ``max_bits`` is even. Where several values meet, each is linked to the
    smallest of them: all of them are within reach of one another.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the radius of each ball")
    flips = [sum(1 << i for i in c) for n in range(max_bits // 2 + 1) for c in combinations(range(_BITS), n)]
    masks = F.array(*[F.lit(x - (1 << 64) if x >> 63 else x).cast("long") for x in flips])
    balls = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    balls = balls.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("meeting"))
    met = balls.withColumn("first", F.min("fingerprint").over(Window.partitionBy("meeting")))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first")))
    return met.where(F.col("fingerprint") != F.col("first")).where(apart <= max_bits).select("fingerprint", "first").distinct()


def _classes(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text).alias("text_code"), text.alias("text"))
    rows = cut_lineage(rows.mapInArrow(lambda b: _fingerprints(b, shingle), "id long, text_code long, fingerprint long"))
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min(F.struct("id", "text_code")).alias("least")))
    roots = connected_components(near_links(distinct, max_bits))
    linked = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    heads = linked.groupBy("root").agg(F.min(F.struct("least", "fingerprint")).alias("head"))
    members = linked.join(heads, "root").select("fingerprint", F.col("head.least").alias("head"))
    return rows.join(members, "fingerprint")


def near_duplicate_classes(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (signed 64 bits) and ``component_id``.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest id reachable over links, the
    document's own included. Ids are integers.

    Null and blank texts have fingerprint 0 and are linked like any other. Null
    ids never are a component's id unless it has no other. Repeated rows each
    keep a row. An empty table gives an empty result.
    """
    classes = _classes(docs, shingle, max_bits, id_col, text_col)
    shown = lambda c: F.when(c != _NO_ID, c)
    return classes.select(shown(F.col("id")).alias(id_col), "fingerprint", shown(F.col("head.id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each class of near-duplicates: the one with the smallest id.

    Returns the columns of ``docs``. Of rows that repeat the kept one, one stays.
    """
    classes = _classes(docs, shingle, max_bits, id_col, text_col)
    kept = classes.where(F.struct("id", "text_code") == F.col("head")).select(F.col("id").alias("__id"), F.col("text_code").alias("__code")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text, key = F.col("row")[text_col], F.coalesce(F.col("row")[id_col].cast("long"), F.lit(_NO_ID))
    rows = rows.withColumn("__id", key).withColumn("__code", F.xxhash64(text)).join(kept, ["__id", "__code"])
    return rows.dropDuplicates(["__id", "__code"]).select("row.*")
