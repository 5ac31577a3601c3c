"""Language identification with bit-sliced Bloom filters over byte n-grams.

The filters of all languages lie side by side: a slot holds one bit for each
language, so one lookup tells all languages that contain an n-gram. A document's
n-grams are looked up, each language's bits are counted, the filter's expected
false positives are taken off, and the language with most n-grams left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm import packed
from tillpoint.llm.components import cut_lineage

UNDETERMINED = "und"
_SLOT_BITS = 20
_HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
_BLANK = np.uint32(0x20202020)
#: Bytes looked at together.
_STEP = 1 << 20
#: ASCII letters in lower case; other ASCII characters separate words; bytes of other characters stay.
_FOLD = np.array([b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


class Filters(NamedTuple):
    """``slots``: one row for each 64 languages; bit i of row w belongs to ``languages[64 * w + i]``."""

    languages: list[str]
    slots: np.ndarray


def _grams(texts: packed.Texts) -> np.ndarray:
    """The four bytes from each position. Texts are padded, so what crosses two texts is blank."""
    data = np.r_[_FOLD[texts.data], np.full(3, 32, np.uint8)].astype(np.uint32)
    return data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)


def _padded(text: Column) -> Column:
    return F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit("   "))


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, packed.Texts]]:
    """The batch in slices of about _STEP bytes of text."""
    _, offsets = packed.texts_of(pa.chunked_array([batch["text"]]))
    cuts = np.unique(np.r_[0, np.searchsorted(offsets, np.arange(_STEP, offsets[-1], _STEP)), batch.num_rows])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        part = batch.slice(a, b - a)
        yield part, packed.texts_of(pa.chunked_array([part["text"]]))


def _slots_of(grams: np.ndarray) -> Iterator[np.ndarray]:
    for multiplier in _HASHES:
        yield (grams * multiplier) >> np.uint32(32 - _SLOT_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in _parts(batch):
            grams = _grams(texts)
            langs = part["lang"].dictionary_encode()
            owner = np.repeat(langs.indices.to_numpy(), np.diff(texts.offsets)).astype(np.uint64)
            keys, counts = np.unique((owner << np.uint64(32) | grams)[grams != _BLANK], return_counts=True)
            names = langs.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([names, pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def learn_filters(labelled: DataFrame, documents: int = 4000, grams: int = 30_000, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> Filters:
    """Fit the filters on about ``documents`` labelled documents of each language.

    A language's filter holds its ``grams`` most frequent n-grams, without those
    that are at least twice as frequent in another language. The sample is drawn
    by a hash of the id, so it is the same every time; both bounds keep the model
    and the work to fit it at one size for each language. The sample is read once
    for all languages.
    """
    lang = F.col(lang_col)
    rows = labelled.where(lang.isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not sizes:
        return Filters([], np.zeros((0, 1 << _SLOT_BITS), np.uint64))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, documents / n))]), lang)
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000
    sample = rows.where(drawn).select(lang.alias("lang"), _padded(F.col(text_col)).alias("text"))
    counts = cut_lineage(sample.mapInArrow(_count, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n")))
    totals = {r[0]: r[1] for r in counts.groupBy("lang").agg(F.sum("n")).collect()}
    total = F.element_at(F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, float(n))]), F.col("lang"))
    rates = counts.select("gram", F.struct((F.col("n") / total).alias("rate"), "lang").alias("seen")).groupBy("gram")
    typical = rates.agg(F.collect_list("seen").alias("seen")).select("gram", F.explode(F.filter("seen", lambda x: 2 * x["rate"] > F.array_max("seen")["rate"])).alias("seen"))
    place = F.row_number().over(Window.partitionBy("seen.lang").orderBy(F.desc("seen.rate"), "gram"))
    top = typical.withColumn("place", place).where(F.col("place") <= grams).select("seen.lang", "gram").toArrow()
    languages = sorted(sizes)
    slots = np.zeros((-(-len(languages) // 64), 1 << _SLOT_BITS), np.uint64)
    owner = pc.index_in(top["lang"], value_set=pa.array(languages, top["lang"].type)).to_numpy().astype(np.uint64)
    for at in _slots_of(top["gram"].to_numpy().astype(np.uint32)):
        np.bitwise_or.at(slots, ((owner // 64).astype(np.int64), at), np.uint64(1) << owner % np.uint64(64))
    return Filters(languages, slots)


def _identify(batches: Iterator[pa.RecordBatch], filters: Filters) -> Iterator[pa.RecordBatch]:
    names, slots = filters
    fill = np.array([((slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(names))])
    false_hits = fill ** len(_HASHES)
    for batch in batches:
        for part, texts in _parts(batch):
            grams = _grams(texts)
            places = list(_slots_of(grams))
            seen = grams != _BLANK
            starts = texts.offsets[:-1]
            n = np.maximum(np.add.reduceat(seen, starts, dtype=np.int64), 1)
            hits = np.empty((len(starts), len(names)), np.int64)
            for w, word in enumerate(slots):
                found = np.bitwise_and.reduce([word[at] for at in places])
                for i in range(64 * w, min(64 * w + 64, len(names))):
                    hits[:, i] = np.add.reduceat((found >> np.uint64(i % 64)) & np.uint64(1), starts, dtype=np.int64)
            shares = np.clip((hits / n[:, None] - false_hits) / (1 - false_hits), 0, 1)
            best = shares.argmax(axis=1)
            yield pa.RecordBatch.from_arrays([part["row"], pa.array(names, pa.string()).take(pa.array(best)), pa.array(shares.max(axis=1))], ["row", "lang_pred", "score"])


def identify_languages(docs: DataFrame, filters: Filters, text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text from its n-grams alone.

    Returns the columns of ``docs`` but the text, ``lang_pred`` (one of the
    filters' languages) and ``score``, the share of the text's n-grams that the
    language contains, from 0 to 1; columns that already have these names are
    replaced. Equal shares go to the first language by name.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if the filters know no language. An empty table gives an empty
    result.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score", text_col.lower())]
    text = F.col(text_col)
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct(F.struct(*rest).alias("rest"), has_letter.alias("has_letter")).alias("row"), _padded(text).alias("text"))
    if not filters.languages:
        return rows.select("row.rest.*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(lambda b: _identify(b, filters), f"row {kind}, lang_pred string, score double")
    sure = F.col("row.has_letter")
    return found.select(
        "row.rest.*",
        F.when(sure, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(sure, F.col("score")).otherwise(0.0).alias("score"),
    )
