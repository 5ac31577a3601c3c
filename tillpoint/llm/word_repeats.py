"""Substring deduplication of word sequences by prefix-partitioned suffix trees.

A suffix is the word sequence that starts at one word of one document. Suffixes
are split by their prefix into groups of bounded size: the prefix is a code of
the first ``window`` words, and as many of its leading bits make up the group as
the corpus needs. Inside a group, sorted suffixes with one code are the leaves
below one node of the suffix tree at depth ``window``; every such deep node with
leaves in two documents is a repeat, and overlapping repeats join into maximal
repeated passages, which the later document loses.

Codes have 64 bits besides the group's own, so even a corpus of 10**13 words is
expected to hold only a few chance matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm import packed

_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SENT = "chunk long, bucket long, codes binary, owners binary, counts binary"
_ANSWER = "chunk long, bucket long, bits binary"
#: Words are at least one byte and a separator.
_LEAST_WORD_BYTES = 6
#: Words with more bytes have a code of their own kind.
_LONG_WORD = 16


class _Windows:
    """Word spans of a chunk's documents and the distinct windows over them."""

    def __init__(self, texts: packed.Texts, window: int, bits: int):
        data, offsets = texts
        word = ~_IS_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.r_[False, word[:-1]] & ~edge[:-1]
        after = np.r_[word[1:], False] & ~edge[1:]
        self.starts = np.flatnonzero(word & ~before)
        self.ends = np.flatnonzero(word & ~after) + 1
        self.doc = np.searchsorted(offsets, self.starts, side="right") - 1
        codes = packed.span_codes(packed.byte_prefix_codes(data), self.starts, self.ends)
        # The rolling code can be equal for long words of two letters in a certain pattern.
        for i in np.flatnonzero(self.ends - self.starts > _LONG_WORD).tolist():
            codes[i] = xxhash.xxh3_64_intdigest(data[self.starts[i] : self.ends[i]])
        first = np.flatnonzero(self.doc[window - 1 :] == self.doc[: len(self.doc) - window + 1]) if len(codes) >= window else np.zeros(0, np.int64)
        words = codes
        codes = packed.span_codes(packed.prefix_codes(words), first, first + window)
        order = np.argsort(codes, kind="stable")
        heads = packed.cuts(codes[order])
        self.first = first[order]  # word at which each window starts, equal windows together
        self.sizes = np.diff(np.r_[heads, len(order)])
        self.codes = codes[order[heads]]
        self.owner = self.doc[self.first[heads]]  # the earliest document that has the window
        # The group comes from a second code, so its bits add to those compared within it.
        prefix = self.first[heads]
        self.buckets = packed.buckets_of(packed.span_codes(packed.prefix_codes(packed.mix(words)), prefix, prefix + window), bits)
        self.sent = np.lexsort((self.owner, self.buckets))


def _send(table: pa.Table, window: int, bits: int) -> pa.Table:
    table = packed.ordered(table, "id", "text")
    ids, w = packed.ids_of(table["id"]), _Windows(packed.texts_of(table["text"]), window, bits)
    rows: dict[str, list] = {"chunk": [], "bucket": [], "codes": [], "owners": [], "counts": []}
    heads = packed.cuts(w.buckets[w.sent])
    for part in np.split(w.sent, heads[1:]) if len(heads) else []:
        runs = packed.cuts(w.owner[part])
        rows["chunk"].append(table[packed.CHUNK][0].as_py())
        rows["bucket"].append(int(w.buckets[part[0]]))
        rows["codes"].append(w.codes[part].tobytes())
        rows["owners"].append(ids[w.owner[part[runs]]].tobytes())
        rows["counts"].append(np.diff(np.r_[runs, len(part)]).astype(np.int32).tobytes())
    return pa.table(rows, schema=pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("codes", pa.binary()), ("owners", pa.binary()), ("counts", pa.binary())]))


def _answer(table: pa.Table) -> pa.Table:
    """For each code that a chunk sent: whether an earlier document elsewhere has it."""
    codes, sizes = packed.joined(table["codes"], np.uint64)
    owner = np.repeat(packed.joined(table["owners"], np.int64)[0], packed.joined(table["counts"], np.int32)[0])
    order = np.argsort(codes)
    heads = packed.cuts(codes[order])
    earliest = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff(np.r_[heads, len(order)]))
    found = np.empty(len(codes), bool)
    found[order] = earliest < owner[order]
    bits = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum(sizes)[:-1])]
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "bits": pa.array(bits, pa.binary())})


def _remove(table: pa.Table, answers: pa.Table, window: int, bits: int) -> pa.Table:
    if not len(table):
        return _result(table, np.zeros(0, np.int64), np.zeros(0, np.int64), table["text"])
    table = packed.ordered(table, "id", "text")
    ids, texts = packed.ids_of(table["id"]), packed.texts_of(table["text"])
    w = _Windows(texts, window, bits)
    heads = packed.cuts(w.buckets[w.sent])
    by_bucket = dict(zip(answers["bucket"].to_pylist(), answers["bits"].to_pylist(), strict=True))
    found = np.zeros(len(w.codes), bool)
    for part in np.split(w.sent, heads[1:]) if len(heads) else []:
        packed_bits = np.frombuffer(by_bucket[int(w.buckets[part[0]])], np.uint8)
        found[part] = np.unpackbits(packed_bits, count=len(part)).astype(bool)
    later = ids[w.doc[w.first]] > np.repeat(ids[w.owner], w.sizes)
    hits = w.first[later | np.repeat(found, w.sizes)]
    steps = np.zeros(len(w.starts) + 1, np.int64)
    steps[hits] += 1
    steps[hits + window] -= 1
    gone = np.cumsum(steps[:-1]) > 0
    n = len(table)
    n_words, n_removed = np.bincount(w.doc, minlength=n), np.bincount(w.doc[gone], minlength=n)
    # A removed word goes with the white space up to the next word.
    until = np.minimum(np.r_[w.starts[1:], len(texts.data)], texts.offsets[w.doc + 1])
    cut = np.zeros(len(texts.data) + 1, np.int8)
    cut[w.starts[gone]] += 1
    cut[until[gone]] -= 1
    keep = np.cumsum(cut[:-1], dtype=np.int8) == 0
    offsets = np.r_[0, np.cumsum(keep)][texts.offsets]
    missing = table["text"].is_null().to_numpy()
    return _result(table, n_words, n_removed, packed.text_column(texts.data[keep], offsets, missing))


def _result(table: pa.Table, n_words: np.ndarray, n_removed: np.ndarray, kept: pa.Array) -> pa.Table:
    return pa.table({"rest": packed.nullable(table["rest"]), "n_words": n_words.astype(np.int64), "n_removed": n_removed.astype(np.int64), "kept_text": kept})


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut passages of ``window`` words or more that a document with a smaller id has too.

    Words are separated by ASCII white space. A word goes if any window over it
    also starts in a document with a smaller id, judged on the texts as given.
    Returns every row and column of ``docs``, the text without the removed words
    and the white space after them, and the new columns ``n_words`` and
    ``n_removed``; columns that already have these names are replaced. Ids are
    integers.

    Null text: no words, still null. Null id: later than every other id.
    Rows that share an id don't remove each other's words. An empty table gives
    an empty result.
    """
    size = packed.total_bytes(docs, text_col)
    bits = packed.bucket_bits(size // _LEAST_WORD_BYTES)
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "n_removed", text_col.lower())]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*rest).alias("rest"))
    rows = packed.deal_chunks(rows, "id", "text", size)
    sent = rows.groupBy(packed.CHUNK).applyInArrow(lambda t: _send(t, window, bits), _SENT)
    answers = sent.groupBy("bucket").applyInArrow(_answer, _ANSWER)
    result = rows.schema["rest"].dataType.simpleString()
    out = rows.groupBy(packed.CHUNK).cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda t, a: _remove(t, a, window, bits), f"rest {result}, n_words long, n_removed long, kept_text string"
    )
    names = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    columns = [F.col("kept_text").alias(c) if c.lower() == text_col.lower() else F.col(f"rest.`{c}`") for c in names]
    return out.select(*columns, "n_words", "n_removed")
