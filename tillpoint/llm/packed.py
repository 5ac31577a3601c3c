"""Corpus-wide matching of packed 64-bit codes.

Repeats are found by comparing a code for every window of every text with all
other windows of the corpus. A row per window would make the shuffle many
times larger than the text, so codes travel as packed binary arrays:

* texts are dealt into *chunks* of a few megabytes by a hash of their content,
  so a hot source or a large group of copies spreads evenly and a lost chunk is
  rebuilt with the same rows;
* a chunk sends each distinct code once, grouped into *buckets* by the code's
  leading bits; a code that a third of the corpus shares costs one entry per
  chunk;
* a bucket compares its codes and answers each chunk in the order asked.

Bucket and chunk counts follow the size of the input, so the memory of one task
stays the same at every size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = "__chunk"
CHUNK_BYTES = 2 << 20
NO_ID = np.iinfo(np.int64).max

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_POWERS_STEP = 1 << 19
#: Powers kept in this process; one table serves every shorter text.
_longest = _POWERS_STEP


class Texts(NamedTuple):
    """Texts as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


def total_bytes(docs: DataFrame, text_col: str) -> int:
    """UTF-8 bytes of all texts plus a little for each row."""
    size = F.sum(F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + F.lit(64))
    return docs.agg(size.alias("size")).first()["size"] or 0


def deal_chunks(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Add the chunk number of each row, decided by its id and text alone."""
    chunks = max(1, -(-size // CHUNK_BYTES))
    return docs.withColumn(CHUNK, F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(chunks)))


def ordered(table: pa.Table, id_col: str, text_col: str) -> pa.Table:
    """The rows of a chunk by id, null ids last; shuffles deliver them in any order."""
    keys = pa.table({"id": table[id_col], "text": table[text_col]})
    order = pc.sort_indices(keys, sort_keys=[("id", "ascending"), ("text", "ascending")], null_placement="at_end")
    return table.take(order)


def _nullable(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_struct(kind):
        return pa.struct([pa.field(f.name, _nullable(f.type)) for f in kind])
    if pa.types.is_list(kind):
        return pa.list_(pa.field(kind.value_field.name, _nullable(kind.value_type)))
    return kind


def nullable(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """The column with fields that may all be null, as a schema given as text declares them."""
    return column.cast(_nullable(column.type))


def ids_of(column: pa.ChunkedArray) -> np.ndarray:
    """Ids as int64; null sorts after every id."""
    return pc.fill_null(column.cast(pa.int64()), int(NO_ID)).to_numpy().astype(np.int64)


def texts_of(column: pa.ChunkedArray) -> Texts:
    """The column's bytes; null is an empty text."""
    filled = pa.concat_arrays(pc.fill_null(column.cast(pa.large_binary()), b"").chunks or [pa.array([], pa.large_binary())])
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1] if len(filled) else np.zeros(1, np.int64)
    data = filled.buffers()[2] if len(filled) else None
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, text_col: str, size: int) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The batch in slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    _, offsets = texts_of(pa.chunked_array([batch[text_col]]))
    edges = np.unique(np.r_[0, np.searchsorted(offsets, np.arange(size, offsets[-1], size)), batch.num_rows]).tolist()
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        part = batch.slice(a, b - a)
        yield part, texts_of(pa.chunked_array([part[text_col]]))


def text_column(data: np.ndarray, offsets: np.ndarray, missing: np.ndarray) -> pa.Array:
    """Texts as an Arrow string column, null where ``missing``."""
    valid = pa.py_buffer(np.packbits(~missing, bitorder="little").tobytes())
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [valid, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())]
    ).cast(pa.string())


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's base and of its inverse, at least ``n`` of each."""
    global _longest
    _longest = max(_longest, -(-n // _POWERS_STEP) * _POWERS_STEP)
    return _powers(_longest)


def mix(code: np.ndarray) -> np.ndarray:
    """Spread a rolling hash over all 64 bits."""
    code = (code ^ (code >> _HALF)) * _MULTIPLIER
    return code ^ (code >> _HALF)


def prefix_codes(values: np.ndarray) -> np.ndarray:
    """Running sums of which :func:`span_codes` takes the hash of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0][: len(values)], out=sums[1:])
    return sums


def byte_prefix_codes(data: np.ndarray) -> np.ndarray:
    return prefix_codes(_BYTE_CODES[data])


def span_codes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of each span's content and length."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def bucket_bits(codes: int, per_bucket: int = 2_000_000) -> int:
    """Leading bits that split so many codes into groups of bounded size."""
    return max(0, (-(-max(codes, 1) // per_bucket) - 1).bit_length())


def buckets_of(codes: np.ndarray, bits: int) -> np.ndarray:
    return (codes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(codes), np.int64)


def cuts(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]]) if len(sorted_values) else np.zeros(0, np.int64)


def joined(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Packed arrays of several rows as one array, and how many values each row has."""
    parts = [np.frombuffer(x.as_buffer(), dtype=dtype) for part in column.chunks for x in part]
    return (np.concatenate(parts) if parts else np.zeros(0, dtype)), np.array([len(x) for x in parts], np.int64)
