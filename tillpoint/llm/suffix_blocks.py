"""Removal of repeated byte strings by blockwise suffix sorting with a cover sample.

Only repeats of ``length`` bytes matter, so suffixes are ordered by their first
``length`` bytes, one bucket at a time:

1. *Cover sample.* Of the grams inside every ``length``-byte string, the one with
   the smallest code is sampled, the leftmost of equals. Equal strings sample the
   same gram at the same offset, which is what a difference cover guarantees for two suffixes, at
   about one sample per hundred bytes. Neighbouring suffixes that share a sample
   form a run; the code of the whole run is its rank.
2. *Buckets.* Runs are bucketed by sample and rank. Equal ranks resolve long ties
   at once: every suffix of those runs is repeated. A second set of buckets gets the
   lowest and highest rank of each sample in each chunk, which tells whether the
   sample has several ranks. So a sample that a third of all texts hold, each with
   other surroundings, is spread over all buckets. One with a single rank ends there.
3. *Open runs.* Where one sample has several ranks, one run of each rank is
   compared suffix by suffix, again bucket by bucket.

Each step keeps a bounded number of codes in a task, and repeats in thousands of
copies cost one entry per chunk of text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm import packed

_BLOCK = 1 << 16
#: Low bits that hold a gram's place in its block while the smallest code is sought.
_PLACE = np.uint64((1 << 18) - 1)
_RUNS_SENT = "chunk long, kind int, bucket long, samples binary, lowest binary, highest binary, several binary"
_SUFFIXES_SENT = "chunk long, bucket long, codes binary"
_ANSWER = "chunk long, kind int, bucket long, flags binary"
_REPEATED, _OPEN = 1, 2
_RUNS, _SUFFIXES, _SAMPLES = 0, 1, 2


def _window_minima(codes: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in each window, from running minima of aligned blocks."""
    n = len(codes) - width + 1
    padded = np.full(-(-len(codes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(codes)] = codes
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


class _Runs:
    """The runs of a chunk: suffixes first..last (inclusive) with one sample."""

    def __init__(self, texts: packed.Texts, length: int, gram: int, bits: int):
        self.texts, self.length = texts, length
        data, offsets = texts
        # Suffixes shorter than length bytes, which begin near a document's end, take no part.
        short = np.zeros(len(data) + 1, np.int32)
        np.add.at(short, np.maximum(offsets[1:] - length + 1, offsets[:-1]), 1)
        np.add.at(short, offsets[1:], -1)
        whole = np.cumsum(short[:-1]) == 0
        head = np.zeros(len(data) + 1, bool)
        head[offsets] = True
        firsts, lasts, samples, ranks = [], [], [], []
        for at in range(0, len(data) - length + 1, _BLOCK):
            part = data[at : at + _BLOCK + length - 1]
            sums, n = packed.byte_prefix_codes(part), len(part) - length + 1
            if not whole[at : at + n].any():
                continue
            grams = np.arange(len(part) - gram + 1)
            codes = packed.span_codes(sums, grams, grams + gram)
            least = _window_minima((codes & ~_PLACE) | grams.astype(np.uint64), length - gram + 1)
            fits = whole[at : at + n]
            change = np.r_[True, (least[1:] != least[:-1]) | (fits[1:] != fits[:-1])] | head[at : at + n]
            first = np.flatnonzero(change)
            last = np.r_[first[1:], n] - 1
            first, last = first[fits[first]], last[fits[first]]
            firsts.append(first + at)
            lasts.append(last + at)
            samples.append(codes[(least[first] & _PLACE).astype(np.int64)])
            ranks.append(packed.span_codes(sums, first, last + length))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.first, self.last = join(firsts, np.int64), join(lasts, np.int64)
        sample, rank = join(samples, np.uint64), join(ranks, np.uint64)
        self.order = np.lexsort((rank, sample))
        sample, rank = sample[self.order], rank[self.order]
        heads = np.flatnonzero(np.r_[True, (sample[1:] != sample[:-1]) | (rank[1:] != rank[:-1])]) if len(sample) else np.zeros(0, np.int64)
        self.sizes = np.diff(np.r_[heads, len(sample)])
        self.sample, self.rank = sample[heads], rank[heads]
        self.heads, self.buckets = heads, packed.buckets_of(packed.mix(self.sample + self.rank), bits)
        self.sent = np.argsort(self.buckets, kind="stable")
        # The runs at which a new sample starts, the place of each run's sample among them, and their buckets.
        self.samples = packed.cuts(self.sample)
        self.sample_of = np.repeat(np.arange(len(self.samples)), np.diff(np.r_[self.samples, len(self.sample)]))
        self.sample_buckets = packed.buckets_of(packed.mix(self.sample[self.samples]), bits)
        self.samples_sent = np.argsort(self.sample_buckets, kind="stable")

    def suffixes(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and codes of all suffixes of one run of each given rank."""
        chosen = self.order[self.heads[runs]]
        counts = self.last[chosen] - self.first[chosen] + 1
        turn = np.argsort(self.first[chosen])
        positions = np.arange(counts.sum()) - np.repeat(np.cumsum(counts[turn]) - counts[turn] - self.first[chosen][turn], counts[turn])
        sample = np.repeat(self.sample[runs][turn], counts[turn])
        codes = np.empty(len(positions), np.uint64)
        edges = np.searchsorted(positions, np.arange(0, len(self.texts.data) + _BLOCK, _BLOCK))
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a < b:
                at = k * _BLOCK
                sums = packed.byte_prefix_codes(self.texts.data[at : at + _BLOCK + self.length - 1])
                codes[a:b] = packed.span_codes(sums, positions[a:b] - at, positions[a:b] - at + self.length)
        return positions, packed.mix(codes + sample)


def _parts(order: np.ndarray, buckets: np.ndarray) -> list[np.ndarray]:
    """The order cut where the bucket changes."""
    return np.split(order, packed.cuts(buckets[order])[1:]) if len(order) else []


def _read(table: pa.Table, length: int, gram: int, bits: int) -> tuple[pa.Table, _Runs]:
    table = packed.ordered(table, "id", "text")
    return table, _Runs(packed.texts_of(table["text"]), length, gram, bits)


def _send_runs(table: pa.Table, length: int, gram: int, bits: int) -> pa.Table:
    table, r = _read(table, length, gram, bits)
    chunk, last = table[packed.CHUNK][0].as_py(), np.r_[r.samples[1:], len(r.sample)] - 1
    rows = [
        (chunk, _RUNS, int(r.buckets[p[0]]), r.sample[p].tobytes(), r.rank[p].tobytes(), b"", (r.sizes[p] > 1).tobytes())
        for p in _parts(r.sent, r.buckets)
    ]
    for p in _parts(r.samples_sent, r.sample_buckets):
        lowest, highest = r.rank[r.samples[p]].tobytes(), r.rank[last[p]].tobytes()
        rows.append((chunk, _SAMPLES, int(r.sample_buckets[p[0]]), r.sample[r.samples[p]].tobytes(), lowest, highest, b""))
    names = ("chunk", "kind", "bucket", "samples", "lowest", "highest", "several")
    return _rows(rows, names, (pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * 4))


def _rows(rows: list[tuple], names: tuple[str, ...], kinds: tuple[pa.DataType, ...]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})


def _answers(table: pa.Table, kind: int, flags: np.ndarray, sizes: np.ndarray) -> pa.Table:
    parts = [x.tobytes() for x in np.split(flags.astype(np.uint8), np.cumsum(sizes)[:-1])]
    return pa.table({"chunk": table["chunk"], "kind": pa.array([kind] * len(table), pa.int32()), "bucket": table["bucket"], "flags": pa.array(parts, pa.binary())})


def _answer_runs(table: pa.Table) -> pa.Table:
    """Sort a bucket's runs; tell which are repeated, and mark one of each rank. Or tell which samples have several ranks."""
    kind, table = table["kind"][0].as_py(), table.sort_by("chunk")
    samples, sizes = packed.joined(table["samples"], np.uint64)
    ranks = packed.joined(table["lowest"], np.uint64)[0]
    flags = np.empty(len(samples), np.uint8)
    if kind == _SAMPLES:
        order = np.argsort(samples)
        heads = packed.cuts(samples[order])
        highest = packed.joined(table["highest"], np.uint64)[0][order]
        contested = np.minimum.reduceat(ranks[order], heads) < np.maximum.reduceat(highest, heads)
        flags[order] = np.repeat(contested, np.diff(np.r_[heads, len(order)]))
        return _answers(table, kind, flags, sizes)
    several = packed.joined(table["several"], np.bool_)[0]
    order = np.lexsort((ranks, samples))
    new = np.r_[True, (samples[order][1:] != samples[order][:-1]) | (ranks[order][1:] != ranks[order][:-1])]
    heads = np.flatnonzero(new)
    copies = np.add.reduceat(several[order].astype(np.int64) + 1, heads)
    flags[order] = np.repeat(copies > 1, np.diff(np.r_[heads, len(order)])) * _REPEATED + new * _OPEN
    return _answers(table, kind, flags, sizes)


def _flags(runs: _Runs, answers: pa.Table) -> np.ndarray:
    """For each rank of the chunk: whether its runs are repeated, and whether one is to be compared suffix by suffix."""
    rows = zip(answers["kind"].to_pylist(), answers["bucket"].to_pylist(), answers["flags"].to_pylist(), strict=True)
    found = {(kind, bucket): flags for kind, bucket, flags in rows}
    out, contested = np.zeros(len(runs.sample), np.uint8), np.zeros(len(runs.samples), bool)
    for part in _parts(runs.sent, runs.buckets):
        out[part] = np.frombuffer(found[_RUNS, int(runs.buckets[part[0]])], np.uint8)
    for part in _parts(runs.samples_sent, runs.sample_buckets):
        contested[part] = np.frombuffer(found[_SAMPLES, int(runs.sample_buckets[part[0]])], np.bool_)
    return np.where(contested[runs.sample_of], out, out & _REPEATED)


def _send_suffixes(table: pa.Table, answers: pa.Table, length: int, gram: int, bits: int, suffix_bits: int) -> pa.Table:
    names, kinds = ("chunk", "bucket", "codes"), (pa.int64(), pa.int64(), pa.binary())
    if not len(answers):
        return _rows([], names, kinds)
    table, r = _read(table, length, gram, bits)
    _, codes = r.suffixes(np.flatnonzero(_flags(r, answers) & _OPEN))
    codes = np.unique(codes)
    buckets = packed.buckets_of(codes, suffix_bits)
    chunk = table[packed.CHUNK][0].as_py()
    return _rows([(chunk, int(buckets[p[0]]), codes[p].tobytes()) for p in _parts(np.arange(len(codes)), buckets)], names, kinds)


def _answer_suffixes(table: pa.Table) -> pa.Table:
    codes, sizes = packed.joined(table["codes"], np.uint64)
    order = np.argsort(codes)
    counts = np.diff(np.r_[packed.cuts(codes[order]), len(order)])
    flags = np.empty(len(codes), np.uint8)
    flags[order] = np.repeat(counts > 1, counts)
    return _answers(table, _SUFFIXES, flags, sizes)


def _remove(table: pa.Table, answers: pa.Table, length: int, gram: int, bits: int) -> pa.Table:
    if not len(table):
        return pa.table({"rest": packed.nullable(table["rest"]), "n_bytes": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "n_spans": pa.array([], pa.int64()), "kept": pa.array([], pa.binary())})
    table, r = _read(table, length, gram, bits)
    data, offsets = r.texts
    steps = np.zeros(len(data) + 1, np.int32)

    def mark(first: np.ndarray, last: np.ndarray) -> None:
        np.add.at(steps, first, 1)
        np.add.at(steps, last + length, -1)

    if len(r.sample):
        flags = _flags(r, answers)
        whole = r.order[np.repeat((flags & _REPEATED) > 0, r.sizes)]
        mark(r.first[whole], r.last[whole])
        positions, codes = r.suffixes(np.flatnonzero(flags & _OPEN))
        distinct, which, counts = np.unique(codes, return_inverse=True, return_counts=True)
        rows = zip(answers["kind"].to_pylist(), answers["bucket"].to_pylist(), answers["flags"].to_pylist(), strict=True)
        found = b"".join(f for _, _, f in sorted(x for x in rows if x[0] == _SUFFIXES))
        repeated = (counts > 1) | np.frombuffer(found, np.bool_) if len(distinct) else np.zeros(0, bool)
        hits = positions[repeated[which]]
        mark(hits, hits)
    gone = np.cumsum(steps[:-1]) > 0
    head = np.zeros(len(data) + 1, bool)
    head[offsets] = True
    begins = gone & (np.r_[True, ~gone[:-1]] | head[:-1]) if len(data) else gone
    removed, spans = np.r_[0, np.cumsum(gone)][offsets], np.r_[0, np.cumsum(begins)][offsets]
    kept, kept_offsets = data[~gone], offsets - removed
    kept_bytes = pa.Array.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(kept_offsets.tobytes()), pa.py_buffer(kept.tobytes())])
    return pa.table({"rest": packed.nullable(table["rest"]), "n_bytes": np.diff(offsets), "n_removed": np.diff(removed), "n_spans": np.diff(spans), "kept": kept_bytes.cast(pa.binary())})


def remove_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that a ``length``-byte string covers which starts anywhere else too.

    Both copies of a repeated string go, in one document or in two, overlapping
    copies included; strings are judged on the texts as given and never cross
    documents. Returns every row of ``docs`` without its text, and ``n_bytes``
    (of the whole text), ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes, which may cut a character); columns that
    already have these names are replaced.

    Null text counts as empty. Equal ids don't matter: each row is a text of its
    own. Texts shorter than ``length`` stay whole. An empty table gives an empty
    result.
    """
    gram = max(1, length * 2 // 5)
    size = packed.total_bytes(docs, text_col)
    bits = packed.bucket_bits(size // 50)
    suffix_bits = packed.bucket_bits(size // 4)
    added = ("n_bytes", "n_removed", "n_spans", "kept")
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (*added, text_col.lower())]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*rest).alias("rest"))
    rows = packed.deal_chunks(rows, "id", "text", size)
    chunks = rows.groupBy(packed.CHUNK)
    runs = chunks.applyInArrow(lambda t: _send_runs(t, length, gram, bits), _RUNS_SENT)
    resolved = runs.groupBy("kind", "bucket").applyInArrow(_answer_runs, _ANSWER)
    suffixes = chunks.cogroup(resolved.groupBy("chunk")).applyInArrow(
        lambda t, a: _send_suffixes(t, a, length, gram, bits, suffix_bits), _SUFFIXES_SENT
    )
    answers = resolved.unionByName(suffixes.groupBy("bucket").applyInArrow(_answer_suffixes, _ANSWER))
    out = chunks.cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda t, a: _remove(t, a, length, gram, bits),
        f"rest {rows.schema['rest'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary",
    )
    return out.select("rest.*", *added)
