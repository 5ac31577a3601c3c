"""Token ids of a corpus in compact files of bit or byte planes.

Texts are encoded in the order of their ids and written by Spark, so any store it
can write to will do. A file is a series of *segments*, each for some documents:

* eight bytes ``TOKPLANE`` and nine 64-bit numbers: the file's place among all
  files, the segment's place in the file, its documents, its ids, ids in a block,
  bits in a plane, and the sizes of the three parts that follow;
* the documents' ids and lengths, compressed;
* the index: the compressed size of each plane of each block, as 32-bit numbers;
* the planes. A block's ids are 32-bit numbers; plane i holds the i-th bit or byte
  of all of them, compressed with zstandard. High planes are nearly all zero.

A segment ends with a line feed. All numbers are little-endian. With the index a
reader unpacks only the blocks that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillpoint.llm import packed

_MARK = b"TOKPLANE"
_NUMBERS = 9
BLOCK_IDS = 1 << 16
#: Text bytes for each file, and for each segment of a file. A longer document has a segment of its own.
FILE_BYTES = 24 << 20
SEGMENT_BYTES = 8 << 20
#: Ids sent on at once while files are read.
_SENT_IDS = 1 << 20
#: Pieces of text in one string for the tokenizer.
_JOINED = 1 << 10
#: Strings encoded at once.
_STRINGS = 16
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that can begin neither white space nor a control character.
_IS_SOLID = (np.arange(256) > 32) & ~np.isin(np.arange(256), [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])


class Segment(NamedTuple):
    """Where a segment's parts lie in its file."""

    file: int
    place: int
    documents: int
    ids: int
    block: int
    plane_bits: int
    table: slice
    index: slice
    planes: slice


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """The planes of 32-bit ids, lowest first, one row for each; ``plane_bits`` is 1 or 8."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if plane_bits == 8:
        return planes
    bits = np.unpackbits(planes[:, :, None], axis=2, bitorder="little")
    return np.packbits(bits.transpose(0, 2, 1).reshape(32, -1), axis=1, bitorder="little")


def from_planes(planes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids whose planes these are."""
    if len(planes) == 32:
        bits = np.unpackbits(planes, axis=1, count=n, bitorder="little").reshape(4, 8, n)
        planes = np.packbits(bits, axis=1, bitorder="little")[:, 0]
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack_segment(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray, file: int = 0, place: int = 0, plane_bits: int = 8) -> bytes:
    """A segment with the documents ``keys``, whose ids follow each other in ``ids``."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    table = squeeze(keys.astype("<i8").tobytes() + lengths.astype("<i8").tobytes())
    planes = [squeeze(p.tobytes()) for at in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[at : at + BLOCK_IDS], plane_bits)]
    index = np.array([len(p) for p in planes], "<u4").tobytes()
    head = (file, place, len(keys), len(ids), BLOCK_IDS, plane_bits, len(table), len(index), sum(map(len, planes)))
    return b"".join([_MARK, np.array(head, "<i8").tobytes(), table, index, *planes])


def segments(content: bytes | memoryview) -> Iterator[Segment]:
    """The segments of a file."""
    at = 0
    while at < len(content):
        if content[at : at + len(_MARK)] != _MARK:
            raise ValueError("not a file of token planes")
        at += len(_MARK)
        *head, table, index, planes = np.frombuffer(content, "<i8", _NUMBERS, at).tolist()
        ends = np.cumsum([at + 8 * _NUMBERS, table, index, planes]).tolist()
        yield Segment(*head, slice(*ends[:2]), slice(*ends[1:3]), slice(*ends[2:]))
        at = ends[-1] + 1


def documents_of(content: bytes | memoryview, segment: Segment) -> tuple[np.ndarray, np.ndarray]:
    """The segment's document ids and how many token ids each has."""
    table = np.frombuffer(zstandard.ZstdDecompressor().decompress(content[segment.table]), "<i8")
    return table[: segment.documents], table[segment.documents :]


def read_ids(content: bytes | memoryview, segment: Segment, first: int, end: int) -> np.ndarray:
    """Token ids ``first`` to ``end`` of a segment, from the blocks that hold them."""
    count = 32 // segment.plane_bits
    sizes = np.frombuffer(content[segment.index], "<u4").reshape(-1, count).astype(np.int64)
    starts = segment.planes.start + np.r_[0, np.cumsum(sizes.ravel())]
    expand, parts = zstandard.ZstdDecompressor().decompress, [np.zeros(0, "<u4")]
    for block in range(first // segment.block, -(-end // segment.block)):
        edges = starts[block * count : block * count + count + 1].tolist()
        planes = np.stack([np.frombuffer(expand(content[a:b]), np.uint8) for a, b in zip(edges[:-1], edges[1:], strict=True)])
        at = block * segment.block
        parts.append(from_planes(planes, min(segment.block, segment.ids - at))[max(0, first - at) : end - at])
    return np.concatenate(parts)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and how many bytes of text each of its ids stands for."""
    tokenizer = Tokenizer.from_str(definition)
    # In a byte-level vocabulary every character stands for one byte.
    sizes = {i: len(token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    sizes |= {i: len(token.content.encode()) for i, token in tokenizer.get_added_tokens_decoder().items()}
    return tokenizer, np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)], np.int64)


def _encode_pieces(pieces: pa.Array, definition: str) -> pa.ListArray:
    """The ids of each piece. Many go to the library as one string, whose ids are told apart by their bytes."""
    offsets, data = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1), np.frombuffer(pieces.buffers()[2], np.uint8)
    follows = np.zeros(len(pieces), bool)
    long = np.flatnonzero(np.diff(offsets) > 1)
    follows[long] = _IS_SPACE[data[offsets[long]]] & _IS_SOLID[data[offsets[long] + 1]]
    follows[::_JOINED] = False
    edges = np.r_[offsets[:-1][~follows], offsets[-1]]
    strings = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pieces.buffers()[2]])
    tokenizer, sizes = _tokenizer(definition)
    parts = [np.zeros(0, np.uint32)]
    for at in range(0, len(strings), _STRINGS):  # the library's results take many times the room of their ids
        encoded = tokenizer.encode_batch_fast(strings[at : at + _STRINGS].to_pylist(), add_special_tokens=False)
        parts += [np.array(e.ids, np.uint32) for e in encoded]
    ids = np.concatenate(parts)
    starts = np.searchsorted(np.cumsum(sizes[ids]), offsets, side="right")
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))


def encode_texts(texts: packed.Texts, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts, and how many each has.

    For byte-level BPE whose pattern never joins white space to what comes before
    it. Texts are cut before the last white space of each run, where a token
    always starts, and each distinct piece is encoded once.
    """
    data, offsets = texts
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[: max(0, len(data) - 1)] |= _IS_SPACE[data[:-1]] & _IS_SOLID[data[1:]] & ~cut[1:-1]
    starts = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
    ids = _encode_pieces(pieces.dictionary, definition).take(pieces.indices)
    before = np.r_[0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]
    return ids.flatten().to_numpy(), np.diff(before[np.searchsorted(starts, offsets)])


def _with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def _write(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, plane_bits: int) -> Iterator[pa.RecordBatch]:
    file, place = TaskContext.get().partitionId(), 0
    for batch in batches:
        for part, texts in packed.slices(batch, "text", SEGMENT_BYTES):
            ids, lengths = _with_end(*encode_texts(texts, definition), end_id)
            content = pack_segment(part["id"].to_numpy(), lengths, ids, file, place, plane_bits)
            yield pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])
            place += 1


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = 0, plane_bits: int = 8, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to new files in ``folder``, in ascending order of the documents' ids.

    ``definition`` is the JSON of a byte-level BPE tokenizer for the tokenizers
    library. Each document ends with ``end_id``. ``plane_bits`` is 8 for byte
    planes or 1 for bit planes.

    Null and empty texts hold the end id only. Null ids come last. Repeated ids
    each have an entry, ordered by a hash of their text. An empty table gives a
    folder without segments.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(packed.NO_ID))).alias("id"), text.alias("text"))
    files = max(1, -(-packed.total_bytes(docs, text_col) // FILE_BYTES))
    ordered = rows.withColumn("code", F.xxhash64("text")).repartitionByRange(files, "id", "code").sortWithinPartitions("id", "code")
    content = ordered.mapInArrow(lambda b: _write(b, definition, end_id, plane_bits), "content binary")
    # The text writer copies a string's bytes as they are.
    content.select(F.col("content").cast("string")).write.text(folder)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(s.file, s.place, s.ids) for content in batch["content"] for s in segments(memoryview(content.as_buffer()))]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["file", "place", "n"])


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch["content"]:
            content = memoryview(file.as_buffer())
            for segment in segments(content):
                keys, lengths = documents_of(content, segment)
                ends = np.cumsum(lengths)
                edges = np.unique(np.r_[0, np.searchsorted(ends, np.arange(_SENT_IDS, segment.ids, _SENT_IDS)), len(keys)]).tolist()
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    starts = ends[a:b] - lengths[a:b]
                    ids = read_ids(content, segment, int(starts[0]), int(ends[b - 1]))
                    offsets = np.r_[0, np.cumsum(lengths[a:b])] * 4
                    data = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                    where = [pa.array(np.full(b - a, x, np.int64)) for x in (segment.file, segment.place)]
                    yield pa.RecordBatch.from_arrays(
                        [*where, pa.array(keys[a:b]), pa.array(starts), pa.array(lengths[a:b]), data.cast(pa.binary())],
                        ["file", "place", "id", "start", "n_tokens", "ids"],
                    )


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files in ``folder``.

    Returns the document's id, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``ids``: its token ids as little-endian unsigned 32-bit
    numbers in one binary value.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    sizes = files.mapInArrow(_read_segments, "file long, place long, n long")
    earlier = Window.orderBy("file", "place").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("file", "place", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = files.mapInArrow(_read_documents, "file long, place long, id long, start long, n_tokens long, ids binary")
    # One small row for each segment, which holds megabytes of text.
    placed = rows.join(F.broadcast(before), ["file", "place"])
    key = F.when(F.col("id") != int(packed.NO_ID), F.col("id"))
    return placed.select(key.alias(id_col), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
