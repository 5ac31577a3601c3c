"""SentencePiece encoding and decoding on the tokenizers library.

The model's protobuf holds everything that matters: normaliser settings, the
pieces with their scores and kinds, and whether unknown characters fall back to
bytes. :func:`build_tokenizer` rebuilds those parts for the tokenizers library,
which encodes batches in several threads. Where no piece reaches over the start
of a word, each distinct word of a batch is encoded once. Every text is decoded
again and compared with its source, and the original library encodes the same
input to verify that both give the same pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from tillpoint.llm import packed

MARKER = "▁"
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_UNIGRAM, _BPE = 1, 2
#: Characters encoded at once; the encodings take many times their room.
_BATCH_CHARS = 1 << 18
#: Bytes of text whose distinct words are encoded once.
_SLICE_BYTES = 1 << 22
_LINE_WORDS = 1 << 12


def _merges(pieces: list) -> list[tuple[str, str]]:
    """The merges of a BPE model: every split of a piece into two pieces, best piece first."""
    known = {p.piece for p in pieces}
    ranked = sorted((p for p in pieces if p.type == _NORMAL), key=lambda p: -p.score)
    return [(p.piece[:i], p.piece[i:]) for p in ranked for i in range(1, len(p.piece)) if p.piece[:i] in known and p.piece[i:] in known]


def build_tokenizer(model: bytes) -> Tokenizer:
    """The tokenizers counterpart of a serialized SentencePiece model (unigram or BPE)."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    pieces, trainer, rules = list(proto.pieces), proto.trainer_spec, proto.normalizer_spec
    unknown = next(i for i, p in enumerate(pieces) if p.type == _UNKNOWN)
    if trainer.model_type == _UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in pieces], unk_id=unknown, byte_fallback=trainer.byte_fallback)
    elif trainer.model_type == _BPE:
        vocab = {p.piece: i for i, p in enumerate(pieces)}
        core = models.BPE(vocab, _merges(pieces), unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if _words_apart(pieces):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated")
    strip = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    own = [AddedToken(p.piece, normalized=False) for p in pieces if p.type == _USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    return tokenizer


class _Codec:
    """Both libraries' codecs and, if words can be coded by themselves, tables over the pieces."""

    def __init__(self, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        self.ours, self.original = build_tokenizer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, pieces = proto.normalizer_spec, list(proto.pieces)
        plain = rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        self.by_words = plain and proto.trainer_spec.byte_fallback and _words_apart(pieces) and all(p.type != _USER_DEFINED for p in pieces)
        self.starts_word = np.array([p.piece.startswith(MARKER) for p in pieces])
        shown = [bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else p.piece.replace(MARKER, " ").encode() for p in pieces]
        self.shown = pa.array(shown, pa.large_binary())

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of each text, and whether the original library has the same."""
        ids, same = [], []
        for part in _slices(texts):
            ours = [e.ids for e in self.ours.encode_batch_fast(part, add_special_tokens=False)]
            same += [a == b for a, b in zip(ours, self.original.encode(part, num_threads=1), strict=True)]
            ids += [np.array(x, np.int32) for x in ours]
        return ids, same

    def whole(self, texts: list[str]) -> pa.Table:
        """Encode texts as they are."""
        ids, matches = self.encode(texts)
        back = [self.ours.decode(i.tolist(), skip_special_tokens=False) for i in ids]
        decodes = [b == t or b == self.original.decode(i.tolist()) for b, t, i in zip(back, texts, ids, strict=True)]
        return _coded(pa.array(ids, pa.list_(pa.int32())), pa.array(back, pa.string()), pa.array(decodes, pa.bool_()), pa.array(matches, pa.bool_()))

    def words(self, texts: pa.Array) -> pa.Table:
        """Encode texts whose words are one space apart, each distinct word once."""
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        lines = [" ".join(distinct[i : i + _LINE_WORDS]) for i in range(0, len(distinct), _LINE_WORDS)]
        encoded, same = self.encode(lines)
        flat = np.concatenate(encoded)
        starts = np.flatnonzero(self.starts_word[flat])
        sizes = np.diff(np.r_[starts, len(flat)])
        good = np.repeat(same, [min(_LINE_WORDS, len(distinct) - i) for i in range(0, len(distinct), _LINE_WORDS)])
        word = coded.indices.to_numpy()
        ends = np.cumsum(sizes[word])
        at = np.arange(ends[-1]) + np.repeat(starts[word] - ends + sizes[word], sizes[word])
        ids = flat[at]
        words_at = split.offsets.to_numpy() - split.offsets[0].as_py()
        offsets = np.r_[0, ends][words_at]
        shown = self.shown.take(pa.array(ids))
        spots = np.frombuffer(shown.buffers()[1], np.int64)[: len(shown) + 1][offsets]
        # Each text begins with the space that the model puts before it.
        data = np.delete(np.frombuffer(shown.buffers()[2], np.uint8)[: spots[-1]], spots[:-1])
        back = packed.text_column(data, spots - np.arange(len(spots)), np.zeros(len(texts), bool))
        matches = np.logical_and.reduceat(good[word], words_at[:-1])
        return _coded(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)), back, pc.equal(back, texts), pa.array(matches))


def _coded(*columns: pa.Array) -> pa.Table:
    return pa.table(list(columns), names=["piece_ids", "decoded", "decodes", "matches"])


def _words_apart(pieces: list) -> bool:
    """No piece reaches over the start of a word, so words can be encoded one by one."""
    return not any(MARKER in p.piece.lstrip(MARKER) for p in pieces)


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> _Codec:
    """Built once in each worker process."""
    return _Codec(model)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= _BATCH_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    codec = _loaded(model)
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
        cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(_SLICE_BYTES, ends[-1] if len(ends) else 0, _SLICE_BYTES)), len(ends)])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            texts = pc.fill_null(batch["text"].slice(a, b - a), "")
            apart = pc.match_substring_regex(texts, f"^ |  | $|^$|{MARKER}")
            plain = pc.invert(apart) if codec.by_words else pa.array([False] * len(texts))
            for chosen, encode in ((plain, codec.words), (pc.invert(plain), lambda x: codec.whole(x.to_pylist()))):
                if pc.any(chosen).as_py():
                    coded = encode(texts.filter(chosen))
                    yield from coded.add_column(0, "row", [batch["row"].slice(a, b - a).filter(chosen)]).combine_chunks().to_batches()
        pa.default_memory_pool().release_unused()


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Encode every whole text with a serialized SentencePiece model and decode it again.

    Returns the columns of ``docs`` but the text, and ``piece_ids``, ``n_pieces``,
    ``decoded`` (the text that the ids stand for), ``decodes`` (it equals the
    text, or what the original library decodes) and ``matches`` (the original
    library gives the same ids); columns that already have these names are
    replaced. Where the model's pieces never cross a word start, ordinary texts are
    compared word by word, each distinct word once, and not as a whole.

    Null and empty texts have no pieces. Every row is encoded by itself, repeated
    rows included. An empty table gives an empty result.
    """
    added = ("piece_ids", "n_pieces", "decoded", "decodes", "matches")
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (*added, text_col.lower())]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(text_col).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    coded = rows.mapInArrow(lambda b: _encode(b, model), f"row {kind}, piece_ids array<int>, decoded string, decodes boolean, matches boolean")
    return coded.select("row.*", "piece_ids", F.size("piece_ids").alias("n_pieces"), "decoded", "decodes", "matches")
