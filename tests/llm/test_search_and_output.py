"""Clustering, token files and ranked search against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillpoint.llm import centroid_search, packed, queries, ranked_search, token_planes


@pytest.fixture(scope="module")
def tokenizer_json():
    return queries.byte_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _brute_clusters(vectors: dict[int, list[int]], k: int, rounds: int):
    start = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in start]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c))
    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v), []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[c], strict=True)] if c in members else p for c, p in enumerate(centroids)]
    return {i: (nearest(v), apart(v, centroids[nearest(v)])) for i, v in vectors.items()}, centroids


def test_clusters_equal_brute_force(spark):
    rng = random.Random(8)
    vectors = {i: [rng.randrange(-4, 5) for _ in range(3)] for i in range(300)} | {i: [1, 1, 1] for i in range(300, 400)}
    odd = [(1000, None), (1001, [1, None, 2]), (1002, [1, 2]), (1003, [])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<long>").withColumn("cluster", F.lit("x"))
    rows = centroid_search.cluster_vectors(df, dimensions=3, clusters=7, rounds=3).collect()
    expected, centroids = _brute_clusters(vectors, 7, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in rows} == expected
    sums = Counter()
    for cluster, distance in expected.values():
        sums[cluster] += distance
    assert all((r["cluster_inertia"], r["inertia"], r["centroid"]) == (sums[r["cluster"]], sums.total(), centroids[r["cluster"]]) for r in rows)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (None, [2**62, -(2**62)])], "vec_id long, embedding array<long>")
    rows = centroid_search.cluster_vectors(df, dimensions=2).collect()
    assert len(rows) == 3 and all(r["distance"] == 0 for r in rows)
    assert centroid_search.cluster_vectors(df.where("false"), dimensions=2).count() == 0


def test_search_for_centroids_skips_far_ones():
    rng = np.random.default_rng(3)
    points = rng.integers(-1000, 1000, (60, 2))
    vectors = points[rng.integers(0, 60, 500)] + rng.integers(-9, 10, (500, 2))
    cluster, distance, compared = centroid_search.Centroids(points).nearest(vectors)
    every = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert compared < 0.7 * every.size


TEXTS = [
    "Plain words, and it's more!", None, "", " ", "  two  spaces \n\n lines\n", "a\xa0b \xa0 c\u3000 d  e", "!!", "end \n", "x" * 5000,
    "日本語 と 12 345 tokens", "tab\tand\x1c control \x85 x", "<|endoftext|> in a text <|endoftext|>", "it 's 'll \n's", "a  b\x7f c",
]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_hold_what_the_library_encodes(spark, tokenizer_json, scratch_dir, monkeypatch, plane_bits):
    monkeypatch.setattr(packed, "CHUNK_BYTES", 1500)
    docs = spark.createDataFrame([(7 * i % 100, t, 5) for i, t in enumerate(TEXTS * 3)] + [(None, "last", 5)], "doc_id int, text string, ids int")
    token_planes.write_token_files(docs, f"{scratch_dir}/ids", tokenizer_json, end_id=0, plane_bits=plane_bits)
    library, at = Tokenizer.from_str(tokenizer_json), 0
    rows = token_planes.read_token_files(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    texts = dict(docs.select("doc_id", "text").collect())
    assert [r["doc_id"] for r in rows] == [*sorted(i for i in texts if i is not None), None]
    for r in rows:
        expected = [*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (np.frombuffer(r["ids"], "<u4").tolist(), r["start"], r["n_tokens"]) == (expected, at, len(expected))
        at += len(expected)
    token_planes.write_token_files(docs.where("false"), f"{scratch_dir}/none", tokenizer_json)
    assert token_planes.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_planes_and_blocks_round_trip(monkeypatch):
    monkeypatch.setattr(token_planes, "BLOCK_IDS", 64)
    ids = np.random.default_rng(2).integers(0, 2**32, 1000, dtype=np.uint32)
    for bits in (1, 8):
        content = b"".join(token_planes.pack_segment(np.array([4, 5]), np.array([n - 3, 3]), ids[:n], place=n, plane_bits=bits) + b"\n" for n in (1000, 64, 3))
        for s in token_planes.segments(content):
            assert s.place == s.ids and token_planes.documents_of(content, s)[1].tolist() == [s.ids - 3, 3]
            assert (token_planes.read_ids(content, s, 0, s.ids) == ids[: s.ids]).all()
            assert (token_planes.read_ids(content, s, s.ids // 3, s.ids // 2) == ids[s.ids // 3 : s.ids // 2]).all()


def test_texts_cut_into_pieces_encode_alike(tokenizer_json):
    rng, library = random.Random(5), Tokenizer.from_str(tokenizer_json)
    parts = [" ", "\n", "\t", "\xa0", "\u3000", "\x0b", "\x1f", "\x85", "\u2028", "\u200b", "a", "word", "'s", "'", "9", "é", "日", ".", "!?", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)]
    data = [t.encode() for t in texts]
    packed_texts = packed.Texts(np.frombuffer(b"".join(data), np.uint8), np.r_[0, np.cumsum([len(d) for d in data])])
    ids, lengths = token_planes.encode_texts(packed_texts, tokenizer_json)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def _brute_ranks(texts, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = {i: Counter(terms(t)) for i, t in texts.items()}
    n, total = sum(bool(d) for d in docs.values()), sum(d.total() for d in docs.values())
    held = Counter(t for d in docs.values() for t in d)
    out = {}
    for item, text in items.items():
        scores = {}
        for i, d in docs.items():
            norm = 100 - 50 + 50 * d.total() * n // total
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in set(terms(text)) if d[t]}
            scores[i] = sum(w * (1_000_000_000 * d[t] // (1000 * d[t] + 20 * norm)) for t, w in weights.items())
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))[:k]
        out |= {(item, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    return out


def test_ranked_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 900)
    monkeypatch.setattr(ranked_search, "FREQUENT", 12)
    monkeypatch.setattr(ranked_search, "_FIRST_BLOCKS", 3)
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 60)
    rng = random.Random(9)
    words = [f"{a}{b}" for a in "abcdé" for b in "xyzÜ9"]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(25)], k=n)) + rng.choice([".", "", "-A_b"])
    texts = {i: text(rng.randrange(1, 60)) for i in range(400)}
    texts |= {i: texts[3] for i in range(400, 450)} | {500: None, 501: "", 502: "?!", 503: text(3000)}
    items = {i: text(rng.randrange(1, 9)) for i in range(20)} | {30: None, 31: "unseen", 32: texts[3].upper()}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, score int").repartition(3)
    found = ranked_search.search_documents(docs, spark.createDataFrame([*items.items()], "item_id int, text string"), 10)
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found.collect()} == _brute_ranks(texts, items, 10)
    nothing = ranked_search.search_documents(docs.where("false"), spark.createDataFrame([*items.items()], "item_id int, text string"))
    assert nothing.count() == 0


def test_pair_bounds_are_below_the_sum_of_both(spark):
    texts = ["often " * 9 + "z " * 40, "seldom " * 9 + "z " * 40, "often seldom " + "z " * 9] * 20
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    index, _, _, frequent = ranked_search.build_index(docs)
    row = index.toArrow().to_batches()[0]
    block = ranked_search.Block({name: row[name][0] for name in row.schema.names}, list(frequent))
    own = {t: int(block.pairs[i, i]) // 2 for t, i in block.frequent.items()}
    joint, alone = block.bounds(["often", "seldom"], [own["often"], own["seldom"]])[:2]
    assert alone == own["seldom"] and max(own["often"], own["seldom"]) <= joint < own["often"] + own["seldom"]


def test_readers_of_the_index_load_few_blocks_at_once(spark):
    # Made-up terms that occur once each, so every text fills a block.
    terms = F.transform(F.sequence(F.lit(1), F.lit(600_000)), lambda i: F.hex(F.xxhash64(i, "doc_id")))
    docs = spark.range(3, numPartitions=1).toDF("doc_id").select("doc_id", F.concat_ws(" ", terms).alias("text"))
    index = ranked_search.build_index(docs)[0]
    assert index.count() >= 3
    for file in index.inputFiles():
        stored = pq.ParquetFile(file.removeprefix("file://")).metadata
        assert all(stored.row_group(i).num_rows <= 2 for i in range(stored.num_row_groups))
