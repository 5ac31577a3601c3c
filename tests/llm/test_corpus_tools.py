"""Corpus tools against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillpoint.llm import (
    components,
    hash_tree,
    language_filters,
    packed,
    piece_codec,
    quality_rules,
    queries,
    ranked_search,
    simhash,
    source_schedule,
    suffix_blocks,
    threshold_search,
    url_rules,
    word_repeats,
)

DOCS = "doc_id long, text string, lang string, source string, n_words int, rest string"


def _texts(seed=3):
    """Made-up texts that share passages, with copies, blanks, nulls and periodic ones."""
    rng = random.Random(seed)
    words = lambda n: " ".join(rng.choice(["a", "bb", "c", "dd", "e", "ff", "gü", "h"]) for _ in range(n))
    shared = [words(30) for _ in range(4)]
    texts = []
    for _ in range(60):
        text = words(rng.randrange(40))
        for _ in range(rng.randrange(3)):
            text += rng.choice([" ", "\n", "  "]) + rng.choice(shared)[rng.randrange(9) :] + " " + words(rng.randrange(12))
        texts.append(text)
    return [*texts, texts[5], None, "", " \t", "x " * 50, "x " * 50, "q" * 90]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, i, "r") for i, t in enumerate(texts)], DOCS)


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(packed, "CHUNK_BYTES", 1500)


def test_repeated_passages_equal_brute_force(spark, small_chunks):
    texts, window = _texts(), 5
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, ws in enumerate(words):
        for k in range(len(ws) - window + 1):
            first.setdefault(tuple(ws[k : k + window]), i)
    expected = {}
    for i, ws in enumerate(words):
        gone = {k + j for k in range(len(ws) - window + 1) if first[tuple(ws[k : k + window])] < i for j in range(window)}
        expected[i] = (len(ws), len(gone), [w for k, w in enumerate(ws) if k not in gone])
    out = word_repeats.remove_repeated_passages(_docs(spark, texts), window)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], (r["text"] or "").encode().split()) for r in out.collect()}
    assert got == expected and any(x[1] for x in expected.values())
    assert set(out.columns) == {"doc_id", "text", "lang", "source", "n_words", "rest", "n_removed"}


def test_repeated_bytes_equal_brute_force(spark, small_chunks):
    texts, length = _texts(), 40
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    expected = {}
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g))
    out = suffix_blocks.remove_repeated_bytes(_docs(spark, texts), length)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in out.collect()} == expected


def test_long_words_with_equal_rolling_codes_stay(spark):
    pattern = "a"
    while len(pattern) < 2048:
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    rest = " ".join("bcdefghijklm")
    docs = _docs(spark, [f"{pattern} {rest}", f"{pattern.translate(str.maketrans('ab', 'ba'))} {rest}", f"{pattern} {rest} end"])
    rows = word_repeats.remove_repeated_passages(docs, 13).collect()
    assert {r["doc_id"]: r["n_removed"] for r in rows} == {0: 0, 1: 0, 2: 13}


def test_columns_that_cannot_be_null_and_clashing_names(spark, small_chunks):
    names = ["id", "rest", "kept", "text_code", "fingerprint", "component_id", "n_removed", "n_words", "__chunk", "row", "item", "score", "share", "slot", "part", "law", "counts", "lang_pred", "cluster", "file"]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(_texts())], "doc_id long, text string, lang string, source string")
    odd = docs.select("*", *[F.lit(1).alias(c) for c in names], F.array(F.struct(F.lit(2).alias("x"))).alias("nested"))
    tree, filters = hash_tree.regular_tree(5), language_filters.learn_filters(docs)
    items = docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id < 5")
    model = queries.piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tools = {
        "bytes": (lambda d: suffix_blocks.remove_repeated_bytes(d, 40), "doc_id, n_removed as n"),
        "passages": (lambda d: word_repeats.remove_repeated_passages(d, 5), "doc_id, text, n_removed as n"),
        "near copies": (simhash.near_duplicate_classes, "doc_id, component_id"),
        "one copy": (simhash.drop_near_duplicates, "doc_id, text"),
        "pieces": (lambda d: piece_codec.encode_pieces(d, model), "doc_id, piece_ids"),
        "shards": (lambda d: hash_tree.assign_shards(d, tree, tree), "doc_id, shard"),
        "languages": (lambda d: language_filters.identify_languages(d, filters), "doc_id, lang_pred"),
        "mix": (source_schedule.mix_sources, "doc_id, taken"),
        "mixed documents": (source_schedule.mix_documents, "doc_id, text"),
        "quality": (quality_rules.keep_sound_documents, "doc_id, text"),
        "search": (lambda d: ranked_search.search_documents(d, items, 3), "item_id, rank, doc_id"),
    }
    for name, (tool, columns) in tools.items():
        plain, with_odd = (tool(d).selectExpr(*columns.split(", ")).collect() for d in (docs, odd))
        assert Counter(map(str, plain)) == Counter(map(str, with_odd)), name


def test_fingerprints_and_classes_equal_brute_force(spark):
    texts = _texts()
    near = "the quick brown fox jumps over the lazy dog while seven wizards watch from a hill " * 6
    texts += [near, near.upper(), near + "again"]

    def brute(text):
        words = (text or "").lower().split()
        if not words:
            return 0
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
        codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))

    prints = [brute(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    label[i] = label[j] = min(label[i], label[j])
    docs = _docs(spark, texts)
    rows = simhash.near_duplicate_classes(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in rows} == dict(enumerate(zip(prints, label, strict=True)))
    kept = simhash.drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label)) and kept.columns == docs.columns


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, None)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    # Made-up pages; the first names a blocked address as canonical, the third also an allowed one.
    pages = [
        (1, "http://a.net/x?q#f", link.format("https://www.shop.com/de/1")),
        (2, "http://b.net/y", '<meta http-equiv="refresh" content="0; url=/z">'),
        (3, "http://c.net/1", link.format("http://d.com/de/2")),
        (4, "http://d.com/de/2", link.format("http://e.org/3")),
        (5, "HTTP://Sub.Example.ORG/es/a#x", None), (6, "http://example.org/en/12", ""), (7, None, None), (8, "no scheme", "<p>"),
        (9, "http://notexample.org/es/", None),
    ]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = url_rules.judge_urls(df, queries.URL_RULES, url_rules.alias_links(df))
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got.collect()} == {
        1: ("a.net", "/x", None, "block"), 2: ("b.net", "/y", None, "allow"), 3: ("c.net", "/1", None, "allow"),
        4: ("d.com", "/de/2", "com/de/", "block"), 5: ("sub.example.org", "/es/a", "example.org/es/", "block"),
        6: ("example.org", "/en/12", "example.org/en/1", "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("notexample.org", "/es/", "org/", "allow"),
    }


def test_pieces_match_and_decode(spark):
    texts = ["", None, " ", "  a  b ", "\t\n x", "😀 <s> hi</s>", "▁a ▁ b", "aaaaaaaa a", "日本語 本", "\x00x", "one two  three", "plain words here"]
    model = queries.piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = piece_codec.encode_pieces(_docs(spark, texts), model).collect()
    original = piece_codec.sentencepiece.SentencePieceProcessor(model_proto=model)
    assert {r["doc_id"]: r["piece_ids"] for r in rows} == {i: original.encode(t or "") for i, t in enumerate(texts)}
    assert all(r["decodes"] and r["matches"] for r in rows)


@pytest.mark.parametrize("shards", [39, 40, 41])
def test_new_shard_takes_rows_only_into_itself(spark, shards):
    docs, tree = _docs(spark, ["text"] * 3000 + [None]), hash_tree.regular_tree(shards)
    rows = hash_tree.assign_shards(docs, tree, hash_tree.grow(tree)).collect()
    assert all(r["grown_shard"] in (r["shard"], shards) for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(slots) == shards and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 2 * 3000 / 40 and 30 < sum(r["grown_shard"] == shards for r in rows) < 130


def test_shards_hold_whole_rows(spark):
    docs = _docs(spark, _texts())
    tree = hash_tree.regular_tree(5)
    rows = hash_tree.assign_shards(docs, tree, tree)
    assert sorted(rows.select(docs.columns).collect(), key=lambda r: r["doc_id"]) == docs.collect()
    folders = {path.split("/shard=")[1].split("/")[0] for path in rows.inputFiles()}
    assert folders == {str(r["shard"]) for r in rows.collect()}
    assert hash_tree.assign_shards(docs.where("false"), tree, tree).count() == 0


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(threshold_search, "_BLOCK_ROWS", 100)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 6)) ** 3 * 9).astype(int)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (None, [1] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    got = {}
    for r in threshold_search.exact_top_k(df, F.col("vec_id") % 20 == 0, 7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    scores = vectors @ vectors.T
    for q in range(0, 400, 20):
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[q, i], i))[:7]
        assert sorted(got.pop(q)) == [(n + 1, i, scores[q, i]) for n, i in enumerate(best)]
    assert not got


def test_threshold_search_stops_early():
    vectors = np.random.default_rng(1).normal(size=(5000, 2))
    block = threshold_search.Block(vectors)
    places, _ = threshold_search.top_k(block, np.array([[1.0, 1.0]]), 3)[0]
    assert set(places) == set(np.argsort(-vectors.sum(axis=1))[:3])
    assert (block.bounds(np.array([[1.0, 1.0]]))[:, 0] < np.sort(vectors.sum(axis=1))[-3]).any()


def test_whole_numbers_need_finite_components(spark):
    df = spark.createDataFrame([([0.5, -0.01],), ([float("nan"), 1.0],), ([None, 1.0],), (None,)], "v array<double>")
    assert [r[0] for r in df.select(threshold_search.whole_numbers(F.col("v"))).collect()] == [[32, -1], None, None, None]


def test_languages_on_held_out_documents(spark, sf001):
    rows = queries.languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = rows.where("held_out and lang is not null and lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert held > 0.9
    docs = _docs(spark, [None, "", "123 !?", "ab"])
    none = language_filters.learn_filters(docs.where("false"))
    assert {r["lang_pred"] for r in language_filters.identify_languages(docs, none).collect()} == {"und"}


def test_more_languages_than_bits_in_a_word(spark):
    # Made-up languages, each with words of its own.
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(12)) for _ in range(70)]
    docs = spark.createDataFrame([(i, t, f"l{i:02}") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = language_filters.identify_languages(docs, language_filters.learn_filters(docs)).collect()
    assert len(rows) == 70 and all(r["lang"] == r["lang_pred"] for r in rows)


def test_mix_comes_near_its_targets(spark):
    docs = _docs(spark, [("w " * (i % 50)) for i in range(900)] + [None])
    rows = source_schedule.mix_sources(docs).collect()
    assert len(rows) == 901 and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.02 * t + 5 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert source_schedule.mix_sources(docs.where("false")).count() == 0


def test_mix_holds_its_texts_in_slot_order(spark):
    texts = [f" a{i}  b{i}\n" + f"w{i} " * (i % 50) for i in range(900)]
    docs = _docs(spark, [*texts, None]).drop("n_words")
    rows = source_schedule.mix_blocks(docs).orderBy("slot", "start").collect()
    words = {i: t.split() for i, t in enumerate(texts)}
    assert all(r["text"].split() == words[r["doc_id"]][r["first_word"] : r["first_word"] + r["words"]] for r in rows)
    assert {r["slot"] for r in rows} == set(range(rows[-1]["slot"] + 1))
    target = {r["source"]: r["target"] for r in source_schedule.mix_sources(docs).collect()}
    mixed = source_schedule.mix_documents(docs).collect()
    for part in (mixed[: len(mixed) // 3], mixed[len(mixed) // 3 :], mixed):
        taken = Counter()
        for r in part:
            taken[r["source"]] += len(r["text"].split())
        assert all(abs(taken[s] - t * taken.total() / sum(target.values())) <= 60 for s, t in target.items())
    assert sum(r["text"] != texts[r["doc_id"]] for r in mixed) <= len(target)


def test_mix_takes_part_of_a_long_document(spark):
    docs = spark.createDataFrame([(1, "v " * 1000, "a"), (2, "w " * 9000, "b"), (3, "x " * 9000, "c")], "doc_id long, text string, source string")
    rows = source_schedule.mix_documents(docs, weights=(10, 10, 1)).collect()
    assert 0 < sum(len(r["text"].split()) for r in rows if r["source"] == "c") < 4500


def test_mix_tells_repeated_rows_apart(spark):
    docs = _docs(spark, ["v w x y " * 5] * 300).withColumn("doc_id", F.col("doc_id") % 10).withColumn("source", F.when(F.col("doc_id") < 5, "a").otherwise("b"))
    rows = source_schedule.mix_documents(docs).collect()
    assert abs(sum(len(r["text"].split()) for r in rows) - 6000) <= 60


def test_thousands_of_sources_share_the_slots(spark):
    shares = source_schedule.plan_shares([(f"s{i:04}", 2560 * (1 + i % 3)) for i in range(3000)])
    slots = source_schedule.schedule(spark, shares)
    taken = {r["share"]: r["count"] for r in slots.groupBy("share").count().collect()}
    wanted = [s.target * s.blocks / s.words for s in shares]
    # A source at its limit leaves out a slot that would repeat it once more.
    assert slots.select("slot").distinct().count() == sum(taken.values()) >= 0.99 * sum(wanted)
    assert all(abs(taken.get(i, 0) - w) <= 3 for i, w in enumerate(wanted))


def test_shares_stop_at_the_limit():
    shares = source_schedule.plan_shares([("b", 10), ("a", 10), (None, 980)])
    assert [(s.source, round(s.target)) for s in shares] == [("a", 30), ("b", 30), (None, 940)]


def test_quality_counts_equal_brute_force(spark):
    texts = [*_texts(), "a b\na b\n\n#x $\n#x $ %", "one two"]

    def brute(text):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))

    rows = quality_rules.with_counts(_docs(spark, texts)).select("doc_id", "counts.*").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: brute(t) for i, t in enumerate(texts)}


def test_thresholds_follow_the_group(spark):
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    sound = [" ".join(word(rng.randrange(3, 8)) for _ in range(60)) for _ in range(600)]
    odd = " ".join(word(40) for _ in range(60))
    docs = _docs(spark, [*sound, odd, None]).withColumn("source", F.lit("s"))
    kept = {r["doc_id"] for r in quality_rules.keep_sound_documents(docs).collect()}
    assert kept == set(range(600))
    assert quality_rules.keep_sound_documents(docs.where("false")).count() == 0


def test_some_junk_does_not_raise_the_thresholds(spark):
    rng = random.Random(4)
    words = lambda: ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 8))) for _ in range(60)]
    # Made-up texts: one in twenty has symbols after every word, as many are tables.
    junk = [" ".join(w + rng.choice(["&&&", "***", "%%%"]) for w in words()) for _ in range(40)]
    tables = [" | ".join(words()) for _ in range(40)]
    docs = _docs(spark, [*junk, *tables, *[" ".join(words()) for _ in range(720)]]).withColumn("source", F.lit("s"))
    assert {r["doc_id"] for r in quality_rules.keep_sound_documents(docs).collect()} == set(range(40, 800))


def test_sketches_decide_where_a_group_ends(spark):
    rng = random.Random(7)
    text = lambda low, high: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(low, high))) for _ in range(60))
    # Made-up sources: words of one are nearly alike, those of the other differ between texts.
    narrow, wide = [text(4, 6) for _ in range(600)], [text(2 + i % 6, 4 + 2 * (i % 6)) for i in range(600)]
    rows = [(i, t, "en", "narrow" if i < 601 else "wide") for i, t in enumerate([*narrow, text(8, 9), *wide, text(8, 9)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    counted = quality_rules.with_counts(docs)
    limits = {r["source"]: r["limits"]["word_length"] for r in quality_rules.thresholds(counted, "lang", "source").collect()}
    assert limits["narrow"] < 7 < 12 < limits["wide"]
    assert {r["doc_id"] for r in quality_rules.keep_sound_documents(docs).collect()} == set(range(1202)) - {600}


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns and 0 < out.count() <= 1.5 * docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(3), sf0001).count() == 3
    assert corpus_pipeline.STAGES[2][1](spark, docs.where("false"), sf0001).count() == 0
