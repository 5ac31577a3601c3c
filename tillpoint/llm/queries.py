"""Jobs over a folder of corpus tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint import session
from tillpoint.llm import (
    centroid_search,
    hash_tree,
    language_filters,
    piece_codec,
    quality_rules,
    ranked_search,
    simhash,
    source_schedule,
    suffix_blocks,
    threshold_search,
    token_planes,
    url_rules,
    word_repeats,
)
from tillpoint.llm.components import cut_lineage
from tillpoint.llm.url_rules import ALLOW, BLOCK, Rule

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"
URL_RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what remains without 400-byte strings that occur more than once."""
    docs = _documents(spark, folder).select("doc_id", "text")
    cut = suffix_blocks.remove_repeated_bytes(docs, 400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what remains without 13-word passages that an earlier document has."""
    docs = _documents(spark, folder).select("doc_id", "text")
    cut = word_repeats.remove_repeated_passages(docs, 13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash over 3-word shingles and its class at up to 2 differing bits."""
    found = simhash.near_duplicate_classes(_documents(spark, folder), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: text counts, the base rule, and the verdict of its group's thresholds."""
    counted = quality_rules.with_counts(_documents(spark, folder)).select("doc_id", "lang", "source", "counts")
    counted = cut_lineage(counted)
    judged = quality_rules.judge(counted, quality_rules.thresholds(counted, "lang", "source"))
    return judged.select("doc_id", "counts.*", "base_failed", "kept")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as its shard holds it, among 40 equal shards, and its shard once there are 41."""
    tree = hash_tree.regular_tree(40)
    placed = hash_tree.assign_shards(_documents(spark, folder), tree, hash_tree.grow(tree))
    data = F.coalesce("text", F.lit(""))
    size, code = (F.octet_length(data) + 16).cast("long"), F.crc32(data.cast("binary"))
    return placed.select("doc_id", size.alias("size"), code.alias("text_crc32"), "law", "shard", "slot", "grown_shard")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SentencePiece ids and whether they decode and match the original library."""
    coded = piece_codec.encode_pieces(_documents(spark, folder).select("doc_id", "text"), piece_model())
    return coded.select("doc_id", "piece_ids", "n_pieces", "decodes", "matches")


def piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, learned from two thirds of the labelled documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = _documents(spark, folder).withColumn("held_out", held_out)
    filters = language_filters.learn_filters(docs.where("not held_out"))
    return language_filters.identify_languages(docs.select("doc_id", "held_out", "text"), filters)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    judged = url_rules.judge_urls(pages.select("page_id", "url"), URL_RULES, url_rules.alias_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product of 1/64 steps."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    steps = vectors.select("vec_id", threshold_search.whole_numbers(F.col("embedding")).alias("embedding"))
    return threshold_search.exact_top_k(steps, F.col("vec_id") % 20 == 0, 20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words that a mix of all sources takes, with its source's size and target."""
    mixed = source_schedule.mix_sources(_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster among 16, after three rounds, with a digest of its centroid."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    steps = vectors.select("vec_id", threshold_search.whole_numbers(F.col("embedding")).alias("embedding"))
    found = centroid_search.cluster_vectors(steps, dimensions=64, clusters=16, rounds=3, seed=1)
    code = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", code.alias("centroid_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as the token files hold it: where its ids start, how many it has, and their checksum."""
    files = session.work_dir(spark, "tokens")
    token_planes.write_token_files(_documents(spark, folder), files, byte_tokenizer())
    held = token_planes.read_token_files(spark, files)
    return held.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_tokenizer(path: str | None = None) -> str:
    """A byte-level tokenizer's JSON; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return ranked_search.search_documents(_documents(spark, folder), items, k=50)
