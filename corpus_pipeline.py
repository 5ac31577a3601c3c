"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage is a function of ``(spark, docs, folder)`` and works on what the stage
before it kept. :func:`run` writes every stage's result to the shared work folder
and reads it again, so a lost executor never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint import session
from tillpoint.llm import piece_codec, quality_rules, queries, simhash, source_schedule, word_repeats


def keep_sound(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rule and the thresholds of their language and source."""
    return quality_rules.keep_sound_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    cut = word_repeats.remove_repeated_passages(docs, window=13)
    return cut.where("n_removed = 0 or n_removed < n_words").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in the mix's order."""
    return source_schedule.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    coded = piece_codec.encode_pieces(docs, queries.piece_model())
    return coded.select("doc_id", "lang", "source", "piece_ids", "n_pieces")


STAGES = [
    ("quality rules", keep_sound),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("piece ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = session.work_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
