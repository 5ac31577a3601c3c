"""Quality rules with thresholds that adapt to each language and source.

A fixed base rule rejects texts that are too short or mostly repeat themselves.
Further measures are judged against the documents' own kind: one mergeable
quantile sketch per language and source holds the measure's distribution, and a
document is rejected only where it lies far beyond the bulk of its group: several
times as far above the median as nine tenths of the group reach. So a threshold is
wide where sound documents differ and narrow where they are alike, and junk doesn't
move it while it is less than a tenth of the group. Groups with few documents use their language's merged
sketch, rare languages that of the whole corpus. Sketches estimate quantiles with a small random error, so a
document right at a threshold may be judged differently in another run; within a
run every document meets the same thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.components import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
#: Groups with fewer sketched documents than this take a wider group's thresholds.
MIN_GROUP = 500
#: A threshold table of so many rows is surely small enough to send to every task.
BROADCAST_ROWS = 10_000
_WINDOW = 3
#: The part of a group that counts as its bulk.
_BULK = 0.9
#: For each measure: how many times as far from the median as the bulk's end the threshold lies, and
#: the distance used instead where the bulk is all alike. Most texts have no symbols at all, but tables
#: with a bar between cells, which are sound, have up to 0.13 for each letter.
_MEASURES = {"symbol_share": (8, 0.2), "word_length": (8, 0.2), "dup_line_share": (8, 0.05), "repeat_share": (20, 0.1)}


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``counts``: a struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.withColumn("__words", F.array_remove(F.split(text, SPACE), ""))
    n = F.size("__words")
    code = lambda w, i: F.struct(F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2)).alias("code"), i.alias("at"))
    windows = F.when(n >= _WINDOW, F.array_sort(F.transform(F.slice("__words", 1, F.greatest(n - _WINDOW + 1, F.lit(0))), code)))
    sorted_windows = words.withColumn("__windows", windows)
    same = lambda w, i: F.coalesce(w["code"] == F.get("__windows", i + 1)["code"], F.lit(False)) | F.coalesce(
        w["code"] == F.get("__windows", i - 1)["code"], F.lit(False)
    )
    repeated = F.transform(F.filter("__windows", same), lambda w: F.sequence(w["at"], w["at"] + _WINDOW - 1))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = sorted_windows.withColumn("__lines", lines)
    # A filter on the counts isn't moved below a generator, where it would count each text again for every word.
    return counted.withColumn(
        "counts",
        F.explode(F.array(F.struct(
            n.cast("long").alias("n_words"),
            F.char_length(F.array_join("__words", "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.size(F.array_distinct(F.flatten(repeated))), F.lit(0)).cast("long").alias("n_repeat_words"),
        ))),
    ).drop("__words", "__windows", "__lines")


def base_failed(counts: Column) -> Column:
    """Too few words, or over half of them in repeated three-word windows."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def _measures(counts: Column) -> dict[str, Column]:
    words = F.greatest(counts["n_words"], F.lit(1))
    return {
        "symbol_share": counts["n_symbols"] / F.greatest(counts["word_chars"], F.lit(1)),
        "word_length": counts["word_chars"] / words,
        "dup_line_share": counts["n_dup_lines"] / words,
        "repeat_share": counts["n_repeat_words"] / words,
    }


def thresholds(counted: DataFrame, lang_col: str, source_col: str) -> DataFrame:
    """One row per language and source with the highest accepted value of each measure.

    Sketches hold the values of all documents that pass the base rule, zeros
    included. The threshold's distance from the median is a multiple of that
    between the median and the end of the group's bulk.
    """
    sound = counted.where(~base_failed(F.col("counts")))
    values = _measures(F.col("counts"))
    measured = [v.cast("double").alias(m) for m, v in values.items()]
    groups = sound.select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), *measured).groupBy("lang", "source")
    own = cut_lineage(groups.agg(*[F.kll_sketch_agg_double(m).alias(m) for m in _MEASURES]))
    merged = [F.kll_merge_agg_double(m).alias(m) for m in _MEASURES]
    levels = (own, own.groupBy("lang").agg(*merged), own.agg(*merged))

    def limits(level: int) -> DataFrame:
        out = []
        for m, (times, least) in _MEASURES.items():
            at = lambda q, m=m: F.kll_sketch_get_quantile_double(m, F.lit(q))
            enough = F.kll_sketch_get_n_double(m) >= (MIN_GROUP if level < 2 else 1)
            distance = F.greatest(times * (at(_BULK) - at(0.5)), F.lit(least))
            out.append(F.when(enough, at(0.5) + distance).alias(f"{m}_{level}"))
        return levels[level].select(*[c for c in ("lang", "source") if c in levels[level].columns], *out)

    wide = limits(0).alias("o").join(limits(1).withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")), "left").drop("l")
    overall = limits(2).first()
    last = {m: overall[f"{m}_2"] for m in _MEASURES}
    chosen = [F.coalesce(f"{m}_0", f"{m}_1", F.lit(last[m]).cast("double")).alias(m) for m in _MEASURES]
    return wide.select("lang", "source", F.struct(*chosen).alias("limits"))


def judge(counted: DataFrame, limits: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with ``counts``."""
    limits = cut_lineage(limits.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), F.col("limits").alias("__limits")))
    if limits.count() <= BROADCAST_ROWS:
        limits = F.broadcast(limits)
    same = F.col(lang_col).eqNullSafe(F.col("__lang")) & F.col(source_col).eqNullSafe(F.col("__source"))
    over = F.lit(False)
    for m, value in _measures(F.col("counts")).items():
        over |= F.coalesce(value > F.col("__limits")[m], F.lit(False))
    failed = base_failed(F.col("counts"))
    return counted.join(limits, same, "left").withColumns({"base_failed": failed, "kept": ~failed & ~over}).drop("__lang", "__source", "__limits")


def keep_sound_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows and columns of ``docs`` that pass the base rule and their group's thresholds.

    Null texts have no words and go. Null languages and sources are groups of
    their own. Repeated rows are judged alike. An empty table stays empty.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
    )
    counted = with_counts(rows)
    limits = thresholds(counted.select("lang", "source", "counts"), "lang", "source")
    return judge(counted, limits).where("kept").select("row.*")
