"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Slot i maps to the point ``i * golden ratio mod
1``, and the source whose stretch of the cumulative weights holds that point
fills the slot, so every part of the sequence has nearly the target shares. Each
source's documents are shuffled by a hash and laid end to end, and the line is
cut into blocks of equal word counts; a source's slots take its blocks in turn,
starting again when all are used. Either the blocks are returned with their slots,
or the documents in the order in which the slots reach them.

Running totals are taken in two steps, within cells of bounded size and over the
cells' sums, so a source with a third of all rows never meets in one task.
"""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint import session
from tillpoint.llm.components import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Words in a block at most; small corpora get smaller blocks so that shares stay exact.
BLOCK_WORDS = 256
_LEAST_SLOTS = 1 << 15
_CELL_ROWS = 1 << 11
_GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"
#: Where a word ends and white space follows; cut there, a text's parts join to the same text again.
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


class Share(NamedTuple):
    """One source of the mix: all its words, the words wanted, and its blocks."""

    source: str | None
    words: int
    target: float
    blocks: int


def running_total(df: DataFrame, group: str, cell: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over earlier rows of the same group; cells follow the order."""
    rows = df.withColumn("__value", value)
    before = (Window.unboundedPreceding, -1)
    within = F.sum("__value").over(Window.partitionBy(group, cell).orderBy(*order).rowsBetween(*before))
    sums = rows.groupBy(group, cell).agg(F.sum("__value").alias("__sum"))
    start = F.coalesce(F.sum("__sum").over(Window.partitionBy(group).orderBy(cell).rowsBetween(*before)), F.lit(0))
    starts = sums.select(F.col(group).alias("__group"), F.col(cell).alias("__cell"), start.alias("__start"))
    joined = rows.withColumn(name, F.coalesce(within, F.lit(0))).join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col(cell) == F.col("__cell")))
    return joined.withColumn(name, F.col(name) + F.col("__start")).drop("__value", "__group", "__cell", "__start")


def plan_shares(totals: list[tuple[str | None, int]], weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> list[Share]:
    """Targets for (source, words) pairs: shares by weight of all words, none above its limit.

    Sources in code-point order, null last, take the weights in turn. A source
    stops at ``max_repeats`` times its words; what it can't take is shared by
    weight among the others until none is above its limit.
    """
    ordered = sorted(totals, key=lambda x: (x[0] is None, x[0] or ""))
    weight = [weights[i % len(weights)] for i in range(len(ordered))]
    left, open_weight, target = float(sum(n for _, n in ordered)), float(sum(weight)), [0.0] * len(ordered)
    # The source that its share overfills first comes first; once one has room, so have all after it.
    for i in sorted(range(len(ordered)), key=lambda i: ordered[i][1] / weight[i]):
        target[i] = min(float(max_repeats * ordered[i][1]), left * weight[i] / open_weight)
        left, open_weight = left - target[i], open_weight - weight[i]
    block = max(1, min(BLOCK_WORDS, sum(n for _, n in ordered) // _LEAST_SLOTS))
    return [Share(s, n, t, -(-n // block)) for (s, n), t in zip(ordered, target, strict=True)]


def schedule(spark, shares: list[Share], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix's slots: ``slot``, ``share`` (place in ``shares``), ``block`` and ``pass``.

    A source's slots are ranked; rank r takes block r modulo the source's blocks.
    """
    wanted = [s.target * s.blocks / s.words if s.words else 0.0 for s in shares]
    slots, ends = round(sum(wanted)), list(accumulate(w / (sum(wanted) or 1) for w in wanted))
    # Rounding may leave the last end just below 1.
    ends = [1.0 if e == ends[-1] else e for e in ends]
    stretches = [(i, start, end, max(1, s.blocks)) for i, (start, end, s) in enumerate(zip([0.0, *ends], ends, shares, strict=False)) if start < end]
    # Points and stretches meet in equal parts of the line, a few for each source.
    parts = 4 * len(shares)
    part = lambda x: F.floor(x * parts)
    sources = spark.createDataFrame(stretches, "share int, first double, end double, blocks long")
    sources = sources.withColumn("part", F.explode(F.sequence(part(F.col("first")), part(F.col("end")))))
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * _GOLDEN % 1.0).alias("point"))
    placed = points.withColumn("part", part(F.col("point"))).join(sources, "part").where("first <= point and point < end")
    placed = placed.select("slot", "share", "blocks", F.floor(F.col("slot") / _CELL_ROWS).alias("cell"))
    ranked = running_total(placed, "share", "cell", ["slot"], F.lit(1), "rank")
    blocks = F.col("blocks")
    turns = ranked.select("slot", "share", (F.col("rank") % blocks).alias("block"), F.floor(F.col("rank") / blocks).alias("pass"))
    return turns.where(F.col("pass") < max_repeats)


def _line_up(docs: DataFrame, weights: tuple[float, ...], max_repeats: int, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, list[Share]]:
    """Every row's place in its source's line (``start``: the words before it), without its text."""
    spark, text = docs.sparkSession, F.col(text_col)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_code"), F.col(source_col).alias("source"), size.alias("size")))
    totals = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    shares = plan_shares([(r["source"], r["words"]) for r in totals], weights, max_repeats)
    recipe = spark.createDataFrame(
        [(i, *s) for i, s in enumerate(shares)], "share int, name string, source_size long, target double, blocks long"
    )
    rows = rows.join(recipe, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    cells = max(1, sum(r["n"] for r in totals) // _CELL_ROWS)
    place = F.xxhash64("id", "text_code", F.lit("order"))
    rows = rows.withColumn("place", place).withColumn("cell", F.floor((F.col("place") / 2.0**64 + 0.5) * cells))
    return cut_lineage(running_total(rows, "share", "cell", ["place", "id"], F.col("size"), "start").drop("cell", "place")), shares


def _scheduled_parts(lined: DataFrame, shares: list[Share], max_repeats: int) -> DataFrame:
    """Which words of which row fill each slot: ``slot``, ``pass``, ``first_word`` and ``words``."""
    # The first source_size % blocks blocks have one word more than the others.
    short, longer = F.floor(F.col("source_size") / F.col("blocks")), F.col("source_size") % F.col("blocks")
    edge = longer * (short + 1)
    block_at = lambda p: F.when(p < edge, F.floor(p / (short + 1))).otherwise(longer + F.floor((p - edge) / short))
    first_word = lambda b: b * short + F.least(b, longer)
    end = F.col("start") + F.col("size")
    parts = lined.where("size > 0").withColumn("block", F.explode(F.sequence(block_at(F.col("start")), block_at(end - 1))))
    first = F.greatest(F.col("start"), first_word(F.col("block")))
    parts = parts.withColumns({"first_word": first - F.col("start"), "words": F.least(end, first_word(F.col("block") + 1)) - first})
    return parts.join(schedule(lined.sparkSession, shares, max_repeats), ["share", "block"])


def _with_texts(docs: DataFrame, lined: DataFrame, parts: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The parts with their words cut from the texts, and the other columns of ``docs`` as ``rest``.

    A row's parts come to its text as one list, so each text moves and is split once.
    """
    row = ["share", "start", "id", "text_code", "source", "size"]
    listed = parts.groupBy(*row).agg(F.collect_list(F.struct("slot", "first_word", "words")).alias("parts"))
    key = ["__id", "__code"]
    # Repeated rows have one key and are told apart by their turn. Numbering moves all texts once more, so it waits for such rows.
    repeated = not lined.where("size > 0").groupBy("id", "source", "text_code").count().where("count > 1").isEmpty()
    turn = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0))) if repeated else F.lit(1)
    listed = listed.select("share", "start", "size", "parts", F.xxhash64("id", "source").alias("__id"), F.col("text_code").alias("__code"))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(rest.alias("rest"), F.col(text_col).alias("text"), F.xxhash64(id_col, source_col).alias("__id"), F.xxhash64(text_col).alias("__code"))
    both = rows.withColumn("__turn", turn).join(listed.withColumn("__turn", turn), [*key, "__turn"])
    # The generator keeps the split out of the function below, where it would run for each part.
    split = both.select("rest", "share", "start", "size", "parts", F.explode(F.array(F.split("text", _WORD_END))).alias("pieces"))
    # White space after the last word belongs to the part that holds this word.
    count = lambda p: p["words"] + F.when(p["first_word"] + p["words"] == F.col("size"), 1).otherwise(0)
    cut = lambda p: F.array_join(F.slice("pieces", (p["first_word"] + 1).cast("int"), count(p).cast("int")), "")
    texts = F.transform("parts", lambda p: F.struct(p["slot"].alias("slot"), p["first_word"].alias("first_word"), p["words"].alias("words"), cut(p).alias("text")))
    return split.select("rest", "share", "start", F.explode(texts).alias("part")).select("rest", "share", "start", "part.*")


def mix_blocks(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the texts of all slots.

    Returns ``slot``, ``start``, the id, the source, ``first_word`` (from 0),
    ``words`` and ``text``. A block that spans several documents has a row for
    each; in the order of ``slot`` and ``start`` the rows are the mix's text.
    """
    lined, shares = _line_up(docs, weights, max_repeats, id_col, text_col, source_col)
    rows = docs.select(id_col, source_col, text_col)
    cut = _with_texts(rows, lined, _scheduled_parts(lined, shares, max_repeats), id_col, text_col, source_col)
    return cut.select("slot", "start", "rest.*", "first_word", "words", "text")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document the mix holds, repeats counted.

    The mix's blocks are written to the shared work folder, and their words are
    counted there. Returns the id, ``text_code`` (a hash of the text), ``source``,
    ``size`` (the text's words), ``source_size``, ``target`` (words wanted from the
    source) and ``taken``, which is at most ``max_repeats`` times ``size``. The
    driver holds one entry for each source, as it does the weights.

    Null and blank texts have no words and give none. Documents without a source
    are a source of their own. Repeated rows each have their own place. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    lined, shares = _line_up(docs, weights, max_repeats, id_col, text_col, source_col)
    rows = docs.select(id_col, source_col, text_col)
    blocks = _with_texts(rows, lined, _scheduled_parts(lined, shares, max_repeats), id_col, text_col, source_col)
    folder = session.work_dir(spark, "mix")
    blocks.select("slot", "share", "start", "rest.*", "first_word", "text").write.parquet(folder)
    words = F.regexp_count("text", F.lit(WORD)).cast("long")
    taken = spark.read.parquet(folder).groupBy("share", "start").agg(F.sum(words).alias("taken"))
    # Rows without words share their start with the next row.
    counted = lined.where("size > 0").join(taken, ["share", "start"], "left").unionByName(lined.where("size = 0"), allowMissingColumns=True)
    kept = ["text_code", "source", "size", "source_size", "target"]
    return counted.select(F.col("id").alias(id_col), *kept, F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as documents, sorted by the slot that first takes from them.

    A document's blocks of one pass follow each other in its source's slots and
    are joined, so texts stay whole and any stretch of the rows has the target
    shares up to a document of each source. Where a source's last pass ends
    within a document, only the words up to there are taken. Returns the columns
    of ``docs``. Texts without words go.
    """
    lined, shares = _line_up(docs, weights, max_repeats, id_col, text_col, source_col)
    row = ["share", "start", "id", "text_code", "source", "size"]
    joined = _scheduled_parts(lined, shares, max_repeats).groupBy(*row, "pass").agg(
        F.min("slot").alias("slot"), F.min("first_word").alias("first_word"), F.sum("words").alias("words")
    )
    mixed = _with_texts(docs, lined, joined, id_col, text_col, source_col).orderBy("slot", "start")
    return mixed.select(*[F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns])
