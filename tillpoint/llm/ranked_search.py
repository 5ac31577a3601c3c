"""Ranked search over whole texts with MaxScore and bounds for pairs of terms.

The index is a table of blocks, each with some megabytes of text: for every term the
documents that hold it and its *impact* in each. A term's score in a document is
its impact times the term's weight, so a list's highest score bounds what the term
can add. Two frequent terms seldom have their highest scores in the same document,
so each block also keeps, for every pair of frequent terms, the highest score that
both reach together in one document.

A query adds up its terms' lists, best first, and knows a bound on what the lists
still to come can add: the smaller of two terms' own bounds and their pair's. Once
that is less than the k-th best score so far, documents not yet seen can't matter,
and later lists are only looked up for those that still can. Blocks in which all
lists together stay below are skipped. A few blocks are searched first, so the
others start with a k-th score close to the final one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillpoint import session
from tillpoint.llm import packed
from tillpoint.llm.components import cut_lineage

#: Letters in lower case, digits and characters outside ASCII make up terms; all else separates them.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
BLOCK_BYTES = 8 << 20
#: Terms with pair bounds: those in most documents.
FREQUENT = 64
#: Blocks searched first, at most about so many.
_FIRST_BLOCKS = 32
#: Terms of all queries that are searched in one pass over the index.
PASS_TERMS = 1 << 18
_LENGTH_SHARE = 50
#: A row of the index has some megabytes. By default Parquet looks at the size only every hundred rows, and readers load
#: what it has put together at once; so it looks at every row and puts a few together.
_FEW_BLOCKS = {"parquet.block.size": BLOCK_BYTES, "parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}
_INDEX = "ids binary, terms array<string>, ends binary, docs binary, impacts binary, pairs binary"


class Corpus(NamedTuple):
    """Documents with a term, and all their terms."""

    documents: int
    terms: int


class Query(NamedTuple):
    """A query's terms with their weights, and the score below which documents don't matter."""

    item: int | None
    terms: list[str]
    weights: list[int]
    least: int


def terms_of(texts: packed.Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts in order, and the text that each is in."""
    data = _FOLD[texts.data]
    within, edge = data != 32, np.zeros(len(data) + 1, bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(within & (edge[:-1] | ~np.r_[False, within[:-1]]))
    ends = np.flatnonzero(within & (edge[1:] | ~np.r_[within[1:], False])) + 1
    letters, offsets = data[within], np.r_[0, np.cumsum(ends - starts)]
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return terms.dictionary_encode(), np.searchsorted(texts.offsets, starts, side="right") - 1


class _Postings(NamedTuple):
    """Each term of a block with the documents that hold it and how often; ``ends`` cuts the lists."""

    terms: pa.Array
    ends: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def _postings(texts: packed.Texts) -> _Postings:
    terms, doc = terms_of(texts)
    n = len(texts.offsets) - 1
    keys, counts = np.unique(terms.indices.to_numpy().astype(np.int64) * n + doc, return_counts=True)
    ends = np.cumsum(np.bincount(keys // n, minlength=len(terms.dictionary))) if n else np.zeros(0, np.int64)
    return _Postings(terms.dictionary, ends, keys % max(n, 1), counts, np.bincount(doc, minlength=n))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block and term: documents and occurrences; the row without a term is for all terms together."""
    for batch in batches:
        for _, texts in packed.slices(batch, "text", BLOCK_BYTES):
            p = _postings(texts)
            held = np.diff(np.r_[0, p.ends])
            rows = [pa.concat_arrays([p.terms.cast(pa.string()), pa.nulls(1, pa.string())]), np.r_[held, np.count_nonzero(p.lengths)]]
            total = np.r_[np.zeros(len(held), np.int64), p.lengths.sum()]
            yield pa.RecordBatch.from_arrays([rows[0], pa.array(rows[1], pa.int64()), pa.array(total, pa.int64())], ["term", "documents", "terms"])


def count_terms(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, Corpus]:
    """How many documents hold each term (``term``, ``documents``), and the corpus's totals."""
    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(_count, "term string, documents long, terms long")
    counts = cut_lineage(rows.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")))
    total = counts.where("term is null").first()
    return counts.where("term is not null").select("term", "documents"), Corpus(*(total or (None, 0, 0))[1:])


def weight(documents: Column, corpus: Corpus) -> Column:
    """A rare term weighs more than a frequent one."""
    return F.floor(1000 * F.log((2.0 * corpus.documents + 2) / (2 * documents + 1))).cast("long")


def impacts(counts: np.ndarray, lengths: np.ndarray, corpus: Corpus) -> np.ndarray:
    """What so many occurrences count for in a text with so many terms; more in a short one."""
    norm = 100 - _LENGTH_SHARE + _LENGTH_SHARE * lengths * corpus.documents // max(corpus.terms, 1)
    return 1_000_000_000 * counts // (1000 * counts + 20 * norm)


def _pairs(p: _Postings, impact: np.ndarray, frequent: dict[str, int]) -> np.ndarray:
    """For two frequent terms each: the highest score that both reach in one document."""
    scores = np.zeros((len(frequent), len(p.lengths)), np.int64)
    places = pc.index_in(pa.array(list(frequent), pa.large_string()), value_set=p.terms).to_pylist()
    for row, place, w in zip(scores, places, frequent.values(), strict=True):
        if place is not None:
            listed = slice(p.ends[place - 1] if place else 0, p.ends[place])
            row[p.docs[listed]] = w * impact[listed]
    return np.stack([(scores + row).max(axis=1, initial=0) for row in scores]) if len(scores) else np.zeros((0, 0), np.int64)


def _index(batches: Iterator[pa.RecordBatch], corpus: Corpus, frequent: dict[str, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in packed.slices(batch, "text", BLOCK_BYTES):
            p = _postings(texts)
            impact = impacts(p.counts, p.lengths[p.docs], corpus)
            numbers = (p.ends.astype(np.int32), p.docs.astype(np.int32), impact.astype(np.int32), _pairs(p, impact, frequent))
            ids = pa.array([packed.ids_of(pa.chunked_array([part["id"]])).tobytes()], pa.binary())
            terms = pa.ListArray.from_arrays([0, len(p.terms)], p.terms.cast(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [ids, terms, *[pa.array([x.tobytes()], pa.binary()) for x in numbers]], ["ids", "terms", "ends", "docs", "impacts", "pairs"]
            )


class Block:
    """A block of the index as the search reads it."""

    def __init__(self, row: dict, frequent: list[str]):
        numbers = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
        self.ids, self.ends = numbers("ids", np.int64), numbers("ends", np.int32)
        self.docs, self.impacts = numbers("docs", np.int32), numbers("impacts", np.int32)
        self.terms, self.pairs = row["terms"].values, numbers("pairs", np.int64).reshape(len(frequent), -1)
        self.frequent = {term: i for i, term in enumerate(frequent)}

    def places(self, terms: list[str]) -> dict[str, int]:
        """Where those of the terms that the block has stand in it."""
        found = pc.index_in(self.terms, value_set=pa.array(terms, self.terms.type))
        at = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
        return {terms[i]: int(place) for i, place in zip(found.take(pa.array(at)).to_pylist(), at, strict=True)}

    def bounds(self, terms: list[str], highest: list[int]) -> list[int]:
        """For each place in the list of terms: the most that the terms from there on add to one document."""
        left = [0] * (len(terms) + 1)
        for i in range(len(terms) - 1, -1, -1):
            left[i] = highest[i] + left[i + 1]
            pair = [self.frequent.get(t) for t in terms[i : i + 2]]
            if len(pair) == 2 and None not in pair:
                left[i] = min(left[i], int(self.pairs[pair[0], pair[1]]) + left[i + 2])
        return left

    def search(self, query: Query, places: dict[str, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the block's k best documents for the query that score ``least`` or more."""
        lists = []
        for term, w in zip(query.terms, query.weights, strict=True):
            if term in places and w > 0:
                place = places[term]
                at = slice(self.ends[place - 1] if place else 0, self.ends[place])
                scores = w * self.impacts[at].astype(np.int64)
                lists.append((int(scores.max()), term, self.docs[at], scores))
        lists.sort(key=lambda x: (-x[0], x[1]))
        left = self.bounds([x[1] for x in lists], [x[0] for x in lists])
        total, open_docs = np.zeros(len(self.ids), np.int64), None
        if left[0] >= least:
            for i, (_, _, docs, scores) in enumerate(lists):
                if open_docs is None and left[i] < least:
                    open_docs = np.flatnonzero(total)
                if open_docs is None:
                    total[docs] += scores
                    continue
                # Only documents seen in an earlier list can still reach the score.
                open_docs = open_docs[total[open_docs] + left[i] >= least]
                at = np.minimum(np.searchsorted(docs, open_docs), len(docs) - 1)
                total[open_docs] += np.where(docs[at] == open_docs, scores[at], 0)
        found = np.flatnonzero(total >= max(least, 1)) if open_docs is None else open_docs[total[open_docs] >= max(least, 1)]
        best = found[np.lexsort((self.ids[found], -total[found]))[:k]]
        return self.ids[best], total[best]


def _search(batches: Iterator[pa.RecordBatch], queries: list[Query], frequent: list[str], k: int) -> Iterator[pa.RecordBatch]:
    asked = sorted({t for q in queries for t in q.terms})
    # The best scores of this task's blocks so far; the k-th of them is needed from then on.
    best = [np.zeros(0, np.int64)] * len(queries)
    for batch in batches:
        for row in range(batch.num_rows):
            block = Block({name: batch[name][row] for name in batch.schema.names}, frequent)
            places = block.places(asked)
            out: list[tuple] = []
            for i, query in enumerate(queries):
                least = max(query.least, int(best[i][0]) if len(best[i]) == k else 0)
                ids, scores = block.search(query, places, k, least)
                best[i] = np.sort(np.r_[best[i], scores])[-k:]
                out.append((np.full(len(ids), i), ids, scores))
            which, ids, scores = (np.concatenate(x) for x in zip(*out, strict=True))
            items = pa.array([q.item for q in queries], pa.int64()).take(pa.array(which))
            yield pa.RecordBatch.from_arrays([items, pa.array(ids), pa.array(scores)], ["item", "id", "score"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame, Corpus, dict[str, int]]:
    """Write the index of all texts to the shared work folder.

    Returns the index, each term's number of documents, the corpus's totals, and
    the frequent terms with their weights.
    """
    counts, corpus = count_terms(docs, text_col)
    top = counts.withColumn("weight", weight(F.col("documents"), corpus)).orderBy(F.desc("documents"), "term").limit(FREQUENT)
    frequent = {r["term"]: r["weight"] for r in top.collect()}
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    folder = session.work_dir(docs.sparkSession, "index")
    rows.mapInArrow(lambda b: _index(b, corpus, frequent), _INDEX).write.options(**_FEW_BLOCKS).parquet(folder)
    return docs.sparkSession.read.parquet(folder), counts, corpus, frequent


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, at = terms_of(packed.texts_of(pa.chunked_array([batch["text"]])))
        yield pa.RecordBatch.from_arrays([batch["item"].take(pa.array(at)), terms.cast(pa.string())], ["item", "term"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", query_col: str = "text"
) -> DataFrame:
    """The ``k`` highest-scoring documents of all for each item.

    Terms are runs of letters, digits and characters outside ASCII; A to Z count as
    lower case. A document's score sums, over the item's distinct terms, the term's
    weight times its impact. Returns the item's id, ``rank`` from 1, the document's
    id and ``score``; of equal scores the smaller id comes first. Ids are integers.

    Documents that share no term with an item are never returned for it, so an item
    with a null or empty text has no rows. Rows of ``items`` with one id are one
    item. Null ids of documents come last among equal scores; repeated rows each
    are a document. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    index, counts, corpus, frequent = build_index(docs, id_col, text_col)
    texts = items.select(F.col(item_col).cast("long").alias("item"), F.col(query_col).alias("text"))
    asked = cut_lineage(texts.mapInArrow(_item_terms, "item long, term string").distinct())
    passes = max(1, -(-asked.count() // PASS_TERMS))
    blocks = index.count()
    first = F.pmod(F.xxhash64("ids"), F.lit(max(1, blocks // _FIRST_BLOCKS))) == 0
    found = spark.createDataFrame([], "item long, id long, score long")
    for i in range(passes):
        # The terms of one pass have a size bound, so they can go to every task.
        terms = F.broadcast(asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i))
        known = counts.join(terms, "term").groupBy("item").agg(F.sort_array(F.collect_list(F.struct("term", weight(F.col("documents"), corpus)))).alias("terms"))
        queries = [Query(r["item"], [t[0] for t in r["terms"]], [t[1] for t in r["terms"]], 0) for r in known.collect()]
        if queries:
            run = lambda rows, queries: rows.mapInArrow(lambda b: _search(b, queries, list(frequent), k), "item long, id long, score long")
            start = cut_lineage(_ranked(run(index.where(first), queries), k))
            least = {r["item"]: r["score"] for r in start.where(F.col("rank") == k).collect()}
            rest = run(index.where(~first), [q._replace(least=least.get(q.item, 0)) for q in queries])
            found = found.unionByName(start.drop("rank")).unionByName(rest)
    shown = F.when(F.col("id") != int(packed.NO_ID), F.col("id"))
    return _ranked(found, k).select(F.col("item").alias(item_col), "rank", shown.alias(id_col), "score")
