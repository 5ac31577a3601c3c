"""Exact top-k by inner product with the threshold algorithm.

Vectors lie in blocks, and each block keeps one list per dimension, sorted by
value. A query reads all lists from the end that favours it: the vectors found
so far are scored in full, and the values where it has stopped bound the score
of every vector not yet found. Once that bound is below the k-th best score, the
rest of the block can't matter. Where the lists would show most of a block before
that, the block is scored as a whole, which costs less and gives the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_ROWS = 1 << 14
_QUERY_ROWS = 1 << 12
_FIRST_DEPTH = 8
_SCORED_AT_ONCE = 256
_FOUND = "query_id long, query_turn long, vec_id long, score long"


class Block:
    """Integer vectors and, per dimension, their order by value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        n = len(vectors)
        self.depths = np.unique(np.minimum(_FIRST_DEPTH * 4 ** np.arange(12), n))
        ranked = np.take_along_axis(vectors, self.order, axis=0)
        self.low, self.high = ranked[self.depths - 1], ranked[n - self.depths]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest score of a vector not among the first d of any list: a row for each depth d."""
        return self.high @ np.maximum(queries, 0).T + self.low @ np.minimum(queries, 0).T

    def found(self, query: np.ndarray, depth: int) -> np.ndarray:
        """Vectors among the first ``depth`` of a list, read from the end that favours the query."""
        up, down = self.order[len(self.order) - depth :, query > 0], self.order[:depth, query < 0]
        return np.unique(np.r_[up.ravel(), down.ravel()])


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.r_[above, np.flatnonzero(scores == least)[: k - len(above)]]


def top_k(block: Block, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places and scores of each query's k best vectors of the block."""
    bounds, results, whole = block.bounds(queries), [None] * len(queries), []
    for i, query in enumerate(queries):
        places = block.found(query, int(block.depths[0]))
        scores = block.vectors[places] @ query
        enough = np.sort(scores)[-k] if len(scores) >= k else -np.inf
        stops = np.flatnonzero(bounds[:, i] < enough)
        if not len(stops) or block.depths[stops[0]] * np.count_nonzero(query) >= len(block.vectors):
            whole.append(i)
            continue
        if stops[0]:
            places = block.found(query, int(block.depths[stops[0]]))
            scores = block.vectors[places] @ query
        best = _best(scores, k)
        results[i] = places[best], scores[best]
    for at in range(0, len(whole), _SCORED_AT_ONCE):
        chosen = whole[at : at + _SCORED_AT_ONCE]
        for i, scores in zip(chosen, queries[chosen] @ block.vectors.T, strict=True):
            best = _best(scores, k)
            results[i] = best, scores[best]
    return results


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _search(table: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    out: dict[str, list] = {"query_id": [], "query_turn": [], "vec_id": [], "score": []}
    if len(table) and len(asked):
        table = table.sort_by([("id", "ascending"), ("turn", "ascending")])
        vectors, queries = _matrix(table["vector"]), _matrix(asked["vector"])
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, vectors.shape[1])
        # Doubles hold integers below 2**53 exactly and multiply much faster.
        kind = np.float64 if largest < 2**53 else np.int64
        ids, turns = table["id"].to_numpy(), table["turn"].to_numpy()
        found = top_k(Block(vectors.astype(kind)), queries.astype(kind), k + 1)
        for query, turn, (places, scores) in zip(asked["id"].to_pylist(), asked["turn"].to_pylist(), found, strict=True):
            other = (ids[places] != query) | (turns[places] != turn)
            out["vec_id"].append(ids[places[other]])
            out["score"].append(scores[other].astype(np.int64))
            out["query_id"].append(np.full(other.sum(), query))
            out["query_turn"].append(np.full(other.sum(), turn))
    return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in out.items()})


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component, or null if the vector or a component has no finite value."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, its k best other rows by inner product.

    Vectors are arrays of longs of one length. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; of equal scores the smaller id comes first.

    Rows with a null id or vector, or an empty vector, take no part. Rows that
    repeat an id are separate vectors, each with its own neighbours. With k or
    fewer other rows all of them are returned. An empty table gives an empty
    result.
    """
    vector = F.col(vector_col)
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector) > 0)).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    turn = F.row_number().over(Window.partitionBy("id").orderBy("vector")).cast("long")
    rows = rows.withColumn("turn", turn)
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = max(1, -(-n // _BLOCK_ROWS)), max(1, -(-asking // _QUERY_ROWS))
    # Each group of queries meets each block once.
    deal = lambda count, name: F.pmod(F.xxhash64("id", "turn", F.lit(name)), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    lists = rows.select("id", "turn", "vector", deal(blocks, "block").alias("block"), every(groups).alias("part"))
    asked = rows.where("asks").select("id", "turn", "vector", deal(groups, "part").alias("part"), every(blocks).alias("block"))
    found = lists.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(lambda t, a: _search(t, a, k), _FOUND)
    order = Window.partitionBy("query_id", "query_turn").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
