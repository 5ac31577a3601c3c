"""Sharding by a hierarchical weighted hash tree.

A row descends from region to rack to shard. At each level every child draws a
number from the row's key and the child's name, scaled by the child's weight,
and the highest draw wins. A draw depends on nothing else, so a changed weight
moves rows only into or out of the subtree whose weight changed; a new region
takes rows from everywhere and moves none between old shards.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint import session


class Leaf(NamedTuple):
    """A shard's place in the tree and its weight."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def regular_tree(shards: int, racks: int = 4, per_rack: int = 5) -> list[Leaf]:
    """Equal shards in order: regions of ``racks`` racks with ``per_rack`` shards each."""
    region = racks * per_rack
    return [Leaf(f"region{i // region}", f"rack{i // per_rack}", i) for i in range(shards)]


def grow(tree: list[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard, in a region of its own: it takes rows from all shards and none moves between them."""
    regions, racks = {x.region for x in tree}, {x.rack for x in tree}
    free = lambda name, taken: next(f"{name}{i}" for i in range(len(taken), 2 * len(taken) + 1) if f"{name}{i}" not in taken)
    return [*tree, Leaf(free("region", regions), free("rack", racks), max((x.shard for x in tree), default=-1) + 1, weight)]


def _winner(key: Column, children: Column) -> Column:
    """The child with the highest weighted draw; ``children``: structs of name, weight and what lies below."""
    # A number in (0, 1) from 52 bits of the hash; its logarithm over the weight
    # makes each child win in proportion to its weight.
    unit = lambda c: (F.shiftrightunsigned(F.xxhash64(key, c["name"]), 12) + 0.5) / float(1 << 52)
    draws = F.transform(children, lambda c: F.struct((F.log(unit(c)) / c["weight"]).alias("draw"), c["name"].alias("name"), c.alias("child")))
    return F.array_max(draws)["child"]


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """The shard of a key, an int. Null is a key like any other."""
    node = lambda name, weight, below: F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), below.alias("below"))
    regions = []
    for region in sorted({x.region for x in tree}):
        racks = []
        for rack in sorted({x.rack for x in tree if x.region == region}):
            leaves = [x for x in tree if (x.region, x.rack) == (region, rack)]
            shards = F.array(*[node(f"shard{x.shard}", x.weight, F.lit(x.shard)) for x in leaves])
            racks.append(node(f"{region}/{rack}", sum(x.weight for x in leaves), shards))
        regions.append(node(region, sum(x.weight for x in tree if x.region == region), F.array(*racks)))
    return _winner(key, _winner(key, _winner(key, F.array(*regions))["below"])["below"])["below"]


def write_shards(rows: DataFrame, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Write the rows as one folder of files for each shard, and read them with gapless slots from 0.

    The folders lie in the shared work folder. Large shards are written by several
    tasks, small ones by one. A file holds rows of one shard only, so a row's slot
    is the number of rows in its shard's earlier files plus its place in its own,
    and no task sorts or holds a whole shard.
    """
    folder = session.work_dir(rows.sparkSession, "shards")
    rows.hint("rebalance", F.col(shard_col)).write.partitionBy(shard_col).parquet(folder)
    placed = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    placed = placed.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    counts = placed.groupBy(shard_col, "__file").agg(F.count("*").alias("__n"))
    earlier = Window.partitionBy(shard_col).orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__file", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    numbered = placed.join(F.broadcast(starts), "__file").withColumn(slot_col, F.col("__start") + F.col("__row"))
    return numbered.select(*[F.col(f"`{c}`") for c in rows.columns], slot_col)


def assign_shards(docs: DataFrame, tree: list[Leaf], grown: list[Leaf], id_col: str = "doc_id") -> DataFrame:
    """Lay the rows out in the shards of ``tree``, each with a slot and its shard in the ``grown`` tree.

    Returns the written rows: all columns of ``docs``, ``law`` (always ``key``:
    only the key and the tree decide), ``shard``, ``grown_shard`` and ``slot``;
    columns that already have these names are replaced.

    Null ids and repeated rows share a shard and have slots of their own. An empty
    table gives an empty result.
    """
    key = F.col(id_col)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("law", "shard", "grown_shard", "slot")]
    return write_shards(
        docs.select(
            *kept,
            F.lit("key").alias("law"),
            shard_of(key, tree).cast("int").alias("shard"),
            shard_of(key, grown).cast("int").alias("grown_shard"),
        )
    )
