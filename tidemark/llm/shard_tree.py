"""Shards by a weighted hash tree.

Regions hold racks and racks hold shards, each shard with a weight. A document descends from the
root: at each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the document's id
and the child, and the smallest draw wins. A child is chosen in proportion to its weight, and when
a weight changes, documents move only into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidemark.session import materialize

#: Two regions of two racks of four equal shards; the weights of a rack's shards are innermost.
SIXTEEN = (((1.0,) * 4,) * 2,) * 2
SLOT_ROWS = 100_000


def with_shard(tree: tuple, weight: float = 1.0) -> tuple:
    """The tree with one more shard, in a region of its own, so that documents move only into it."""
    return (*tree, ((weight,),))


def _weight(node) -> float:
    return float(node) if isinstance(node, (int, float)) else sum(map(_weight, node))


def _leaves(node) -> int:
    return 1 if isinstance(node, (int, float)) else sum(map(_leaves, node))


def tree_shard(key: Column, tree: tuple, path: str = "root", first: int = 0) -> Column:
    """Number of the shard that ``key`` reaches; shards are numbered in the order of the tree."""
    if isinstance(tree, (int, float)):
        return F.lit(first)
    draws, below = [], []
    for i, child in enumerate(tree):
        name = f"{path}/{i}"
        if _weight(child) > 0:
            # 52 bits and a half: never 0 or 1.
            u = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 12) + 0.5) / float(1 << 52)
            draws.append(F.struct((-F.log(u) / _weight(child)).alias("draw"), F.lit(i).alias("child")))
            below.append((i, tree_shard(key, child, name, first)))
        first += _leaves(child)
    if len(below) == 1:
        return below[0][1]
    chosen = F.array_min(F.array(*draws))["child"]
    (i, shard), *rest = below
    return reduce(lambda case, x: case.when(chosen == x[0], x[1]), rest, F.when(chosen == i, shard))


def assign_shards(
    docs: DataFrame, tree: tuple = SIXTEEN, id_col: str = "doc_id", text_col: str = "text",
    slot_rows: int = SLOT_ROWS,
) -> DataFrame:
    """Put each document into a shard of the tree and give it a place there.

    The id and the tree alone decide the shard, so equal ids share one; null ids count as one id.
    Returns one row per input row: ``doc_id``, ``size`` (bytes of the text plus 1; a null text has
    none), ``text_crc32``, ``law`` (``key``), ``shard``, ``slot`` (from 0 without gaps in each
    shard) and ``grown_shard`` (the shard once the tree has one more). Other input columns are not
    read. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    ).select("*", tree_shard(key, tree).alias("shard"), tree_shard(key, with_shard(tree)).alias("grown_shard"))
    rows = materialize(rows, docs.sparkSession, "shards", fresh=True)
    # Places are counted within hashed parts of a shard, so that no task numbers a whole shard.
    parts = rows.count() // slot_rows + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    place = F.row_number().over(W.partitionBy("shard", "part").orderBy("row")) - 1
    return rows.withColumn("place", place).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("start") + F.col("place")).alias("slot"), "grown_shard",
    )
