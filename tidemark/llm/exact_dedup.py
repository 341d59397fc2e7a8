"""Exact duplicates by block naming.

Each text is cut into fixed-size blocks. Sorting the distinct blocks gives every block an integer
name; sorting the distinct pairs of adjacent names gives every pair a name, and so on, until each
text has a single name. Two texts have equal names exactly if they are equal, whatever their
length, and only digests and integers are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

SPACES = " \t\n\x0b\f\r"
BLOCK_BYTES = 8192


def without_spaces(text: Column) -> Column:
    """The text without its ASCII white space."""
    for c in SPACES:
        text = F.replace(text, F.lit(c))
    return text


def _named(df: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the key columns by ``name``, the key's integer in the order of distinct keys.

    The names are written once, so a restarted task reads the same ones, and so both sides of
    the join are plain shuffles of which Spark can split the partition of a frequent key.
    """
    names = (
        df.select(*keys).distinct().sortWithinPartitions(*keys)
        .withColumn("name", F.monotonically_increasing_id())
    )
    names = materialize(names, df.sparkSession, "exact_dedup", "names", fresh=True)
    return df.join(names, keys).drop(*keys)


def text_names(rows: DataFrame) -> DataFrame:
    """One name for each row: ``row``, ``depth``, ``name`` from ``row`` and the array ``blocks``.

    Rows have equal ``depth`` and ``name`` exactly if their blocks are equal.
    """
    spark = rows.sparkSession
    most = rows.agg(F.max(F.size("blocks"))).first()[0] or 0
    level = rows.select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("pos", "key"))
    level = materialize(_named(level, ["key"]), spark, "exact_dedup", "level", fresh=True)
    depth, done = 0, []
    while True:
        done.append(level.filter("n = 1").select("row", F.lit(depth).alias("depth"), "name"))
        if most <= 1:
            break
        # An odd last name is paired with -1, which no block or pair has as its name.
        pairs = (
            level.filter("n > 1")
            .groupBy("row", "n", F.floor(F.col("pos") / 2).alias("pos"))
            .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                 F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
            .withColumn("n", F.ceil(F.col("n") / 2))
        )
        level = materialize(_named(pairs, ["left", "right"]), spark, "exact_dedup", "level", fresh=True)
        depth, most = depth + 1, (most + 1) // 2
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Mark the exact duplicates among documents; texts are equal if they differ in white space only.

    Of equal texts, the one with the most code points before white space is removed stays, then the
    one with the smallest id. A null text counts as empty, and all empty texts are equal. A null id
    comes after all others. Of rows repeated with the same id, one stays. An empty table gives no rows.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept``, ``text_sha256`` (of the text without white space). Other input
    columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    last = F.floor((F.greatest(F.octet_length("bare"), F.lit(1)) - 1) / block_bytes)
    block = lambda i: F.unhex(F.sha2(F.substring(F.col("bare").cast("binary"), (i * block_bytes + 1).cast("int"), F.lit(block_bytes)), 256))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.char_length(text).alias("points"), without_spaces(text).alias("bare"),
    ).select(
        "row", "doc_id", "points", F.sha2("bare", 256).alias("text_sha256"),
        F.transform(F.sequence(F.lit(0).cast("long"), last), block).alias("blocks"),
    )
    rows = materialize(rows, spark, "exact_dedup", "rows", fresh=True)
    named = rows.drop("blocks").join(text_names(rows.select("row", "blocks")), "row")
    named = materialize(named, spark, "exact_dedup", "named", fresh=True)
    best = F.min(F.struct(-F.col("points"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")))
    groups = (
        named.groupBy("depth", "name").agg(F.count("*").alias("size"), best.alias("best"))
        .filter("size > 1")
        .select("depth", "name", "size", F.col("best.doc_id").alias("best_id"), F.col("best.row").alias("best_row"))
    )
    groups = materialize(groups, spark, "exact_dedup", "groups", fresh=True)
    alone = F.col("size").isNull()
    return named.join(groups, ["depth", "name"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("best_row"))).alias("kept"),
        "text_sha256",
    )
