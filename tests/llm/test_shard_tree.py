import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidemark.llm.shard_tree import SIXTEEN, assign_shards, tree_shard, with_shard


def test_places_sizes_and_growth(spark):
    rows = [(i, "né" * (i % 7)) for i in range(4000)] + [(None, None), (None, "x"), (3, "again")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, shard int, part int")
    got = assign_shards(docs, slot_rows=500).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert len(got) == len(rows) and set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    counts = Counter(r.grown_shard for r in got)
    assert all(150 < counts[s] < 330 for s in range(17))


def test_a_changed_weight_moves_rows_only_through_its_subtree(spark):
    heavier = (SIXTEEN[0], (SIXTEEN[1][0], (1.0, 1.0, 1.0, 3.0)))
    ids = spark.range(5000)
    moved = ids.select(tree_shard(F.col("id"), SIXTEEN).alias("a"), tree_shard(F.col("id"), heavier).alias("b")).filter("a != b").collect()
    # Rows come from the other region, or from the other rack into the one with more weight.
    assert moved and all(r.b >= (8 if r.a < 8 else 12) for r in moved)


def test_shard_without_weight_stays_empty(spark):
    got = spark.range(500).select(tree_shard(F.col("id"), with_shard(((((1.0, 0.0),))), 0.0)).alias("s")).distinct().collect()
    assert [r.s for r in got] == [0]


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
