"""Exact n-gram Jaccard join of texts, and the groups that its links form.

Minimum hashes bring sets together that may be similar. In each such group, sets are compared exactly,
with set relations sparing most of the work: lists of the sets that hold a shingle are skipped by position,
and a set's answers are derived from those of a similar set.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import WordHasher, mix, windows
from tidemark.session import materialize

WORDS = 5
PERCENT = 75
#: A key is made of ``KEY_HASHES`` minimum hashes. Of links at the limit, 1 in 4 million shares no key.
KEYS, KEY_HASHES = 40, 4
BLOCK_SETS = 2000
#: So many sets' answers are kept to derive others from.
ANSWERED = 64
FILE_EDGES = 5000


def shingles(text: str | None, hasher: WordHasher, n: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of each ``n`` consecutive words, or of all words if there are fewer."""
    words = hasher((text or "").encode())
    return np.unique(windows(words, min(n, len(words)))) if len(words) else words


def _keys(s: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Keys from minimum hashes; 32 bits let the processor take many at a time."""
    high, least = (s >> np.uint64(32)).astype(np.uint32), np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(s), 512):
        np.minimum(least, np.multiply.outer(factors, high[at : at + 512]).min(axis=1), out=least)
    parts = least.astype(np.uint64).reshape(KEYS, KEY_HASHES)
    key = np.arange(KEYS, dtype=np.uint64)
    for i in range(KEY_HASHES):
        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + parts[:, i])
    return key


def links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between sets that join them into the same groups as all similar pairs would.

    Each shingle has a list of the sets that hold it, by their position in order of size. A set skips
    the lists' parts before its own position and beyond the largest size that can be similar, and all of
    them if no such set holds any of its rarest shingles. How many shingles it shares with all others is
    derived from the counts of the most similar set answered before: only the lists of shingles that one of
    the two lacks are read.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    shingle = np.unique(np.concatenate([np.empty(0, np.uint64), *(sets[i] for i in order)]), return_inverse=True)[1]
    held = np.bincount(shingle)
    positions = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    list_ends, set_ends = np.cumsum(held), np.cumsum(sizes)

    def count(chosen: np.ndarray) -> np.ndarray:
        """How many of the chosen shingles each set holds."""
        lengths = held[chosen]
        at = np.arange(lengths.sum()) + np.repeat(list_ends[chosen] - np.cumsum(lengths), lengths)
        return np.bincount(positions[at], minlength=len(sets))

    found, group = [], np.arange(len(sets))
    answered: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=ANSWERED)
    for p, size in enumerate(sizes.tolist()):
        x = shingle[set_ends[p] - size : set_ends[p]]
        # A similar set of the same size or more has all but ``missing`` of the shingles.
        missing = size - -(-2 * percent * size // (100 + percent))
        rarest = x[np.argpartition(held[x], missing)[: missing + 1]] if size else x
        end = int(np.searchsorted(sizes, 100 * size // percent, "right"))
        if (positions[list_ends[rarest] - 1] <= p).all() or (group[p + 1 : end] == group[p]).all():
            continue
        like, shared = max(answered, key=lambda known: known[1][p], default=(x[:0], np.zeros(len(sets), np.int64)))
        more, less = np.setdiff1d(x, like, True), np.setdiff1d(like, x, True)
        if len(more) + len(less) < size:
            shared = shared + count(more) - count(less)
        else:
            shared = count(x)
        answered.append((x, shared))
        both = shared[p + 1 : end]
        similar = np.flatnonzero(100 * both >= percent * (size + sizes[p + 1 : end] - both)) + p + 1
        joined, first = np.unique(group[similar], return_index=True)
        found += [(order[p], order[q]) for q in similar[first[joined != group[p]]].tolist()]
        group[np.isin(group, joined)] = group[p]
    return found


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, from edges ``a``, ``b``.

    Each round hangs neighbours on the smallest node around them, first the larger ones, then the
    smaller ones, until all edges lead to roots. Nodes that are their own root are left out.
    """
    spark = edges.sparkSession
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, spark, "components", fresh=True)
    # A round's result has as many files as its edges need, not one for each shuffle partition.
    files = edges.count() // FILE_EDGES + 1
    save = lambda df: materialize(df.coalesce(files), spark, "components", fresh=True)
    while not _all_lead_to_roots(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = save(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = save(
            edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.withColumnRenamed("m", "b")).distinct()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _all_lead_to_roots(edges: DataFrame) -> bool:
    """Whether each node has either one edge to a smaller node or none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    per_node = ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("edges"))
    return per_node.filter("edges > 1").isEmpty()


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link texts whose sets of 5-word shingles have a Jaccard similarity of at least 0.75.

    A-Z count as a-z; words are what lies between ASCII white space. A text with fewer words has all of
    them as its one shingle; one without words is linked with nothing. A row without an id is linked
    with equal texts only. Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id reachable by links. Other input columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    factors = np.random.default_rng(5).integers(1 << 30, 1 << 31, KEYS * KEY_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=True)
        for batch in batches:
            sizes, same, keys = [], [], []
            for text in batch.column(1):
                s = shingles(text.as_py(), hasher)
                sizes.append(len(s))
                same.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                keys.append(_keys(s, factors).view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "keys"],
            )

    scanned = docs.mapInArrow(scan, "doc_id long, n_shingles long, same binary, keys array<long>")
    scanned = materialize(scanned, spark, "jaccard_join", "scanned", fresh=True)
    # Equal sets count as one, named by the smallest id; an id may occur more than once.
    sets = scanned.filter("same is not null").groupBy("same").agg(F.min("doc_id").alias("least"), F.min("keys").alias("keys"))
    sets = sets.withColumn("set", F.monotonically_increasing_id())
    sets = materialize(sets, spark, "jaccard_join", "sets", fresh=True)
    keyed = sets.select("set", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("set").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    near = components(keyed.join(hubs, "key").select(F.col("set").alias("a"), F.col("hub").alias("b")))
    near = materialize(
        near.unionByName(near.select(F.col("root").alias("node"), "root").distinct()), spark, "jaccard_join", "near", fresh=True
    )
    # Large groups are dealt into blocks, and each pair of blocks is compared.
    sizes = near.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    chosen = (
        near.join(sizes, "root").join(sets.select(F.col("set").alias("node"), "same", F.col("least").alias("doc_id")), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    )
    # One document stands for each set; of rows that repeat its id, the fingerprint tells which.
    texts = docs.join(chosen, "doc_id").select("text", "same", "root", "node", "block", "blocks").mapInArrow(
        _with_shingles, "root long, node long, block long, blocks long, shingles binary"
    ).dropDuplicates(["node"]).select(
        "root", "node", "shingles", "block",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
    ).select("root", "node", "shingles", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_pylist()
        pairs = links([np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]])
        return pa.table({"a": pa.array([nodes[i] for i, _ in pairs], pa.int64()), "b": pa.array([nodes[j] for _, j in pairs], pa.int64())})

    found = components(texts.groupBy("root", "i", "j").applyInArrow(compare, "a long, b long"))
    ids = sets.select("same", "least", F.col("set").alias("node")).join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = materialize(ids, spark, "jaccard_join", "ids", fresh=True)
    roots = ids.groupBy("root").agg(F.min("least").alias("component_id"))
    named = ids.join(roots, "root").select("same", "component_id")
    return scanned.join(named, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by its shingles where their fingerprint is ``same``."""
    hasher = WordHasher(fold=True)
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            sets = [shingles(text.as_py(), hasher).tobytes() for text in part.column("text")]
            right = [hashlib.blake2b(s, digest_size=16).digest() == w.as_py() for s, w in zip(sets, part.column("same"))]
            names = ["root", "node", "block", "blocks"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(sets, pa.binary())], [*names, "shingles"]).filter(pa.array(right))
