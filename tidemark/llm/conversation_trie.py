"""Prefix trie of conversations: which openings they share, and what storing those once would save.

Turns are encoded as integers by a dictionary. Sorted conversations are cut into range shards, and each shard
builds a ternary search tree of them, the median one first, so that the trees of siblings are balanced. A pass
from the last node to the first sums up members, leaves and savings. Only nodes on a shard's first or last
conversation can lie in other shards too; those are merged in one pass in order, which holds a single path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Turns in one shard, about. One task holds a shard's tree.
SHARD_TURNS = 1 << 16
ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"

_PLACE = pa.struct([("record", pa.int64()), ("depth", pa.int64())])
_SUMS = pa.struct([(c, pa.int64()) for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_id")])
_NODE = [
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("parent", _PLACE), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("end_id", pa.int64()),
]
_SHARED = pa.struct([("path", pa.list_(pa.int64())), ("words", pa.list_(pa.int64())), ("start", pa.int64()), ("sums", pa.list_(_SUMS))])
_SHARD = pa.schema([*_NODE, ("shared", _SHARED)])
_MERGED = pa.schema([*_NODE, ("places", pa.list_(_PLACE))])
_NODE_SQL = (
    "conv_id long, depth long, parent_conv_id long, parent struct<record: long, depth: long>, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, end_id long"
)
_SHARED_SQL = (
    "struct<path: array<long>, words: array<long>, start: long, sums: array<struct<conv_id: long, n_convs: long, "
    "n_children: long, n_leaves: long, saved_tokens: long, end_id: long>>>"
)


class Node:
    """A trie node, and its place in the search tree of its parent's children."""

    __slots__ = ("turn", "words", "parent", "depth", "low", "high", "below", "least", "convs", "children", "leaves", "saved", "end", "record")

    def __init__(self, turn: int | None = None, words: int = 0, parent: Node | None = None):
        self.turn, self.words, self.parent = turn, words, parent
        self.depth = parent.depth + 1 if parent else 0
        self.low = self.high = self.below = self.least = self.end = self.record = None
        self.convs = self.children = self.leaves = self.saved = 0

    def add(self, least: int | None, convs: int, children: int, leaves: int, saved: int, end: int | None = None) -> None:
        if least is not None:
            self.least = least if self.least is None else min(self.least, least)
        self.convs, self.children, self.leaves, self.saved = (
            self.convs + convs, self.children + children, self.leaves + leaves, self.saved + saved
        )
        self.end = self.end if end is None else end

    def close(self) -> None:
        """Count the node itself, once all below it is counted."""
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.words

    def sums(self) -> tuple:
        return self.least, self.convs, self.children, self.leaves, self.saved, self.end


def search_tree(rows: list[tuple[int, int, list[int], list[int]]]) -> tuple[list[Node], list[list[Node]]]:
    """All nodes, each after its parent, and the nodes on the first and on the last row's path.

    ``rows`` holds conversations' first ids, counts, turns and words, sorted by their turns.
    """
    nodes, paths = [Node()], [[], []]
    todo = [(0, len(rows))]
    while todo:
        low, high = todo.pop()
        if low == high:
            continue
        middle = (low + high) // 2
        todo += [(low, middle), (middle + 1, high)]
        least, convs, turns, words = rows[middle]
        path = [node := nodes[0]]
        for turn, n in zip(turns, words):
            at, above, side = node.below, node, "below"
            while at is not None and at.turn != turn:
                above, side = at, "low" if turn < at.turn else "high"
                at = getattr(at, side)
            if at is None:
                at = Node(turn, n, node)
                setattr(above, side, at)
                nodes.append(at)
            path.append(node := at)
        node.add(least, convs, 0, 0, 0, least)
        for i, end in enumerate((0, len(rows) - 1)):
            if middle == end:
                paths[i] = path
    return nodes, paths


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that lie in this shard alone, then those that others may share, by the paths they are on."""
    rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    if not rows:
        return
    nodes, paths = search_tree(rows)
    common = sum(a is b for a, b in zip(*paths))
    records = [(rows[0], paths[0], 0)] + ([(rows[-1], paths[1], common)] if len(rows) > 1 else [])
    for (record, *_), path, start in records:
        for node in path[start:]:
            node.record = record
    for node in reversed(nodes):
        if node.record is None:
            node.close()
            node.parent.add(node.least, node.convs, 1, node.leaves, node.saved)
    for at in range(0, len(nodes), ROWS):
        yield _batch(_SHARD, [
            (
                node.least, node.depth, node.parent.least if node.parent.record is None else None, _place(node.parent), node.convs,
                node.children, node.leaves, node.saved, node.end, None,
            )
            for node in nodes[at : at + ROWS] if node.record is None
        ])
    names = [field.name for field in _SUMS]
    yield _batch(_SHARD, [
        (row[0], *[None] * 8, {"path": row[2], "words": row[3], "start": start, "sums": [dict(zip(names, n.sums())) for n in path[start:]]})
        for row, path, start in records
    ])


def _place(node: Node) -> dict | None:
    return None if node.record is None else {"record": node.record, "depth": node.depth}


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the shards know of shared nodes; records come in the order of their paths."""
    path: list[tuple[Node, list[dict]]] = []
    done: list[tuple] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            node, places = path.pop()
            node.close()
            if path:
                path[-1][0].add(node.least, node.convs, 1, node.leaves, node.saved)
            above = path[-1][1][0] if path else None
            done.append((node.least, node.depth, None, above, node.convs, node.children, node.leaves, node.saved, node.end, places))

    for batch in batches:
        for record, shared in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not path:
                path.append((Node(), []))
            turns, depth = shared["path"], 1
            while depth < len(path) and depth <= len(turns) and path[depth][0].turn == turns[depth - 1]:
                depth += 1
            close(depth)
            for turn, words in zip(turns[depth - 1 :], shared["words"][depth - 1 :]):
                path.append((Node(turn, words, path[-1][0]), []))
            for at, sums in enumerate(shared["sums"], shared["start"]):
                path[at][0].add(*sums.values())
                path[at][1].append({"record": record, "depth": at})
            if len(done) >= ROWS:
                yield _batch(_MERGED, done)
                done.clear()
    close(0)
    yield _batch(_MERGED, done)


def encoded_conversations(turns: DataFrame, convs: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (its turns as integers, equal for equal role and text) and ``words`` of each turn."""
    spark = turns.sparkSession
    save = lambda df, name: materialize(df, spark, "conversation_trie", name, fresh=True)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    known = save(turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n"),
    ), "turns")
    dictionary = save(known.select("digest").distinct().withColumn("id", F.monotonically_increasing_id()), "dictionary")
    ordered = F.array_sort(F.collect_list(F.struct("turn", "digest", "id", "n")))
    paths = known.join(dictionary, "digest").groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.col("turns.id").alias("path"), F.col("turns.n").alias("words")
    )
    if convs is not None:
        none = F.array().cast("array<long>")
        ids = convs.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = ids.join(paths, "conv_id", "left").select(
            "conv_id", F.coalesce("path", none).alias("path"), F.coalesce("words", none).alias("words")
        )
    return save(paths, "paths")


def prefix_trie(
    turns: DataFrame, convs: DataFrame | None = None, shard_turns: int = SHARD_TURNS
) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' openings, and where each conversation ends in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, a null first,
    ties by a digest of role and text; repeated rows are turns of their own; a null role or text counts as
    empty. Rows without ``conv_id`` are left out. ``convs`` may add conversations without turns, by their
    ``conv_id``. Other columns are not read, and no conversations give no nodes.

    A node is a distinct sequence of first turns; the root (``depth`` 0) has none. The first table has for each node
    ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (its parent's ``conv_id``; null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included),
    ``saved_tokens`` (words that needn't be stored again in its subtree if its turns are stored once) and ``end_id``
    (the smallest conversation that ends there, or null). The second has ``conv_id`` and ``end_id`` of each conversation.
    """
    spark = turns.sparkSession
    save = lambda df, name: materialize(df, spark, "conversation_trie", name, fresh=True)
    paths = encoded_conversations(turns, convs)
    # Equal conversations count as one from here on.
    distinct = save(paths.groupBy("path").agg(
        F.min("conv_id").alias("end_id"), F.count("*").alias("n"), F.min("words").alias("words")
    ), "distinct")
    shards = (distinct.agg(F.sum(F.size("path") + 1)).first()[0] or 0) // shard_turns + 1
    parts = save(
        distinct.select("end_id", "n", "path", "words").repartitionByRange(shards, "path").sortWithinPartitions("path")
        .mapInArrow(_shard, f"{_NODE_SQL}, shared {_SHARED_SQL}"), "parts",
    )
    # Two rows of each shard.
    merged = save(
        parts.filter("shared is not null").select("conv_id", "shared").repartition(1).sortWithinPartitions("shared.path")
        .mapInArrow(_merge, f"{_NODE_SQL}, places array<struct<record: long, depth: long>>"), "merged",
    )
    places = save(merged.select(F.inline("places"), F.col("conv_id").alias("above")).withColumnRenamed("depth", "at"), "places")
    nodes = parts.filter("shared is null").drop("shared").unionByName(merged.drop("places"))
    settled = nodes.filter("parent is null")
    open_ = nodes.filter("parent is not null").withColumns({"record": F.col("parent.record"), "at": F.col("parent.depth")})
    open_ = open_.join(places, ["record", "at"]).withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_id"]
    ends = paths.select("conv_id", "path").join(distinct.select("path", "end_id"), "path").select("conv_id", "end_id")
    return settled.select(columns).unionByName(open_.select(columns)), ends
