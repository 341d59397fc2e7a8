"""Near-duplicate texts by SuperMinHash signatures, banding, exact confirmation and union-find.

Every shingle of a text draws the positions of the signature in an order of its own, one in each round,
and leaves a rank there that is larger the later the round. So a position filled in one round can't change
in later ones, and a signature is done as soon as all its positions are filled: a long text needs one
round, and signatures vary less than those of independent minimum hashes (Ertl, 2017).

Bands of the signature bring texts together. Each is first compared with one text that it meets, then only
texts that are still apart are compared. Work and rows thus grow with a group's size, not with its square,
unless a band holds many texts that are not similar after all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.jaccard_join import components
from tidemark.llm.words import WordHasher, mix, windows
from tidemark.session import materialize

WORDS = 2
PERCENT = 80
#: A band has ``BAND_RANKS`` positions. Of links at the limit, 3 in a billion share no band.
BANDS, BAND_RANKS = 64, 6
POSITIONS = BANDS * BAND_RANKS
#: So many shingles are signed at once, and compared in one task.
SIGNED, COMPARED = 1 << 14, 1 << 20
_OPEN = np.iinfo(np.uint64).max


def shingles(text: str | None, hasher: WordHasher) -> np.ndarray:
    """Sorted distinct hashes of each 2 consecutive words, or of the only word."""
    words = hasher((text or "").encode())
    return np.unique(windows(words, min(WORDS, len(words)))) if len(words) else words


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The SuperMinHash signature of each set, one a row; sets must not be empty."""
    ranks = np.full(len(sets) * POSITIONS, _OPEN)
    element = np.concatenate(sets)
    base = np.repeat(np.arange(len(sets)) * POSITIONS, [len(s) for s in sets])
    order = None
    for j in range(POSITIONS):
        bits = mix(element + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        drawn = j + (((bits & np.uint64(0xFFFFFFFF)) * np.uint64(POSITIONS - j)) >> np.uint64(32)).astype(np.int64)
        if order is not None:
            # What stood at the place drawn is the position; what stood at place j moves there.
            row = np.arange(len(element))
            place, drawn = drawn, order[row, drawn].astype(np.int64)
            order[row, place] = order[row, j]
        at = base + drawn
        free = ranks[at] == _OPEN
        np.minimum.at(ranks, at[free], (np.uint64(j) << np.uint64(32)) | (bits[free] >> np.uint64(32)))
        unfilled = (ranks.reshape(-1, POSITIONS) == _OPEN).any(axis=1)
        if not unfilled.any():
            break
        on = unfilled[base // POSITIONS]
        if order is None:
            drawn = drawn[on]
            order = np.tile(np.arange(POSITIONS, dtype=np.int16), (len(drawn), 1))
            order[np.arange(len(drawn)), drawn] = 0
        elif not on.all():
            order = order[on]
        element, base = element[on], base[on]
    return ranks.reshape(-1, POSITIONS)


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    parts = signed.reshape(len(signed), BANDS, BAND_RANKS)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signed), 1))
    for i in range(BAND_RANKS):
        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, i])
    return key.view(np.int64)


def links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links between a set marked ``left`` and one marked ``right`` that join two groups.

    Groups are kept by union-find; a set is not compared with those that are in its group already.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, left, right = sizes[order], left[order], right[order]
    distinct, shingle = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts, held = np.concatenate([[0], np.cumsum(sizes)]), np.zeros(len(distinct), bool)
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    found = []
    for p in np.flatnonzero(left).tolist():
        size = int(sizes[p])
        lo = int(np.searchsorted(sizes, -(-PERCENT * size // 100), "left"))
        hi = int(np.searchsorted(sizes, 100 * size // PERCENT, "right"))
        own = root(p)
        if all(root(q) == own for q in (np.flatnonzero(right[lo:hi]) + lo).tolist()):
            continue
        held[shingle[starts[p] : starts[p + 1]]] = True
        both = np.add.reduceat(held[shingle[starts[lo] : starts[hi]]], starts[lo:hi] - starts[lo], dtype=np.int64)
        held[shingle[starts[p] : starts[p + 1]]] = False
        similar = right[lo:hi] & (100 * both >= PERCENT * (size + sizes[lo:hi] - both))
        for q in (np.flatnonzero(similar) + lo).tolist():
            if root(q) != root(p):
                parent[root(q)] = root(p)
                found.append((int(order[p]), int(order[q])))
    return found


def _fingerprint(s: np.ndarray) -> bytes:
    return hashlib.blake2b(s.tobytes(), digest_size=16).digest()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's number of shingles, their fingerprint and their band keys."""
    hasher = WordHasher(fold=True)

    def signed(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [s for s in sets if len(s)]
        keys = iter(band_keys(signatures(full)) if full else ())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "same", "keys"],
        )

    for batch in batches:
        ids, sets, held = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            sets.append(shingles(text.as_py(), hasher))
            held += len(sets[-1])
            if held >= SIGNED:
                yield signed(ids, sets)
                ids, sets, held = [], [], 0
        if ids:
            yield signed(ids, sets)


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by its shingles where their fingerprint is ``same``."""
    hasher = WordHasher(fold=True)
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            sets = [shingles(text.as_py(), hasher) for text in part.column("text")]
            right = [_fingerprint(s) == w.as_py() for s, w in zip(sets, part.column("same"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("set"), part.column("tasks"), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set", "tasks", "shingles"],
            ).filter(pa.array(right))


def _compare(rows: pa.Table) -> pa.Table:
    nodes = rows["set"].to_pylist()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]]
    pairs = links(sets, rows["left"].to_numpy(), rows["right"].to_numpy())
    return pa.table({"a": pa.array([nodes[i] for i, _ in pairs], pa.int64()), "b": pa.array([nodes[j] for _, j in pairs], pa.int64())})


def _confirmed(docs: DataFrame, sets: DataFrame, tasks: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` found by comparing full sets: in each ``task``, those ``left`` with those ``right``."""
    wanted = tasks.groupBy("set").agg(F.collect_list(F.struct("task", "left", "right")).alias("tasks"))
    wanted = wanted.join(sets.select("set", "same", F.col("least").alias("id")), "set")
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["id"])).select("text", "same", "set", "tasks")
    kind = dict(wanted.dtypes)["tasks"]
    # Rows may repeat an id and its text.
    once = texts.mapInArrow(_with_shingles, f"set long, tasks {kind}, shingles binary").dropDuplicates(["set"])
    dealt = once.select("set", "shingles", F.inline("tasks"))
    found = dealt.groupBy("task").applyInArrow(_compare, "a long, b long")
    return materialize(found, docs.sparkSession, "minhash_dedup", "links", fresh=True)


def _blocks(n_shingles: Column) -> Column:
    return F.ceil(F.sum(n_shingles) / COMPARED)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose sets of 2-word shingles have a Jaccard similarity of at least 0.8.

    A-Z count as a-z; words are what lies between ASCII white space. A text of one word has it as its
    only shingle; a null, empty or blank text is in no group. Texts of any length are read whole.
    Returns one row per input row, repeated ones too: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to, its own included; null if all of them are null) and ``kept``, whether that is the row's
    own id. An empty table gives no rows. Other input columns are not read.
    """
    spark = docs.sparkSession
    save = lambda df, name: materialize(df, spark, "minhash_dedup", name, fresh=True)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    scanned = save(docs.mapInArrow(_scan, "doc_id long, n_shingles long, same binary, keys array<long>"), "scanned")
    # Equal sets count as one.
    sets = scanned.filter("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("least"), F.max("n_shingles").alias("n"), F.min("keys").alias("keys")
    )
    sets = save(sets.withColumn("set", F.monotonically_increasing_id()), "sets")
    keyed = sets.select("set", "n", F.explode("keys").alias("key"))
    # Each aggregate is written before a join, so that Spark can split the rows of a frequent key.
    bands = save(
        keyed.groupBy("key").agg(F.min("set").alias("hub"), F.count("*").alias("held"), F.bit_xor(F.xxhash64("set")).alias("all"))
        .filter("held > 1"), "bands",
    )
    shared = save(keyed.join(bands, "key"), "shared")

    # First, each set meets the smallest one that it shares a band with.
    met = save(shared.groupBy("set", "n").agg(F.min("hub").alias("met")).filter("met < set"), "met")
    loads = save(met.groupBy("met").agg(_blocks(F.col("n")).alias("blocks")), "loads")
    task = lambda *parts: F.concat_ws(":", *parts).alias("task")
    tasks = met.join(loads, "met").select(
        "set", task("met", F.pmod(F.xxhash64("set"), "blocks")), F.lit(False).alias("left"), F.lit(True).alias("right")
    ).unionByName(
        loads.select(F.col("met").alias("set"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
        .select("set", task("set", "block"), F.lit(True).alias("left"), F.lit(False).alias("right"))
    )
    found = _confirmed(docs, sets, tasks)

    # Then, in bands that hold sets of more than one group, those outside the hub's group meet all others.
    roots = components(found).withColumnRenamed("node", "set")
    grouped = save(
        shared.join(met.select("set", "met"), "set", "left").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set")),
        "grouped",
    )
    apart = (
        grouped.groupBy("key", "hub", "held", "all")
        .agg(F.min(F.struct("set", "root"))["root"].alias("hub_root"), F.min("root").alias("lo"), F.max("root").alias("hi"),
             F.max(F.coalesce(F.col("met") == F.col("hub"), F.lit(False))).alias("compared"))
        .filter("lo < hi and not (held = 2 and compared)")
        # Bands with the same sets count as one.
        .groupBy("hub", "held", "all").agg(F.min(F.struct("key", "hub_root")).alias("band")).select("band.*")
    )
    outside = F.col("root") != F.col("hub_root")
    members = save(grouped.join(save(apart, "apart"), "key").select("key", "set", "n", outside.alias("outside")), "members")
    loads = members.groupBy("key").agg(_blocks(F.col("n")).alias("blocks"), _blocks(F.when(F.col("outside"), F.col("n"))).alias("parts"))
    place = lambda n: F.pmod(F.xxhash64("set"), n)
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    tasks = (
        members.join(save(loads, "loads"), "key")
        .withColumns({"block": place("blocks"), "part": F.when(F.col("outside"), place("parts"))})
        .withColumn("at", F.explode(F.array_union(
            F.transform(upto("parts"), lambda i: F.struct(i.alias("i"), F.col("block").alias("j"))),
            F.when(F.col("outside"), F.transform(upto("blocks"), lambda j: F.struct(F.col("part").alias("i"), j.alias("j"))))
            .otherwise(F.array().cast("array<struct<i:bigint,j:bigint>>")),
        )))
        .select("set", task("key", "at.i", "at.j"), F.coalesce(F.col("at.i") == F.col("part"), F.lit(False)).alias("left"),
                (F.col("at.j") == F.col("block")).alias("right"))
    )
    found = found.unionByName(_confirmed(docs, sets, tasks))

    roots = components(found).withColumnRenamed("node", "set")
    named = save(sets.select("same", "least", "set").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set")), "named")
    least = save(named.groupBy("root").agg(F.min("least").alias("component_id")), "least")
    rows = scanned.drop("keys").join(named.join(least, "root").select("same", "component_id"), "same", "left")
    component = F.coalesce("component_id", "doc_id")
    return rows.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
