import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.jaccard_join import components, links, similar_texts


def _set(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split()]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _roots(n, pairs):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in pairs:
        a, b = find(i), find(j)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def _similar(sets):
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                yield i, j


def _texts(rng, groups):
    texts = []
    for _ in range(groups):
        words = [f"w{rng.randrange(1000)}" for _ in range(rng.randrange(1, 120))]
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            words = list(words)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"W{rng.randrange(1000)}"
            texts.append(" ".join(words))
    return texts


def test_groups_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [*_texts(rng, 60), None, "", " \n", "a b", "A  b", "a b c"]
    want = _roots(len(texts), _similar([_set(t) for t in texts]))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, same string, node int")
    got = similar_texts(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == want
    assert [r.n_shingles for r in got] == [len(_set(t)) for t in texts]


def test_links_join_the_groups_of_all_similar_pairs():
    rng = random.Random(9)
    for _ in range(60):
        base = rng.sample(range(1000), 60)
        sets = []
        for _ in range(150):
            s = rng.sample(base, rng.randrange(35, 60)) + rng.sample(range(1000, 2000), rng.randrange(8))
            sets.append(np.unique(np.array(s, np.uint64)))
        want = _roots(len(sets), _similar([set(s.tolist()) for s in sets]))
        assert _roots(len(sets), links(sets)) == want


def test_components_of_long_chains(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(90, 80), (80, 90), (70, 70)], "a long, b long"))
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 90: 80}


def test_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
