import random

import numpy as np
import pytest

from tidemark.llm.minhash_dedup import POSITIONS, links, near_duplicates, signatures


def _set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def _similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def _roots(sets, pairs):
    """The smallest index that each set is connected with."""
    root = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            least = min(root[i], root[j])
            changed |= root[i] != root[j]
            root[i] = root[j] = least
    return root


def _all_pairs(sets):
    return [(i, j) for i in range(len(sets)) for j in range(i) if _similar(sets[i], sets[j])]


def _texts(rng, groups):
    """Texts made up for the test: groups of edited copies, near the limit of similarity among them."""
    texts = []
    for _ in range(groups):
        words = [f"w{rng.randrange(1000)}" for _ in range(rng.randrange(1, 90))]
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            words = list(words)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"W{rng.randrange(1000)}"
            texts.append(" ".join(words))
    return texts


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    long = " ".join(f"x{i}" for i in range(60_000))
    texts = [*_texts(rng, 80), None, "", " \n", "one", "ONE ", "a b", "A  b", "a b c", long, long.replace("x77 ", "y ")]
    sets = [_set(t) for t in texts]
    want = _roots(sets, _all_pairs(sets))
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, same string, keys int")).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == want
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.kept for r in got] == [i == w for i, w in enumerate(want)]


def test_repeated_rows_and_null_ids(spark):
    rows = [(7, "a b c"), (7, "a b c"), (7, "quite another text"), (None, "a b c"), (None, "alone here"), (9, "quite another text")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [
        (-1, -1, True), (-1, 7, False), (7, 7, True), (7, 7, True), (7, 7, True), (9, 7, False),
    ]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_join_the_groups_of_all_similar_pairs():
    rng = random.Random(4)
    for _ in range(40):
        base = rng.sample(range(1000), 60)
        sets = [set(rng.sample(base, rng.randrange(40, 60)) + rng.sample(range(1000, 2000), rng.randrange(5))) for _ in range(60)]
        arrays = [np.array(sorted(s), np.uint64) for s in sets]
        left, right = np.array([[rng.random() < 0.4 for _ in sets] for _ in "lr"])
        asked = [(i, j) for i, j in _all_pairs(sets) if left[i] and right[j] or left[j] and right[i]]
        assert _roots(sets, links(arrays, left, right)) == _roots(sets, asked)


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (80, 10), (900, 200)])
def test_signatures_estimate_similarity(shared, own):
    rng = np.random.default_rng(5)
    draw = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    equal = []
    for _ in range(60):
        both = draw(shared)
        a, b = signatures([np.concatenate([both, draw(own)]), np.concatenate([both, draw(own)])])
        assert len(a) == POSITIONS
        equal.append((a == b).mean())
    similarity = shared / (shared + 2 * own)
    assert abs(np.mean(equal) - similarity) < 0.02
    # Independent minimum hashes would vary by this much.
    assert np.std(equal) < 1.2 * (similarity * (1 - similarity) / POSITIONS) ** 0.5


def test_signatures_do_not_depend_on_the_batch():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (1, 3, 700, 40, 5000)]
    together = signatures(sets)
    for s, row in zip(sets, together):
        assert (signatures([s])[0] == row).all()
