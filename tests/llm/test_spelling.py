import random
import re
from collections import Counter

from tidemark.llm.spelling import Acceptor, letter_runs, spelling_variants


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(texts):
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return rows


def test_variants_equal_brute_force(spark):
    # Misspelt words made up for the test, from few letters so that many are near each other.
    rng = random.Random(2)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(5, 12)))
        for n in (700, 120, 20, 5):
            words += [word] * rng.randrange(n // 2, n + 5)
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "bb", "Z"]) + word[i + 1 :]
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", ", 7 "]).join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "x" * 70_000, *["y" * 30_000 + t for t in ("a", "b", "a", "b", "a", "b", "a", "b", "a", "b")]]
    docs = spark.createDataFrame([(t, 1, "k") for t in texts], "text string, n int, word string").repartition(4)
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    want = _variants(texts)
    assert len(got) == len(set(got)) and set(got) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("short words",)], "text string")).count() == 0


def test_acceptor_pairs_each_once():
    rng = random.Random(1)
    for _ in range(50):
        words = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(7))) for _ in range(40)})
        got = [tuple(sorted(p)) for p in Acceptor(words).near_pairs()]
        assert len(got) == len(set(got))
        assert set(got) == {(a, b) for a in words for b in words if a < b and _one_edit(a, b)}


def test_equal_rests_share_states():
    assert len(Acceptor(sorted(a + b for a in "abcd" for b in ("ing", "ed"))).edges) == 6


def test_letter_runs():
    assert letter_runs("Ünder–the L'Été, xŸy ÷2") == [w.encode("latin-1") for w in ("Ünder", "the", "l", "Été", "x", "y", "÷")]
