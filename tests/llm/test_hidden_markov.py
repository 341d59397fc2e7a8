import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.hidden_markov import expected_counts, frequent, log_likelihoods, score_texts

START, MOVE = np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]])
EMIT = np.array([[0.5, 0.1], [0.3, 0.3], [0.2, 0.6]])


def _paths(x):
    """Each path of states with its joint probability."""
    for path in itertools.product(range(2), repeat=len(x)):
        p = START[path[0]] * math.prod(MOVE[a, b] for a, b in zip(path, path[1:]))
        yield path, p * math.prod(EMIT[c, s] for c, s in zip(x, path))


def test_recursions_equal_sums_over_paths():
    lines = [np.array(x) for x in ([0], [1, 2, 0, 0], [2, 2], [0, 1, 2, 1])]
    want = [math.log10(sum(p for _, p in _paths(x))) for x in lines]
    assert np.allclose(log_likelihoods(lines, START, MOVE, EMIT), want)
    first, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for x in (lines[1], lines[3]):
        total = sum(p for _, p in _paths(x))
        for path, p in _paths(x):
            first[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / total
            for c, s in zip(x, path):
                emitted[c, s] += p / total
    for got, exact in zip(expected_counts(np.stack([lines[1], lines[3]]), START, MOVE, EMIT), (first, moves, emitted)):
        assert np.allclose(got, exact)


def test_scores_of_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.hidden_markov.SENT_WORDS", 60)
    monkeypatch.setattr("tidemark.llm.hidden_markov.OWN_CLASSES", 40)
    rng = random.Random(2)
    # Two made-up languages without common words.
    rows = [(i, " ".join(f"{'Ab'[i % 2]}{int(rng.expovariate(0.05))}" for _ in range(rng.randrange(1, 90)))) for i in range(600)]
    rows += [(601, None), (602, ""), (603, "never seen")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(t for i in tokens if i % 5 != 1 for t in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
    held_out = [got[i] for i in range(600) if i % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = score_texts(docs, F.lit(False)).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0) and row.score <= 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_frequent_words_are_bounded_and_the_most_frequent(spark):
    rows = [(w, 1 + 1000 // (w + 1)) for w in range(900)]
    counts = spark.createDataFrame(rows, "word long, n long")
    for most in (0, 1, 50, 899, 900):
        got = {r.word for r in frequent(counts, most).collect()}
        assert len(got) <= most and got == set(range(len(got)))
    assert len(got) == 900 and frequent(counts, 50).count() > 40
    assert frequent(counts.limit(0), 5).count() == 0
