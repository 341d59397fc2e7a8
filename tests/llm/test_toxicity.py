import random

from tidemark.llm.toxicity import THRESHOLD, toxicity_model, toxicity_scores
from tidemark.llm.words import BLOCK, WordHasher, windows


def test_word_hashes():
    hasher, folded = WordHasher(fold=False), WordHasher(fold=True)
    rng = random.Random(1)
    known = {}
    for _ in range(300):
        words = ["".join(rng.choice("abAB\xe9") for _ in range(rng.randrange(1, 5))).encode() for _ in range(rng.randrange(40))]
        text = b" ".join(words) + rng.choice([b"", b" \n"])
        for word, h in zip(words, hasher(text), strict=True):
            assert known.setdefault(word, h) == h
    assert len(set(known.values())) == len(known)
    assert folded("aB É".encode()).tolist() == folded("Ab É".encode()).tolist() != folded("ab é".encode()).tolist()
    # Words keep their hashes wherever blocks of a long text begin and end, and so do very long words.
    for n in (BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK):
        word = b"x" * n
        alone = hasher(word)
        got = hasher(b"ab " * BLOCK + word + b"\n" + b"ab " * 7 + word)
        assert len(alone) == 1 and len(got) == BLOCK + 9
        assert got[BLOCK] == got[-1] == alone[0] and set(got[:BLOCK]) == {hasher(b"ab")[0]}
    assert len(windows(hasher(b"a b c"), 4)) == 0 and len(windows(hasher(b"a b c"), 3)) == 1


def _texts(n):
    rng = random.Random(4)
    for i in range(n):
        toxic = rng.random() < 0.2
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 200))]
        if toxic:  # made-up insults
            words.insert(rng.randrange(len(words)), rng.choice(["Grumbfool,", "zapnit"]))
        yield i, " ".join(words), int(toxic)


def test_held_out_texts(spark):
    rows = list(_texts(2400))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (7000, "", "x")], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4] + [(None, 1), (1, None)], "doc_id long, toxic int")
    scored = toxicity_scores(docs, toxicity_model(docs, labels))
    assert scored.columns == ["doc_id", "text", "toxicity"]
    got = {r.doc_id: r.toxicity for r in scored.collect()}
    assert len(got) == 2402 and all(0 <= s <= 1 for s in got.values()) and got[None] == got[7000]
    wrong = [i for i, _, y in rows if i % 4 == 0 and (got[i] >= THRESHOLD) != y]
    assert len(wrong) < 0.02 * 600


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.toxicity for r in toxicity_scores(docs, toxicity_model(docs, none)).collect()] == [0.5]
    assert toxicity_scores(docs.limit(0), {}).count() == 0
