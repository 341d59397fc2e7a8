import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import passages


def _kept(rows, n):
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for s in range(len(words) - n + 1):
            key = tuple(words[s : s + n])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    for i, text in rows:
        words = (text or "").encode().split()
        gone = {s + k for s in range(len(words) - n + 1) if i is not None and first[tuple(words[s : s + n])] < i for k in range(n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        yield i, len(words), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()


@pytest.mark.parametrize("n", [3, 13])
def test_removal_equals_brute_force(spark, monkeypatch, n):
    monkeypatch.setattr(passages, "BATCH_WINDOWS", 500)
    monkeypatch.setattr(passages, "PART_BYTES", 5000)
    rng = random.Random(n)
    phrases = [" ".join(f"é{rng.randrange(50)}" for _ in range(rng.randrange(1, 40))) for _ in range(30)]
    texts = ["\n".join(rng.choice(phrases) if rng.random() < 0.5 else f"w{rng.randrange(9)}" for _ in range(rng.randrange(12))) for _ in range(150)]
    rows = [*enumerate(texts), (None, texts[3]), (200, None), (201, " \t"), (7, texts[7]), (7, texts[9]), (202, "a " * 100)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, hashes string, part int").repartition(4)
    got = passages.remove_repeated_passages(docs, n).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_kept(rows, n), key=repr)


def test_empty_table(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ids_with_a_common_factor_spread_over_all_parts(spark):
    parts = spark.range(0, 64_000, 64).select(passages.id_part(F.col("id"), 16).alias("part")).groupBy("part").count().collect()
    assert len(parts) == 16 and max(r["count"] for r in parts) < 120
