"""Toxicity by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each coordinate has a learning rate of its own, and the L1 term keeps most weights at zero, so the
model is small enough to be sent to every task whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.words import WordHasher, mix

#: Labelled texts that the model is fitted on: of more, those whose ids have the smallest hashes.
FITTED_ROWS = 12_000
BITS = 20
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 4.0, 0.5
THRESHOLD = 0.3
#: Signs and digits part words too, so that a word counts the same before a comma.
BETWEEN = bytes(b for b in range(128) if not chr(b).isalpha())


class Features:
    """Coordinates of a text: its distinct words, word pairs, and pairs with one word between."""

    def __init__(self):
        self.hasher = WordHasher(fold=True, between=BETWEEN)

    def __call__(self, text: str | None) -> np.ndarray:
        words = self.hasher((text or "").encode())
        pairs = words[:-1] * np.uint64(3) + words[1:]
        skips = words[:-2] * np.uint64(5) + words[2:] + np.uint64(1)
        found = mix(np.concatenate([words, pairs, skips])) >> np.uint64(64 - BITS)
        # Coordinate 0 stands for every text; what falls on it goes to the next.
        return np.unique(np.concatenate([[0], np.maximum(found, 1)]).astype(np.int32))


def fit(rows: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights after passes over the rows in their order."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    l1 = np.full(1 << BITS, L1)
    l1[0] = 0

    def weights(z, n, l1):
        w = (np.sign(z) * l1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2)
        return np.where(np.abs(z) <= l1, 0.0, w)

    for _ in range(EPOCHS):
        for x, label in rows:
            w = weights(z[x], n[x], l1[x])
            gradient = probability(w.sum()) - label
            rate = (np.sqrt(n[x] + gradient**2) - np.sqrt(n[x])) / ALPHA
            z[x] += gradient - rate * w
            n[x] += gradient**2
    return weights(z, n, l1)


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def toxicity_model(
    docs: DataFrame, labels: DataFrame, fitted_rows: int = FITTED_ROWS, id_col: str = "doc_id",
    text_col: str = "text", label_col: str = "toxic",
) -> dict[int, float]:
    """Fit the model and return its weights other than zero, at most ``2**BITS``.

    One task reads at most ``fitted_rows`` labelled texts, in the order of a hash of their ids. Null
    labels are left out; an id labelled more than once counts as toxic if any label says so.
    """
    chosen = (
        labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(fitted_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        rows = [(features(t.as_py()), y.as_py()) for b in batches for t, y in zip(b.column(0), b.column(1))]
        w = fit(rows)
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(w[at], pa.float64())], ["at", "weight"])

    # The bound on ``chosen`` is what makes the broadcast and the single task safe.
    fitted = texts.join(F.broadcast(chosen), "id").repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "text")
    found = fitted.select("text", "label").mapInArrow(train, "at long, weight double").collect()
    return {r["at"]: r["weight"] for r in found}


def toxicity_scores(docs: DataFrame, weights: dict[int, float], text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability from 0 to 1 that a text is toxic, as the last column.

    The whole text counts; a null or empty text gets the probability of a text without words. A
    column of that name in the input is replaced.
    """
    docs = docs.drop("toxicity")
    position = docs.columns.index(text_col)
    at, values = np.array([*weights], np.int64), np.array([*weights.values()])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, w = Features(), np.zeros(1 << BITS)
        w[at] = values
        for batch in batches:
            scores = [probability(w[features(text.as_py())].sum()) for text in batch.column(position)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "toxicity"]
            )

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("toxicity", DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting, to judge the scores by: a quarter are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
