"""Language-model scores by a hidden Markov model over words.

Words are counted over the whole corpus. The most frequent ones are classes of their own, the others
share hashed classes in which a word's count gives its probability. Baum-Welch passes train latent states
that choose the classes: tasks compute expected counts of their texts and Spark adds them up. A scaled
forward recursion then gives each text's exact likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import WordHasher
from tidemark.session import materialize

STATES = 8
PASSES = 6
#: Frequent words with a class of their own, and hashed classes of the others.
OWN_CLASSES, SHARED_CLASSES = 4096, 1024
#: At most so many frequent words' counts go to every task; the counts of the others are joined.
SENT_WORDS = 200_000
#: Tokens of a piece that is trained on, and pieces that a task works on at once.
PIECE, LINE_PIECES = 128, 500
#: Stands for the end of a text among the words' hashes.
END = np.array([0x5851F42D4C957F2D], np.uint64)


def _words(text: str | None, hasher: WordHasher) -> np.ndarray:
    return np.concatenate([hasher((text or "").encode()), END]).view(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` from the column ``text``; each text's end counts as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(fold=True), [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(_words(text.as_py(), hasher))
                size += len(held[-1])
                if size > 4_000_000:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words of ``word_counts``, at most ``most``; words of one count all stay or all go.

    Counts are cut between ranges of a sixteenth of a doubling, so few ranges reach the driver.
    """
    ranges = counts.groupBy(F.floor(F.log2("n") * 16)).agg(F.min("n").alias("least"), F.count("*").alias("words"))
    cut, total = None, 0
    for row in sorted(ranges.collect(), key=lambda row: -row["least"]):
        total += row["words"]
        if total > most:
            break
        cut = row["least"]
    return counts.filter(F.col("n") >= F.lit(cut)) if cut else counts.limit(0)


def classes(words: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Class of each word: its place in the sorted array ``own``, or a hashed one after those."""
    shared = len(own) + (words.view(np.uint64) % np.uint64(SHARED_CLASSES)).astype(np.int64)
    if not len(own):
        return shared
    at = np.minimum(np.searchsorted(own, words), len(own) - 1)
    return np.where(own[at] == words, at, shared)


def expected_counts(x: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple:
    """Baum-Welch counts of sequences ``x`` of one length: of first states, moves, and classes by state."""
    # States come first in each array, so that every step works on whole rows of numbers.
    line, k = np.ascontiguousarray(x.T), len(start)
    seen = np.ascontiguousarray(emit.T)[:, line]
    ahead, scale = np.empty(seen.shape), np.empty(line.shape)
    for t in range(len(line)):
        a = (move.T @ ahead[:, t - 1] if t else start[:, None]) * seen[:, t]
        scale[t] = a.sum(axis=0)
        np.divide(a, scale[t], out=ahead[:, t])
    behind, moves = np.ones(seen[:, 0].shape), np.zeros((k, k))
    for t in range(len(line) - 1, -1, -1):
        ahead[:, t] *= behind  # from here on, the states' probabilities
        if t:
            next_seen = seen[:, t] * behind / scale[t]
            moves += ahead[:, t - 1] @ next_seen.T
            behind = move @ next_seen
    emitted = np.stack([np.bincount(line.ravel(), ahead[s].ravel(), len(emit)) for s in range(k)], axis=1)
    return ahead[:, 0].sum(axis=1), moves * move, emitted


def _share(counts: np.ndarray, axis: int, more: float) -> np.ndarray:
    return (counts + more) / (counts + more).sum(axis=axis, keepdims=True)


def class_lines(texts: DataFrame, own: np.ndarray) -> DataFrame:
    """The classes of the column ``text`` as 16-bit integers; texts follow each other in lines of many pieces."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(fold=True), [], 0
        row = lambda line: pa.RecordBatch.from_arrays([pa.array([line.tobytes()], pa.binary())], ["line"])
        for batch in batches:
            for text in batch.column(0):
                held.append(classes(_words(text.as_py(), hasher), own).astype(np.uint16))
                size += len(held[-1])
                if size > LINE_PIECES * PIECE:
                    # Whole pieces leave; the rest waits for the next texts.
                    line = np.concatenate(held)
                    whole = size // PIECE * PIECE
                    yield row(line[:whole])
                    held, size = [line[whole:]], size - whole
        if size:
            yield row(np.concatenate(held))

    return texts.select("text").mapInArrow(lines, "line binary")


def train(texts: DataFrame, own: np.ndarray, class_counts: np.ndarray, states: int = STATES, passes: int = PASSES) -> tuple:
    """Start, move and class probabilities after Baum-Welch passes over the column ``text``."""
    rng = np.random.default_rng(1)
    start = np.full(states, 1 / states)
    move = _share(np.eye(states) * 20 * states, 1, 1)
    emit = _share(class_counts[:, None] * rng.uniform(0.5, 1.5, (len(class_counts), states)), 0, 0.1)
    # Words are looked up once; the passes read their classes.
    lines = materialize(class_lines(texts, own), texts.sparkSession, "hidden_markov", "lines", fresh=True)
    for _ in range(passes):
        model = start, move, emit

        def count(batches: Iterator[pa.RecordBatch], model: tuple = model) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for line in batch.column(0):
                    line = np.frombuffer(line.as_buffer(), np.uint16)
                    whole = len(line) // PIECE * PIECE
                    pieces = line[:whole].reshape(-1, PIECE)
                    blocks = [pieces[at : at + LINE_PIECES] for at in range(0, len(pieces), LINE_PIECES)]
                    for x in (*blocks, line[None, whole:]):
                        if x.size:
                            total = total + np.concatenate([c.ravel() for c in expected_counts(x, *model)])
            if np.ndim(total):
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

        sums = np.zeros(states + states**2 + len(emit) * states)
        rows = lines.mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        sums[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy(float)
        first, moves, emitted = np.split(sums, [states, states + states**2])
        start, move = _share(first, 0, 0.1), _share(moves.reshape(states, states), 1, 0.1)
        emit = _share(emitted.reshape(-1, states), 0, 0.01)
    return start, move, emit


def log_likelihoods(lines: list[np.ndarray], start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """Log10 probability of each sequence of classes by the scaled forward recursion."""
    order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
    lengths = np.array([len(lines[i]) for i in order])
    line, begins = np.concatenate([lines[i] for i in order]), np.cumsum(lengths) - lengths
    out, a = np.zeros(len(lines)), None
    for t in range(lengths[0]):
        live = np.searchsorted(-lengths, -t, side="left")  # texts longer than t
        a = (start if t == 0 else a[:live] @ move) * emit[line[begins[:live] + t]]
        scale = a.sum(axis=1)
        a /= scale[:, None]
        out[:live] += np.log10(scale)
    result = np.empty(len(lines))
    result[order] = out
    return result


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score texts by a model of the texts that ``learn`` selects.

    A-Z count as a-z; words are what lies between ASCII white space, and each text's end is one more. A
    null or empty text is its end alone. Returns one row per input row: ``doc_id``, ``learnt`` (whether
    the model saw it), ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word counts) and ``score`` (by the model). Other input
    columns are not read. Without texts to learn from, every word is unknown.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learnt"), F.col(text_col).alias("text"))
    seen = docs.filter("learnt")
    counts = materialize(word_counts(seen), spark, "hidden_markov", "counts", fresh=True)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sent = frequent(counts, SENT_WORDS).toPandas().astype(np.int64).sort_values(["n", "word"], ascending=[False, True])
    own = np.sort(sent["word"].to_numpy()[:OWN_CLASSES])
    sent = sent.sort_values("word")
    known, known_n = sent["word"].to_numpy(), sent["n"].to_numpy()

    # Tokens and distinct words of each class.
    own_rows = spark.createDataFrame([(int(w), i) for i, w in enumerate(own)], "word long, own long")
    shared = F.pmod("word", F.lit(SHARED_CLASSES)) + len(own)
    sizes = counts.join(F.broadcast(own_rows), "word", "left").groupBy(F.coalesce("own", shared).alias("class")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")
    ).toPandas().astype(np.int64)
    n, words = np.zeros((2, len(own) + SHARED_CLASSES))
    n[sizes["class"]], words[sizes["class"]] = sizes["n"], sizes["words"]
    model = train(seen, own, n)
    # Within a shared class, words have add-one counts, and one share is for all unknown words.
    within = np.log10(n + words + 1)
    within[: len(own)] = 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=True)
        for batch in batches:
            lines, rows = [], []
            for text in batch.column(2):
                line = _words(text.as_py(), hasher)
                lines.append(x := classes(line, own))
                at = np.minimum(np.searchsorted(known, line), max(0, len(known) - 1))
                found = known[at] == line if len(known) else np.zeros(len(line), bool)
                logs = np.log10(known_n[at[found]] + 1.0)
                rare = x[found] >= len(own)
                rows.append((len(line), int(found.sum()), logs.sum(), logs[rare].sum() - within[x].sum(), line[~found]))
            if rows:
                tokens, n_found, logs, shared_logs, others = zip(*rows)
                scores = log_likelihoods(lines, *model) + np.array(shared_logs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(tokens, pa.int64()), pa.array(n_found, pa.int64()),
                     pa.array(logs, pa.float64()), pa.array(scores), pa.array(others, pa.list_(pa.int64()))],
                    ["doc_id", "learnt", "n_tokens", "n_known", "logs", "score", "others"],
                )

    scored = docs.mapInArrow(
        score, "doc_id long, learnt boolean, n_tokens long, n_known long, logs double, score double, others array<long>"
    ).withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, spark, "hidden_markov", "scored", fresh=True)
    others = (
        scored.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(others, "row", "left").select(
        "doc_id", "learnt", "n_tokens", (F.col("n_known") + zero("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + zero("more_logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + zero("more_logs")).alias("score"),
    )
