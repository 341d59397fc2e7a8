"""Groups the spelling variants of a corpus by finite-state composition.

The vocabulary is a minimised acyclic acceptor. Composed with a transducer that makes one edit and with
itself again, it accepts exactly the pairs of words that are one insertion, deletion or replacement apart.
The composition is cut by its initial states: two such words share their first half or their last half,
so each task composes the acceptors of words that share one, read from the other end in the second case.
No task holds the whole vocabulary, and the shared part grows with the words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

MIN_LENGTH, MIN_COUNT = 6, 5
#: A word is a variant of a near word that occurs so many times as often.
RATIO = 5
#: So many words are counted, or rows returned, at once.
HELD = 200_000
#: Letters by their Latin-1 bytes, with A-Z as a-z; anything else is a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str) -> list[bytes]:
    """Maximal runs of ``[A-Za-z\\u00C0-\\u00FF]`` with A-Z in lower case, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


class Acceptor:
    """Minimised acyclic acceptor of sorted distinct words. States are numbers; 'start' is the initial one."""

    def __init__(self, words: list[str]):
        self.edges: list[dict[str, int]] = []
        self.final: list[bool] = []
        #: Lengths of the shortest and longest rest that a state accepts.
        self.least: list[int] = []
        self.most: list[int] = []
        known: dict[tuple, int] = {}
        path, last = [({}, False)], ""

        def close(depth: int) -> int:
            state = -1
            while len(path) > depth:
                edges, final = path.pop()
                key = (final, *edges.items())
                state = known.get(key, -1)
                if state < 0:
                    state = known[key] = len(self.edges)
                    self.edges.append(edges)
                    self.final.append(final)
                    self.least.append(0 if final else 1 + min((self.least[s] for s in edges.values()), default=0))
                    self.most.append(max((1 + self.most[s] for s in edges.values()), default=0))
                if path:
                    path[-1][0][last[len(path) - 1]] = state
            return state

        for word in words:
            shared = 0
            while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
                shared += 1
            close(shared + 1)
            path.extend(({}, False) for _ in range(len(word) - shared))
            path[-1] = (path[-1][0], True)
            last = word
        self.start = close(0)

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that are one edit apart, each once."""
        edges, final, least, most = self.edges, self.final, self.least, self.most
        known: dict[tuple[int, int], list[str]] = {}

        def spell(link: tuple | None) -> str:
            letters = []
            while link:
                link, letter = link
                letters.append(letter)
            return "".join(reversed(letters))

        def common(a: int, b: int) -> list[str]:
            """The rests that both states accept."""
            if most[a] < least[b] or most[b] < least[a]:
                return []
            rests = known.get((a, b))
            if rests is None:
                rests, todo = known.setdefault((a, b), []), [(a, b, None)]
                while todo:
                    p, q, link = todo.pop()
                    if final[p] and final[q]:
                        rests.append(spell(link))
                    other = edges[q]
                    for letter, r in edges[p].items():
                        s = other.get(letter)
                        if s is not None and most[r] >= least[s] and most[s] >= least[r]:
                            todo.append((r, s, (link, letter)))
            return rests

        todo = [(self.start, None)]
        while todo:
            state, link = todo.pop()
            out, before = list(edges[state].items()), None
            for i, (x, a) in enumerate(out):
                todo.append((a, (link, x)))
                # A letter inserted into a run of its own kind counts at the run's end.
                changed = [(x + rest, rest) for rest in common(a, state) if rest[:1] != x]
                for y, b in out[i + 1 :]:
                    changed += [(x + rest, y + rest) for rest in common(a, b)]
                if changed:
                    before = spell(link) if before is None else before
                    for left, right in changed:
                        yield before + left, before + right


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            if text.is_valid:
                counts.update(letter_runs(text.as_py()))
                if len(counts) >= HELD:
                    yield rows(counts)
                    counts.clear()
    yield rows(counts)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by the half they share: how many near words each has, and the most frequent one."""
    found: list[tuple[str, int, int, str]] = []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "n_near", "near_n", "near"])
        found.clear()
        return out

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (half, from_end), group in groupby(rows, key=lambda row: row[:2]):
        counts = {row[2]: row[3] for row in group}
        if len(counts) == 1:
            continue
        read = (lambda w: w[::-1]) if from_end else (lambda w: w)
        skip, best = len(half), {}
        for pair in Acceptor(sorted(read(w)[skip:] for w in counts)).near_pairs():
            a, b = (rest[::-1] + half if from_end else half + rest for rest in pair)
            shorter = min(len(a), len(b))
            first = shorter // 2
            # Pairs that share both halves, or a longer one, count where the longer first half is shared.
            if (shorter - first != skip or a[:first] == b[:first]) if from_end else first != skip:
                continue
            for word, near in ((a, b), (b, a)):
                n, most, name = best.get(word, (0, 0, ""))
                if (-counts[near], near) < (-most, name):
                    most, name = counts[near], near
                best[word] = (n + 1, most, name)
        found += [(word, *known) for word, known in best.items()]
        if len(found) >= HELD:
            yield flush()
    yield flush()


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` that has any: ``n_near`` words one edit away, and of them ``near`` with the largest ``n``.

    ``words`` holds distinct words of at least 2 letters with their counts ``n``. Ties go to the
    smaller word in code-point order.
    """
    size = F.char_length("word")
    halves = lambda length: F.struct(F.floor(length / 2).cast("int").alias("n"), F.lit(False).alias("from_end"))
    ends = lambda length: F.struct(F.ceil(length / 2).cast("int").alias("n"), F.lit(True).alias("from_end"))
    # The half's length follows from the shorter word of a pair, which may have one letter less.
    keys = F.array_distinct(F.array(halves(size), halves(size - 1), ends(size), ends(size - 1)))
    dealt = words.select("word", "n", F.explode(keys).alias("half")).select(
        F.when(F.col("half.from_end"), F.substring("word", size - F.col("half.n") + 1, F.col("half.n")))
        .otherwise(F.substring("word", F.lit(1), F.col("half.n"))).alias("key"),
        F.col("half.from_end").alias("from_end"), "word", "n",
    )
    found = dealt.repartition("key", "from_end").sortWithinPartitions("key", "from_end").mapInArrow(
        _near, "word string, n_near long, near_n long, near string"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The corpus's words with the more frequent word that each is probably a misspelling of.

    Words are maximal runs of ``[A-Za-z\\u00C0-\\u00FF]`` with A-Z in lower case, of at least 6 letters and
    with at least 5 occurrences in all texts; a null text has none. Repeated rows count again. Returns ``word``,
    ``form`` (its near word of largest count if that is at least 5 times the word's own, else null; ties go
    to the smaller one), ``root`` (where the chain of forms ends; the word itself without a form), ``n``,
    ``n_near`` (words one edit away) and ``form_n``. No texts give no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    save = lambda df, name: materialize(df, spark, "spelling", name, fresh=True)
    counted = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_counted, "word string, n long")
    words = counted.groupBy("word").agg(F.sum("n").alias("n")).filter((F.col("n") >= MIN_COUNT) & (F.char_length("word") >= MIN_LENGTH))
    words = save(words, "words")
    near = words.join(near_words(words), "word", "left")
    likely = F.col("near_n") >= RATIO * F.col("n")
    forms = save(near.select(
        "word", F.when(likely, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, F.col("near_n")).alias("form_n"),
    ), "forms")
    # Each round doubles the part of a chain that is followed; a form is 5 times as frequent, so chains are short.
    roots = save(forms.filter("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = save(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
