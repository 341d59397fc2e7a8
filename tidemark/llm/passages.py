"""Removal of passages that an earlier document already has.

Windows of consecutive words are compared by their 64-bit hashes. Each task first settles the windows that
its own batches share and passes on only the smallest id of each window, so a passage that very many
documents have reaches the comparison across tasks once a batch. Hashes travel in blocks, one for each
batch and part of the hash range, not as rows. What a batch has settled takes the same way, dealt by id.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import WordHasher, windows

WINDOW = 13
BATCH_WINDOWS = 1_000_000
#: Text whose windows one task compares across all documents.
PART_BYTES = 16 << 20
BLOCK = "part long, settled boolean, ids binary, counts binary, hashes binary"


def _batches(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, their windows' distinct hashes and whether each id is the window's smallest in the batch."""
    hasher, ids, held, size = WordHasher(fold=False), [], [], 0

    def settled() -> tuple:
        doc, h = np.repeat(np.array(ids, np.int64), [len(x) for x in held]), np.concatenate(held)
        order = np.lexsort((doc, h))
        doc, h = doc[order], h[order]
        new = np.append(True, h[1:] != h[:-1])
        again = ~new & np.append(False, doc[1:] == doc[:-1])  # rows that repeat an id
        least = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        return doc[~again], h[~again], (least == doc)[~again]

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            if doc_id.is_valid and text.is_valid:
                ids.append(doc_id.as_py())
                held.append(np.unique(windows(hasher(text.as_py().encode()), n)))
                size += len(held[-1])
                if size > BATCH_WINDOWS:
                    yield settled()
                    ids, held, size = [], [], 0
    if size:
        yield settled()


def _by_document(doc: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids, how many hashes each has, and the hashes in that order."""
    order = np.argsort(doc, kind="stable")
    ids, counts = np.unique(doc, return_counts=True)
    return ids, counts.astype(np.uint32), h[order]


def _dealt(key: np.ndarray, doc: np.ndarray, h: np.ndarray, keys: int, settled: bool) -> pa.RecordBatch:
    """One block for each key that occurs, with the ids and hashes that have it."""
    order = np.argsort(key, kind="stable")
    ends, rows = np.searchsorted(key[order], np.arange(keys + 1)), []
    for k in np.flatnonzero(np.diff(ends)).tolist():
        chosen = order[ends[k] : ends[k + 1]]
        rows.append((k, settled, *(x.tobytes() for x in _by_document(doc[chosen], h[chosen]))))
    columns = zip(*rows) if rows else [[]] * 5
    types = (pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
    names = ["part", "settled", "ids", "counts", "hashes"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _dealt_by_id(doc: np.ndarray, h: np.ndarray, parts: int) -> pa.RecordBatch:
    """Settled windows in one block for each part that ``id_part`` gives their ids."""
    ids, at = np.unique(doc, return_inverse=True)
    part = np.array([zlib.crc32(str(i).encode()) % parts for i in ids.tolist()], np.int64)
    return _dealt(part[at], doc, h, parts, settled=True)


def id_part(doc_id: Column, parts: int) -> Column:
    """Part of an id by its checksum, so that ids with a common factor spread as well."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(parts)


def _read(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and hashes of blocks, one of each for every pair."""
    read = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in blocks[name]]
    doc = [np.repeat(i, c) for i, c in zip(read("ids", np.int64), read("counts", np.uint32))]
    return np.concatenate([np.empty(0, np.int64), *doc]), np.concatenate([np.empty(0, np.uint64), *read("hashes", np.uint64)])


def repeated_windows(docs: DataFrame, parts: int, n: int = WINDOW) -> DataFrame:
    """Blocks of ids and hashes of their windows that a document with a smaller id has too.

    ``part`` is that of the ids. The texts are read once, in whatever order they come.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, h, least in _batches(batches, n):
            yield _dealt_by_id(doc[~least], h[~least], parts)
            yield _dealt((h[least] % np.uint64(parts)).astype(np.int64), doc[least], h[least], parts, settled=False)

    def across(blocks: pa.Table) -> pa.Table:
        settled = blocks.filter(blocks["settled"])
        doc, h = _read(blocks.filter(pc.invert(blocks["settled"])))
        order = np.lexsort((doc, h))
        doc, h = doc[order], h[order]
        new = np.append(True, h[1:] != h[:-1])
        later = doc[np.flatnonzero(new)][np.cumsum(new) - 1] < doc
        return pa.concat_tables([settled, pa.Table.from_batches([_dealt_by_id(doc[later], h[later], parts)])])

    return docs.select("doc_id", "text").mapInArrow(within, BLOCK).groupBy("part").applyInArrow(across, BLOCK)


def remove_repeated_passages(
    docs: DataFrame, n: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each word that lies in ``n`` consecutive words which a document with a smaller id has too.

    Words are what lies between ASCII white space, unchanged. Windows are judged on the input, not on what
    is left. Texts with fewer than ``n`` words, null texts and rows without an id stay whole; rows that
    repeat an id are judged alike. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` and ``kept_text`` (the kept words joined by spaces). Other input columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1

    def remove(docs: pa.Table, blocks: pa.Table) -> pa.Table:
        hasher, rows = WordHasher(fold=False), []
        doc, h = _read(blocks)
        ids, counts, h = _by_document(doc, h)
        ends = np.cumsum(counts)
        found = {i: h[end - count : end] for i, count, end in zip(ids.tolist(), counts.tolist(), ends.tolist())}
        for doc_id, text in zip(docs["doc_id"], docs["text"]):
            doc_id, text = doc_id.as_py(), (text.as_py() or "").encode()
            words = text.split()
            total = len(words)
            if doc_id in found:
                again = np.isin(windows(hasher(text), n), found[doc_id])
                # A repeated window covers the words from its start on.
                change = np.zeros(total + 1, np.int64)
                change[: len(again)] += again
                change[n : n + len(again)] -= again
                words = [w for w, c in zip(words, (np.cumsum(change)[:total] > 0).tolist()) if not c]
            kept = b" ".join(words)
            rows.append((doc_id, total, total - len(words), hashlib.sha256(kept).hexdigest(), kept.decode()))
        columns = zip(*rows) if rows else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
        return pa.table({name: pa.array(c, t) for name, c, t in zip(names, columns, types)})

    # Rows without an id go anywhere.
    part = F.coalesce(id_part(F.col("doc_id"), parts), F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    return docs.withColumn("part", part).groupBy("part").cogroup(repeated_windows(docs, parts, n).groupBy("part")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
