"""Packing of tokenized documents into sequences of one length.

Each partition keeps a fixed number of open sequences. A document's full sequences leave at once;
its rest goes where it fits best. If it fits nowhere, the fullest open sequence is filled up with
the rest's head and leaves, and what remains opens a new one. At the end, the open sequences of a
partition are merged, and then the one left of each partition with those of other partitions.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

LENGTH = 2048
OPEN = 32
MERGED_PARTITIONS = 256
MEMO_WORDS = 300_000

# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256


class _Memo(dict):
    """Token ids, as bytes, of words that follow a single space."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= 64:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids


def byte_bpe_encoder(folder: str) -> Callable[[str], bytes]:
    """An encoder of texts by the vocabulary ``byte_bpe_50k``: little-endian 32-bit token ids."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    bpe = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    plain = lambda text: b"".join(i.to_bytes(4, "little") for i in bpe.encode_ordinary(text))
    memo = _Memo(plain)
    # A token never reaches over a single space between two other characters, except as its first byte.
    unsure, sure = re.compile(r" \s|\s "), re.compile(r"(?<=\S) (?=\S)")

    def ordinary(text: str) -> bytes:
        first, *words = sure.split(text) if unsure.search(text) else text.split(" ")
        if words and not first or words and not words[-1]:
            return plain(text)
        return plain(first) + b"".join(map(memo.__getitem__, words))

    end = END_OF_TEXT_ID.to_bytes(4, "little")
    return lambda text: end.join(map(ordinary, text.split(END_OF_TEXT)))


class Packer:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into sequences; ``done`` has the full ones."""

    def __init__(self, length: int, most_open: int):
        self.size, self.most_open = 4 * length, most_open
        self.open: list[tuple[int, list]] = []  # bytes used, pieces
        self.done: list[list] = []

    def add(self, doc_id, start: int, ids: bytes, total: int) -> None:
        while len(ids) >= self.size:
            self.done.append([(doc_id, start, ids[: self.size], total)])
            start, ids = start + self.size // 4, ids[self.size :]
        if not ids:
            return
        fits = [i for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.size]
        if fits:
            self._put(max(fits, key=lambda i: self.open[i][0]), (doc_id, start, ids, total))
        elif len(self.open) < self.most_open:
            self.open.append((len(ids), [(doc_id, start, ids, total)]))
        else:
            fullest = max(range(len(self.open)), key=lambda i: self.open[i][0])
            room = self.size - self.open[fullest][0]
            self._put(fullest, (doc_id, start, ids[:room], total))
            self.open.append((len(ids) - room, [(doc_id, start + room // 4, ids[room:], total)]))

    def _put(self, i: int, piece: tuple) -> None:
        used, pieces = self.open[i]
        pieces.append(piece)
        self.open[i] = (used + len(piece[2]), pieces)
        if self.open[i][0] == self.size:
            self.done.append(self.open.pop(i)[1])

    def merge(self) -> list:
        """Merge the open sequences, the fullest first; returns the pieces of the last, which isn't full."""
        left = sorted(self.open, key=lambda x: -x[0])
        self.open, self.most_open = [], 1
        for _, pieces in left:
            for piece in pieces:
                self.add(*piece)
        return self.open[0][1] if self.open else []


ROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("left", pa.bool_()),
])
ROW_TYPE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "left boolean, ids array<int>"
)


def _rows(sequences: list[list], first: int, left: bool = False) -> pa.RecordBatch:
    """One row per piece; ``left`` marks those of a sequence that is still to be merged."""
    rows, parts, ends = [], [], [0]
    for number, pieces in enumerate(sequences, first):
        offset = 0
        for doc_id, start, ids, total in pieces:
            n = len(ids) // 4
            rows.append((doc_id, start, n, zlib.crc32(ids), total, number, offset, left))
            parts.append(ids)
            ends.append(ends[-1] + n)
            offset += n
    columns = zip(*rows) if rows else [[]] * len(ROW)
    tokens = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(parts))])
    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens)
    return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, ROW.types)), ids], [*ROW.names, "ids"])


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH, end_id: int = 1,
    most_open: int = OPEN, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``length`` tokens.

    Every document ends with ``end_id``; a null or empty text is that token alone. Documents are cut
    only where they exceed a sequence or fill one up, and each token lies in exactly one piece. Only
    the last sequence of every ``MERGED_PARTITIONS`` partitions can be short. Repeated rows are packed
    as often as they occur. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR`` of each process.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``, the piece's
    tokens. A sequence is the ``ids`` of its pieces in the order of ``offset``. Other input columns are
    not read. An empty table gives no rows.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        packer, number = Packer(length, most_open), TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids = encode(text.as_py() or "") + end
                packer.add(doc_id.as_py(), 0, ids, len(ids) // 4)
                if len(packer.done) >= 2000:
                    yield _rows(packer.done, number)
                    number, packer.done = number + len(packer.done), []
        left = packer.merge()
        yield _rows(packer.done, number)
        yield _rows([left], number + len(packer.done), left=True)

    def merge(rows: pa.Table) -> pa.Table:
        packer = Packer(length, 1)
        rows = rows.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        for doc_id, start, total, ids in zip(*(rows[c].to_pylist() for c in ("doc_id", "start", "doc_tokens")), rows["ids"]):
            packer.add(doc_id, start, ids.values.to_numpy().astype("<i4").tobytes(), total)
        # The first of the merged numbers stays free of other sequences: it belonged to one of the rows.
        first = rows["sequence_id"][0].as_py() + (1 << 31)
        return pa.Table.from_batches([_rows([*packer.done, *(pieces for _, pieces in packer.open)], first)])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, ROW_TYPE)
    rows = materialize(rows, docs.sparkSession, "packing", fresh=True)
    last = rows.filter("left").groupBy(
        F.floor(F.shiftright("sequence_id", 32) / MERGED_PARTITIONS).alias("group")
    ).applyInArrow(merge, ROW_TYPE)
    return rows.filter("not left").unionByName(last).drop("left")
