"""Byte-pair encoding as a streaming transducer, and decoding as a state machine over bytes.

After every symbol, the transducer knows the last token of the encoding of what it has read: the one
token that ends there and, after the last token before it, is left as it is by the merge list. A token
reaches over at most as many symbols as the longest one has, so all further encodings continue from one
of that many last positions. What these have in common is stable and leaves at once; a word of any
length takes constant memory.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMO_WORDS = 400_000
MEMO_PAIRS = 400_000
DECODED_TOKENS = 65_536
# How the vocabulary's tokenizer splits lower-cased text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Transducer:
    """Encodes words, given as symbols, by a vocabulary and its merge list.

    A symbol is one character; the last one of a word also has the mark of word ends, if there is one.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list, word_end: str = ""):
        self.word_end = word_end
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): r for r, m in enumerate(merges)}
        #: How each token was made: the merge's rank and the two parts. Symbols have none.
        self.made = {a + b: (r, a, b) for (a, b), r in reversed(self.ranks.items())}
        #: Symbols after which a token's neighbours can't change it: as many as the longest token has.
        self.lookahead = max(map(self.length, self.made), default=1)
        self.pairs: dict[tuple[str, str], bool] = {}
        # A token whose parts would have merged otherwise never occurs.
        self.ids = {t: i for t, i in vocabulary.items() if t not in self.made or self._occurs(t)}

    def _occurs(self, token: str) -> bool:
        rank, a, b = self.made[token]
        return self.left_apart(a, b, rank)

    def length(self, token: str) -> int:
        """Number of symbols."""
        marked = self.word_end and token.endswith(self.word_end) and token != self.word_end
        return len(token) - len(self.word_end) if marked else len(token)

    def left_apart(self, a: str, b: str, before: int | None = None) -> bool:
        """Whether the merge list leaves the token ``b`` as it is after the token ``a``,
        as far as merges go that rank ``before`` a given one.

        The merges that made the two are undone, the latest first. If the parts that touch could
        have merged earlier than that, they would have.
        """
        before = len(self.ranks) if before is None else before
        while self.ranks.get((a, b), before) >= before:
            made_a, made_b = self.made.get(a), self.made.get(b)
            if made_a and (not made_b or made_a[0] > made_b[0]):
                before, _, a = made_a
            elif made_b:
                # Of equal merges, the one further left comes first.
                before, b = made_b[0] + 1, made_b[1]
            else:
                return True
        return False

    def follows(self, before: str, token: str) -> bool:
        """``left_apart``, remembered."""
        if len(self.pairs) >= MEMO_PAIRS:
            self.pairs.clear()
        known = self.pairs[before, token] = self.left_apart(before, token)
        return known

    def encode(self, symbols: Iterable[str]) -> Iterator[int]:
        """Token ids of one word; each leaves as soon as no later symbol can change it."""
        ids, known, lookahead = self.ids, self.pairs.get, self.lookahead
        read = ""  # the symbols that have not left
        last: list[str | None] = [None]  # the last token of the encoding up to each of them
        came = [0]  # where that token starts
        for symbol in symbols:
            read += symbol
            end = len(last)
            for start in range(end - lookahead if end > lookahead else 0, end):
                token = read[start:]
                if token in ids:
                    before = last[start]
                    follows = before is None or known((before, token))
                    if follows or follows is None and self.follows(before, token):
                        last.append(token)
                        came.append(start)
                        break
            else:
                raise ValueError(f"no token for {symbol!r}")
            if end >= 4 * lookahead and (stable := self._common(came)):
                yield from self._path(last, came, stable)
                read, last, came = read[stable:], last[stable:], [c - stable for c in came[stable:]]
        yield from self._path(last, came, len(last) - 1)

    def _common(self, came: list[int]) -> int:
        """The end of what the encodings up to each of the last positions have in common."""
        ends = set(range(len(came) - self.lookahead, len(came)))
        while len(ends) > 1:
            ends.remove(latest := max(ends))
            ends.add(came[latest])
        return ends.pop()

    def _path(self, last: list[str | None], came: list[int], end: int) -> list[int]:
        tokens = []
        while end > 0:
            tokens.append(self.ids[last[end]])
            end = came[end]
        return tokens[::-1]


class _Memo(dict):
    """Token ids, as bytes, of words between white space."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids


class WordBpe:
    """A tokenizer file whose BPE marks word ends: lower case, no white space, words of bytes."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model = file["model"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.transducer = Transducer(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.pieces = [b""] * (max(*model["vocab"].values(), *self.special.values()) + 1)
        for token, i in {**model["vocab"], **self.special}.items():
            self.pieces[i] = token.encode()
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._byte = byte_symbols()
        self._words, self._space, self._control = regex.compile(SPLIT), regex.compile(r"\s+"), re.compile("[\x1c-\x1f]")
        self._known, self._memo = _Memo(self._word), _Memo(self._between_spaces)

    def words(self) -> list[bytes]:
        """The bytes each token stands for, with a space for the mark of word ends."""
        end, byte = self.transducer.word_end.encode(), {s.encode(): bytes([b]) for b, s in enumerate(self._byte)}
        special = set(self.special.values())
        out = []
        for i, piece in enumerate(self.pieces):
            ends = bool(end) and i not in special and piece.endswith(end)
            symbols = (piece[: -len(end)] if ends else piece).decode()
            out.append(piece if i in special else b"".join(byte[s.encode()] for s in symbols) + b" " * ends)
        return out

    def _symbols(self, word: str) -> Iterator[str]:
        """The word's bytes as symbols, the last one with the mark of word ends."""
        last = len(word) - 1
        for i, char in enumerate(word):
            *first, byte = char.encode()
            for b in first:
                yield self._byte[b]
            yield self._byte[byte] if i < last else self._byte[byte] + self.transducer.word_end

    def _word(self, word: str) -> bytes:
        # The printable ASCII characters stand for themselves.
        symbols = [*word[:-1], word[-1] + self.transducer.word_end] if len(word) <= 64 and word.isascii() and word.isprintable() else self._symbols(word)
        return array("I", self.transducer.encode(symbols)).tobytes()

    def _between_spaces(self, text: str) -> bytes:
        return b"".join(self._known[m.group()] for m in self._words.finditer(text))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        parts = []
        for part in self._specials.split(text):
            if part in self.special:
                parts.append(self.special[part].to_bytes(4, "little"))
                continue
            # Each character by itself: a sigma at a word's end is lower-cased like any other.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words = self._space.split(part) if self._control.search(part) else part.split()
            parts.extend(map(self._memo.__getitem__, words))
        return b"".join(parts)


def decode(ids: Iterable[int], pieces: list[bytes], between: bytes = b"") -> Iterator[str]:
    """The text of token ids, in parts; bytes of an unfinished character wait for the next part."""
    state, ids, lead = codecs.getincrementaldecoder("utf-8")("replace"), iter(ids), b""
    while block := [pieces[i] for _, i in zip(range(DECODED_TOKENS), ids)]:
        yield state.decode(lead + between.join(block))
        lead = between
    yield state.decode(b"", final=True)


def _tokenizer(path: str | None) -> WordBpe:
    return WordBpe(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encode_texts(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token ids of each text.

    ``tokenizer`` is the path of the tokenizer file, by default ``word_bpe_49k.json`` in
    ``$TOKENIZER_DIR`` of each process. A null text counts as empty and has no tokens.

    Returns one row per input row: ``doc_id`` and ``ids``. Other input columns are not read.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(tokenizer)
        for batch in batches:
            parts, ends = [], [0]
            for text in batch.column(1):
                parts.append(bpe.encode(text.as_py() or ""))
                ends.append(ends[-1] + len(parts[-1]) // 4)
            tokens = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(parts))])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        rows, "doc_id long, ids array<int>"
    )


def decode_tokens(
    tokens: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", ids_col: str = "ids",
    marks: bool = False,
) -> DataFrame:
    """The text of each row's token ids, with ``tokenizer`` as in ``encode_texts``.

    Words are separated by single spaces. With ``marks``, the text is what the tokenizer file gives,
    which has no decoder: the tokens as the file spells them, joined by spaces. Null ids have a null
    text; an id that the vocabulary can't have is an error.

    Returns one row per input row: ``doc_id``, ``ids`` and ``text``. Other input columns are not read.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(tokenizer)
        pieces, between = (bpe.pieces, b" ") if marks else (bpe.words(), b"")
        for batch in batches:
            texts = []
            for ids in batch.column(1):
                numbers = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else None
                if numbers is not None and numbers.size and not 0 <= numbers.min() <= numbers.max() < len(pieces):
                    raise ValueError(f"token ids must be from 0 to {len(pieces) - 1}")
                text = None if numbers is None else "".join(decode(numbers.tolist(), pieces, between))
                texts.append(text if marks or text is None else text.removesuffix(" "))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).cast("array<int>").alias("ids")
    ).mapInArrow(rows, "doc_id long, ids array<int>, text string")
