"""64-bit hashes of a text's words, computed on whole arrays of bytes.

Words are runs of characters other than ASCII white space. A word's hash is a polynomial of its bytes,
mixed; A-Z count as a-z where asked. Equal words have equal hashes in every process and session. Two
different words of a corpus share one with a chance of about (number of words)^2 / 2^64.
"""

from __future__ import annotations

import hashlib

import numpy as np

BLOCK = 1 << 16


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHasher:
    """``fold``: A-Z count as a-z. ``between``: bytes between words, white space unless given."""

    def __init__(self, fold: bool, between: bytes = b" \t\n\x0b\f\r"):
        self.fold, self.between = fold, np.zeros(256, bool)
        self.between[list(between)] = True
        value = mix(np.arange(1, 257, dtype=np.uint64))
        if fold:
            value[65:91] = value[97:123]
        value[self.between] = 0
        factor = 0x9E3779B97F4A7C15
        self.value = value
        self.power = np.cumprod(np.full(BLOCK, factor, np.uint64))
        self.inverse = np.cumprod(np.full(BLOCK, pow(factor, -1, 1 << 64), np.uint64))

    def __call__(self, text: bytes) -> np.ndarray:
        """The words' hashes in the order of the text."""
        if len(text) < BLOCK:
            return self._block(np.frombuffer(text, np.uint8))
        # Long texts in blocks that end between words; a longer word is hashed by itself.
        data, parts, at = np.frombuffer(text, np.uint8), [], 0
        while len(data) - at >= BLOCK:
            gaps = np.flatnonzero(self.between[data[at : at + BLOCK]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                parts.append(self._block(data[at : end - 1]))
            else:
                end = at
                while end < len(data) and not (gap := self.between[data[end : end + BLOCK]]).any():
                    end += BLOCK
                end = min(len(data), end + (int(gap.argmax()) if end < len(data) else 0))
                word = text[at:end].lower() if self.fold else text[at:end]
                parts.append(np.frombuffer(hashlib.blake2b(word, digest_size=8).digest(), np.uint64))
            at = end
        return np.concatenate([*parts, self._block(data[at:])])

    def _block(self, data: np.ndarray) -> np.ndarray:
        gap = self.between[data]
        first = ~gap
        first[1:] &= gap[:-1]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.empty(0, np.uint64)
        terms = self.value[data] * self.power[: len(data)]
        return mix(np.add.reduceat(terms, starts) * self.inverse[starts])


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each ``n`` consecutive words; none if there are fewer."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i : i + len(out)]
    return mix(out)
