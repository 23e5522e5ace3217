"""Words of texts as numbers, with values computed once per distinct word."""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np

# Numerals such as ½, ² and Ⅷ count as word characters in patterns, but are no letters.
_NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
_WORD = re.compile(r"[^\W\d_]+")
_WORD_AMONG_NUMERALS = re.compile(rf"[^\W\d_{_NUMERALS}]+")


def find_words(text: str) -> list[str]:
    """All stretches of letters in the text.

    Comparing each character with hundreds of numerals takes many times longer, so only texts that hold a numeral go that way.
    """
    words = _WORD.findall(text)
    return words if not words or "".join(words).isalpha() else _WORD_AMONG_NUMERALS.findall(text)


def gram_buckets(words: list[str], sizes: Iterable[int], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the byte n-grams of words with their ends marked, and the word that each belongs to."""
    data = np.frombuffer("".join(f"\2{w}\3" for w in words).encode(), dtype=np.uint8).astype(np.uint64)
    owner = np.cumsum(data == 2) - 1
    buckets, owners = [], []
    for size in sizes:
        mixed = np.full(max(0, len(data) - size + 1), size, dtype=np.uint64)
        for i in range(size):
            mixed = (mixed + data[i:len(mixed) + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        whole = owner[:len(mixed)] == owner[size - 1:] if len(mixed) else np.zeros(0, dtype=bool)
        buckets.append((mixed[whole] >> np.uint64(64 - bits)).astype(np.int64))
        owners.append(owner[:len(mixed)][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def word_buckets(words: list[str], bits: int) -> np.ndarray:
    """A hash bucket for each whole word."""
    return np.fromiter((zlib.crc32(w.encode()) & (1 << bits) - 1 for w in words), dtype=np.int64, count=len(words))


def sum_rows(table: np.ndarray, buckets: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """For each owner the sum of the table's rows in its buckets."""
    return np.stack([np.bincount(owners, column[buckets], minlength=count) for column in table.T], axis=1)


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class WordTable:
    """Numbers the words of texts and keeps a row of values for each distinct word.

    ``compute`` gets words and returns their rows. Word 0 is the empty word, used for padding.
    Texts are handed out in blocks of about ``block_chars``; past ``remembered`` words the table starts anew.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], remembered: int = 250_000,
                 block_chars: int = 4_000_000):
        self._compute, self._remembered, self._block_chars = compute, remembered, block_chars
        self._start()

    def _start(self) -> None:
        self._numbers = _Numbers({"": 0})
        self.values = self._compute([""])

    def blocks(self, texts: Iterable[str | None]) -> Iterator[list[np.ndarray]]:
        """The word numbers of each text, block by block; ``values`` holds the rows of the current block's words."""
        block, chars = [], 0
        for text in texts:
            words = find_words((text or "").lower())
            block.append(np.fromiter(map(self._numbers.__getitem__, words), dtype=np.int32, count=len(words)))
            chars += len(text or "")
            if chars >= self._block_chars:
                yield self._ready(block)
                block, chars = [], 0
                if len(self._numbers) > self._remembered:
                    self._start()
        if block:
            yield self._ready(block)

    def _ready(self, block: list[np.ndarray]) -> list[np.ndarray]:
        if new := list(islice(self._numbers, len(self.values), None)):
            self.values = np.concatenate([self.values, self._compute(new)])
        return block

    def words(self) -> list[str]:
        """All words so far by number."""
        return list(self._numbers)
