"""Token counts of whole texts by rank-synchronous array merging.

The distinct pre-tokens of a batch lie one after another in flat numpy arrays.
In each step every pre-token merges all occurrences of its own lowest-rank pair
at once; pre-tokens without a mergeable pair leave the arrays, and the symbols
they still hold are their token count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelhouse.llm.byte_vocabulary import ByteVocabulary, default_vocabulary_path

NO_PAIR = np.iinfo(np.int32).max


class ArrayMerger:
    """Counts the BPE tokens of many byte strings together."""

    def __init__(self, vocabulary: ByteVocabulary):
        merges = np.array(vocabulary.merges, dtype=np.int64).reshape(-1, 3)
        self._base = len(vocabulary.tokens)
        keys = merges[:, 0] * self._base + merges[:, 1]
        # A pair listed twice keeps its later rank, as a table filled in file order does.
        self._keys, last = np.unique(keys[::-1], return_index=True)
        self._ranks = (len(keys) - 1 - last).astype(np.int32)
        self._merged = merges[:, 2].astype(np.int32)
        self._byte_ids = np.array(vocabulary.byte_ids(), dtype=np.int32)

    def _pair_ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each symbol; none at a pre-token's last symbol."""
        ranks = np.full(len(symbols), NO_PAIR, dtype=np.int32)
        if len(self._keys) and len(symbols) > 1:
            keys = symbols[:-1].astype(np.int64) * self._base + symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            ranks[:-1] = np.where(self._keys[at] == keys, self._ranks[at], NO_PAIR)
        ranks[last] = NO_PAIR
        return ranks

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each byte string, in the given order."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        result = lengths.copy()
        open_words = np.flatnonzero(lengths > 1)
        lengths = lengths[open_words]
        symbols = self._byte_ids[np.frombuffer(b"".join(w for w in words if len(w) > 1), dtype=np.uint8)]
        while len(open_words):
            ends = np.cumsum(lengths)
            ranks = self._pair_ranks(symbols, ends - 1)
            lowest = np.minimum.reduceat(ranks, ends - lengths)
            merge = (ranks == np.repeat(lowest, lengths)) & (ranks != NO_PAIR)
            at = np.flatnonzero(merge)
            if len(at) > 1:
                # In a run such as "aaaa" neighbouring pairs overlap: every other one merges, from the left.
                place = np.arange(len(at))
                run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
                at = at[(place - run_start) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            lengths = lengths - np.bincount(np.searchsorted(ends, at, side="right"), minlength=len(lengths))
            result[open_words] = lengths
            going = (lowest != NO_PAIR) & (lengths > 1)
            keep &= np.repeat(going, ends - np.concatenate(([0], ends[:-1])))
            symbols, lengths, open_words = symbols[keep], lengths[going], open_words[going]
        return result


class TextCounter:
    """Counts tokens of texts, remembering the counts of up to ``remembered`` recent chunks."""

    def __init__(self, vocabulary: ByteVocabulary, remembered: int = 400_000, block_chars: int = 1_000_000):
        self._merger = ArrayMerger(vocabulary)
        self._splitter = vocabulary.splitter()
        self._known: dict[str, int] = {}  # by chunk, counted with its leading space
        self._remembered = remembered
        self._block_chars = block_chars

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        words = [self._splitter.words(chunk) for chunk in chunks]
        distinct = list(set().union(*words))
        counts = dict(zip(distinct, self._merger.counts([w.encode() for w in distinct]).tolist()))
        return [sum(map(counts.__getitem__, w)) for w in words]

    def _block(self, texts: list[str]) -> np.ndarray:
        totals = np.zeros(len(texts), dtype=np.int64)
        owners, firsts, rests = [], [], []
        for i, text in enumerate(texts):
            for part, special in self._splitter.parts(text):
                if special:
                    totals[i] += 1
                else:
                    first, *rest = self._splitter.chunks(part)
                    owners.append(i)
                    firsts.append(first)
                    rests.append(rest)
        distinct = set().union(*rests)
        new = [c for c in distinct if c not in self._known]
        if len(self._known) + len(new) > self._remembered:
            self._known, new = {}, list(distinct)
        self._known.update(zip(new, self._count_chunks([" " + c for c in new])))
        for i, first, rest in zip(owners, self._count_chunks(firsts), rests):
            totals[i] += first + sum(map(self._known.__getitem__, rest))
        return totals

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """Tokens of each text. Texts are worked through in blocks of bounded length."""
        counts, block, chars = [np.zeros(0, dtype=np.int64)], [], 0
        for text in texts:
            block.append(text)
            chars += len(text)
            if chars >= self._block_chars:
                counts.append(self._block(block))
                block, chars = [], 0
        return np.concatenate([*counts, self._block(block)])


def token_counter(spark: SparkSession, vocabulary_path: str | None = None) -> Callable[[Column], Column]:
    """A column function: text to its number of tokens as a long.

    Whole texts count, however long. Null and empty texts have 0 tokens. No begin, end
    or other special tokens are added; a special string inside a text counts as one token.
    """
    shared = spark.sparkContext.broadcast(ByteVocabulary.read(vocabulary_path or default_vocabulary_path()))

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TextCounter(shared.value)
        for texts in batches:
            yield pd.Series(counter.count(texts))

    return lambda text: count(F.coalesce(text, F.lit("")))
