"""Word shingles of texts as sets of 64-bit hashes, and the signatures by which near-equal sets meet.

The universe of hashes is cut into segments. Two sets whose symmetric difference is at most
``d`` agree on one of any ``d + 1`` segments, and on one of fewer if some may differ by one
element. Signatures are the contents of segments, so near-equal sets always share one.
"""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_WORDS = 5
SMALL_SET = 64


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer than ``size`` words is one shingle, one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    numbers = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        found = (found + numbers[i:i + len(found)]) * MIX
        found ^= found >> np.uint64(32)
    return np.unique(found)


def size_band(size: int) -> int:
    """Sizes from 2**k to below 2**(k+1) form band k."""
    return size.bit_length() - 1


def signatures(hashes: np.ndarray, similarity: float) -> tuple[np.ndarray, int]:
    """Keys of which two sets with a Jaccard similarity of ``similarity`` or more share at least one.

    A set has keys in its own band and, if a similar set may be that small, in the band below.
    The second value is the reserve: similar sets share more keys than the reserve of either.
    """
    size = len(hashes)
    band = size_band(size)
    apart = (1 - similarity) / (1 + similarity)  # the largest symmetric difference for each element of both sets
    largest = min(int(size / similarity + 1e-9), (2 << band) - 1)
    keys, reserve = _band_keys(hashes, band, int(apart * (size + largest) + 1e-9))
    if band and size * similarity < 1 << band:
        below, other = _band_keys(hashes, band - 1, int(apart * (size + (1 << band) - 1) + 1e-9))
        keys, reserve = np.concatenate([keys, below]), min(reserve, other)
    return keys, reserve


def band_reserve(band: int) -> int:
    """By how many keys the sets of a band exceed what they need; sets of few elements can spare fewer."""
    return min(3 + (1 << band) // 25, (0, 1, 2)[band] if band < 3 else 1 << 30)


def _band_keys(hashes: np.ndarray, band: int, difference: int) -> tuple[np.ndarray, int]:
    """Keys for partners of one band, from the first segments that hold anything.

    Empty segments cost the most, as most sets agree on them; they get no key and do not count.
    Segments with a key count 1. The last ones, which few sets reach, also have keys for their content without one
    element each; such a segment may differ by one element and counts 2.
    """
    top, reserve = 2 << band, band_reserve(band)
    needed = difference + 1 + reserve
    if top <= SMALL_SET:  # every element is a segment of its own
        found = np.sort(mixed(hashes))[:needed]
        return mixed(found + np.uint64(band)), reserve
    segments = int(0.6 * top)
    at = (mixed(hashes) % np.uint64(segments)).astype(np.int64)
    order = np.argsort(at, kind="stable")
    at, content = at[order], mixed(hashes[order] + MIX)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    counts = np.diff(starts, append=len(at))
    loose = (at[starts] >= segments * 9 // 10) & (counts > 1)
    used = int(np.searchsorted(np.cumsum(1 + loose), needed)) + 1
    reached = at[starts[:used][-1]] >= segments * 9 // 10
    sums = np.add.reduceat(content, starts)[:used]
    starts, loose, counts = starts[:used], loose[:used], counts[:used]
    salt = mixed((np.uint64(band) << np.uint64(32)) + at[starts].astype(np.uint64))
    keys = mixed(sums + salt)
    if not reached:
        return keys, reserve
    one_less = np.repeat(sums, counts) - content[:starts[-1] + counts[-1]]
    return np.concatenate([keys, mixed(one_less + np.repeat(salt, counts))[np.repeat(loose, counts)]]), 0


def jaccard_links(query: np.ndarray, members: list[np.ndarray], hundredths: int) -> np.ndarray:
    """Which members have a Jaccard similarity of at least ``hundredths`` / 100 to the query, exactly."""
    lengths = np.array([len(m) for m in members])
    flat = np.concatenate(members)
    at = np.minimum(np.searchsorted(query, flat), len(query) - 1)
    shared = np.add.reduceat((query[at] == flat).astype(np.int64), np.cumsum(lengths) - lengths)
    return 100 * shared >= hundredths * (len(query) + lengths - shared)


class SetIndex:
    """Sets by their elements, for many queries: each looks up its own elements instead of passing over all sets."""

    def __init__(self, members: list[np.ndarray]) -> None:
        self._lengths = np.array([len(m) for m in members])
        flat = np.concatenate(members)
        order = np.argsort(flat, kind="stable")
        self._elements, self._owners = flat[order], np.repeat(np.arange(len(members)), self._lengths)[order]

    def links(self, query: np.ndarray, hundredths: int) -> np.ndarray:
        """The same as ``jaccard_links`` with these sets."""
        starts = np.searchsorted(self._elements, query)
        counts = np.searchsorted(self._elements, query, side="right") - starts
        places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(self._owners[places], minlength=len(self._lengths))
        return 100 * shared >= hundredths * (len(query) + self._lengths - shared)
