"""Collocations of two to four words, mined exactly with a sample that proposes and full passes that count.

This is Toivonen's scheme for contiguous phrases. Phrases frequent in a sample are proposed. A pass over
all texts counts them together with their negative border, the phrases that are not proposed though both
phrases of one word less in them are. A border phrase that turns out to be frequent was missed by the
sample: it joins the proposals, and a further pass counts the border that it opens. The passes end when
no border phrase fails, and then no frequent phrase can be missing.

Proposals are kept as a bit set of fixed size. Phrases that collide there are counted though they need not
be, which costs time and changes no result, so memory stays the same however many phrases there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.packed_keys import packed, text_parts, unpacked
from reelhouse.llm.storage import write_rows

LONGEST = 4
BITS = 26
BLOCK_BYTES = 500_000
# Texts are taken out of a batch, and counts sent on, about so much at a time.
SLICE_BYTES = 8_000_000
SENT_PHRASES = 200_000
HELD_PHRASES = 500_000
UNKNOWN_LANGUAGE = "und"
SPACE, BREAK = 32, 10
# A-Z in lower case, tabs as spaces, and every character that ends a piece as a line break.
_FORMS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 10)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as were ever needed."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, count: int) -> None:
        if count > len(self.up):
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, dtype=np.uint64)))
                                  for base in (self.BASE, pow(self.BASE, -1, 1 << 64)))


_POWERS = _Powers()
_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Words:
    """The words of a block of texts: the block in its counted form, where each word lies, its piece and its hash."""

    block: bytes
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    hashes: np.ndarray

    def phrase(self, first: int, length: int) -> str:
        return b" ".join(self.block[self.starts[first]:self.ends[first + length - 1]].split()).decode()


def plain_blocks(texts: Iterable[str], size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """The texts in their counted form, joined and cut into blocks of about ``size`` bytes where a piece ends."""
    held, length = [], 0
    for text in texts:
        held.append(text.encode().translate(_FORMS))
        length += len(held[-1])
        if length >= size:
            yield from _cut(b"\n".join(held), size)
            held, length = [], 0
    yield from _cut(b"\n".join(held), size)


def _cut(block: bytes, size: int) -> Iterator[bytes]:
    start = 0
    while len(block) - start > size:
        end = block.rfind(b"\n", start, start + size)
        if end < 0:  # a piece longer than a block stays whole
            end = block.find(b"\n", start + size)
        if end < 0:
            break
        yield block[start:end]
        start = end + 1
    yield block[start:]


def words_of(block: bytes) -> Words:
    """Hashes are sums over the letters times powers by position, so all words of the block take a few array steps."""
    data = np.frombuffer(block, dtype=np.uint8)
    inside = np.concatenate([[False], (data != SPACE) & (data != BREAK), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    _POWERS.upto(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum(_LETTERS[data] * _POWERS.up[:len(data)]))
    hashes = mixed((sums[ends] - sums[starts]) * _POWERS.down[starts]) if len(starts) else np.zeros(0, dtype=np.uint64)
    return Words(block, starts, ends, np.searchsorted(np.flatnonzero(data == BREAK), starts), hashes)


class PhraseFilter:
    """A bit for each hash value; it has every phrase that was put in, and a few more."""

    def __init__(self, blocks: Iterable[tuple[int, int]] = ()) -> None:
        self.bits = np.zeros(1 << BITS - 6, dtype=np.uint64)
        for at, bits in blocks:
            self.bits[at] = np.uint64(bits & 0xFFFFFFFFFFFFFFFF)

    def __or__(self, other: PhraseFilter) -> PhraseFilter:
        both = PhraseFilter()
        both.bits = self.bits | other.bits
        return both

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - BITS)
        return (self.bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def filter_of(phrases: DataFrame) -> PhraseFilter:
    """The filter of the keys in ``phrases``, put together on the executors; its size does not depend on them."""
    at = F.shiftrightunsigned("key", 64 - BITS)
    blocks = (phrases.groupBy(F.shiftright(at, 6).alias("at"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITS}) & 63 as int))")).alias("bits")))
    found = blocks.toArrow()
    return PhraseFilter(zip(found["at"].to_pylist(), found["bits"].to_pylist()))


def phrase_keys(words: Words, language: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 to 4 the key of the phrase that begins at each word, and whether it lies in one piece."""
    keys = mixed(words.hashes + np.uint64(xxhash.xxh3_64_intdigest(language)))
    found = [(keys, np.ones(len(keys), dtype=bool))]
    for length in range(2, LONGEST + 1):
        keys = mixed(keys[:-1] * np.uint64(_Powers.BASE) + words.hashes[length - 1:])
        found.append((keys, words.pieces[:len(keys)] == words.pieces[length - 1:]))
    return found


def all_words_key(language: str) -> int:
    """The key under which the words of a language are counted together."""
    return xxhash.xxh3_64_intdigest(language, seed=1)


def _border(keys: list[tuple[np.ndarray, np.ndarray]], proposed: PhraseFilter | None) -> Iterator[np.ndarray]:
    """For each length which phrases are proposed or on the border; without proposals all are."""
    for length, (own, whole) in enumerate(keys, start=1):
        if length > 1 and proposed is not None:
            shorter = proposed.has(keys[length - 2][0])
            whole = whole & shorter[:len(own)] & shorter[1:len(own) + 1]
        yield whole


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class _Tally:
    """Counts of keys as sorted arrays."""

    def __init__(self) -> None:
        self.keys, self.counts, self._new, self._size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def add(self, keys: np.ndarray) -> None:
        self._new.append(np.unique(keys, return_counts=True))
        self._size += len(self._new[-1][0])
        if self._size > HELD_PHRASES:
            self.merge()

    def merge(self) -> None:
        self.keys, self.counts = summed(*(np.concatenate(c) for c in zip((self.keys, self.counts), *self._new)))
        self._new, self._size = [], 0


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language in blocks of bounded size. Only a slice of a batch is ever held as Python strings."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            for language, texts in batch.slice(start, rows).to_pandas().groupby("language")["text"]:
                for block in plain_blocks(texts):
                    yield language, block


class _Names:
    """Gives the words of the phrases in a filter, each once."""

    def __init__(self, wanted: PhraseFilter) -> None:
        self._wanted, self._known, self._languages = wanted, np.zeros(0, dtype=np.uint64), set()

    def new(self, words: Words, keys: list[tuple[np.ndarray, np.ndarray]], language: str) -> tuple[np.ndarray, list[str]]:
        found, phrases = [], []
        for length, (own, whole) in enumerate(keys, start=1):
            at = np.flatnonzero(whole & self._wanted.has(own))
            new, first = np.unique(own[at], return_index=True)
            fresh = ~self._knows(new)
            found.append(new[fresh])
            phrases += [words.phrase(i, length) for i in at[first[fresh]].tolist()]
        if language not in self._languages:
            self._languages.add(language)
            found.append(np.array([all_words_key(language)], dtype=np.uint64))
            phrases.append("")
        new = np.concatenate(found)
        known, ordered = self._known if len(self._known) < HELD_PHRASES else self._known[:0], np.sort(new)
        self._known = np.insert(known, np.searchsorted(known, ordered), ordered)
        return new, phrases

    def _knows(self, keys: np.ndarray) -> np.ndarray:
        """Looked up in sorted keys, as there may be many more of them than a block has phrases."""
        at = np.searchsorted(self._known, keys)
        return np.append(self._known, np.uint64(0))[at] == keys if len(self._known) else np.zeros(len(keys), dtype=bool)


_SURVEYED = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("values", pa.binary()), ("phrases", pa.list_(pa.string())), ("language", pa.string())])


def _survey(parts: int, before: PhraseFilter | None, now: PhraseFilter | None, unnamed: PhraseFilter | None = None) -> Callable:
    """One pass: counts of the phrases in ``now`` and its border, without those of ``before``, and names for ``unnamed``.

    Single words, and all words together, are on every border and so are counted only in a pass without ``before``.
    """
    def named(keys: np.ndarray, language: str, phrases: list[str]) -> pa.RecordBatch:
        rows = packed(parts, keys, np.arange(len(keys)))
        rows["phrases"] = [[phrases[i] for i in unpacked([places], np.int64)] for places in rows["values"]]
        return pa.RecordBatch.from_pandas(rows.assign(values=None, language=language), _SURVEYED, preserve_index=False)

    def counted(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(keys), SENT_PHRASES):
            rows = packed(parts, keys[start:start + SENT_PHRASES], counts[start:start + SENT_PHRASES])
            yield pa.RecordBatch.from_pandas(rows.assign(phrases=None, language=None), _SURVEYED, preserve_index=False)

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, totals, names = _Tally(), {}, _Names(unnamed) if unnamed else None
        for language, block in text_blocks(batches):
            words = words_of(block)
            keys = phrase_keys(words, language)
            wanted = list(_border(keys, now))
            if before is not None:
                wanted = [w & ~earlier for w, earlier in zip(wanted, _border(keys, before))]
            tally.add(np.concatenate([own[w] for (own, _), w in zip(keys, wanted)]))
            totals[language] = totals.get(language, 0) + len(words.hashes)
            if names:
                new, phrases = names.new(words, keys, language)
                if len(new):
                    yield named(new, language, phrases)
            if len(tally.keys) > HELD_PHRASES:
                tally.merge()
                yield from counted(tally.keys, tally.counts)
                tally = _Tally()
        tally.merge()
        yield from counted(tally.keys, tally.counts)
        if before is None:
            keys = np.array([all_words_key(language) for language in totals], dtype=np.uint64)
            yield from counted(keys, np.array(list(totals.values()), dtype=np.int64))
    return survey


def _pass(documents: DataFrame, survey: Callable, at_least: int) -> DataFrame:
    """``key`` and ``n`` of the phrases that a survey finds ``at_least`` times, and ``key``, ``language`` and ``phrase`` of those it names."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        counted = rows["values"].notna()
        keys, counts = summed(unpacked(rows["keys"][counted], np.uint64), unpacked(rows["values"], np.int64))
        often = counts >= at_least
        names = rows[~counted]
        named = pd.DataFrame({"key": unpacked(names["keys"], np.int64), "n": 0,
                              "language": pd.Series(np.repeat(names["language"].to_numpy(dtype=object), names["phrases"].map(len).astype(int)), dtype=object),
                              "phrase": pd.Series([p for phrases in names["phrases"] for p in phrases], dtype=object)}).drop_duplicates("key")
        frequent = pd.DataFrame({"key": keys[often].view(np.int64), "n": counts[often], "language": None, "phrase": None})
        return frequent if named.empty else named if frequent.empty else pd.concat([frequent, named])

    return (documents.mapInArrow(survey, "part long, keys binary, values binary, phrases array<string>, language string")
            .groupBy("part").applyInPandas(merge, "key long, n long, language string, phrase string"))


def frequent_phrases(documents: DataFrame, at_least: int = 30, sampled: float = 1 / 16, seed: int = 17) -> DataFrame:
    """``language``, ``phrase`` and its count ``n`` for all phrases of 1 to 4 words found ``at_least`` times in a language.

    ``documents`` has ``language`` and ``text``, neither of them null. The empty phrase stands for all words.
    ``sampled`` is the share of the documents that propose phrases; it decides how many passes there are, not what they find.
    """
    parts = text_parts(documents)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) < int(sampled * (1 << 20))
    proposed = filter_of(_pass(documents.where(drawn), _survey(parts, None, None), max(2, int(at_least * sampled))))

    found = write_rows(_pass(documents, _survey(parts, None, proposed), at_least))
    frequent, names = [found], []
    while not found.isEmpty():
        fresh = filter_of(found)
        before, proposed = proposed, proposed | fresh
        passed = write_rows(_pass(documents, _survey(parts, before, proposed, fresh), at_least))
        found = passed.where("n > 0")
        frequent.append(found)
        names.append(passed.where("phrase is not null"))
    if not names:
        return documents.sparkSession.createDataFrame([], "language string, phrase string, n long")
    named = _union(names).select("key", "language", "phrase").dropDuplicates(["key"])
    return _union(frequent).select("key", "n").join(named, "key").select("language", "phrase", "n")


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for other in others:
        first = first.union(other)
    return first


def collocations(phrases: DataFrame, most_within: float = 0.8, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two words or more in each language, by how firmly their parts belong together.

    ``phrases`` is what ``frequent_phrases`` returns. A phrase cut in two with counts ``l`` and ``r`` scores
    ``2,000,000 a / (l + r)``, rounded down, and its weakest cut counts. Phrases that mostly occur within one longer phrase, with a
    share of ``most_within`` or more, are left out. Ties go to the more frequent phrase, then to the smaller one in UTF-8.
    """
    length = F.size(F.split("phrase", " "))
    candidates = phrases.where("instr(phrase, ' ') > 0").withColumnRenamed("n", "a")
    cut = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
           .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
           .withColumn("rest", F.expr("substring(phrase, length(first) + 2)")))
    parts = phrases.select("language", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = phrases.select("language", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as bigint)")
    scored = (cut.join(parts, ["language", "first"]).join(rests, ["language", "rest"])
              .groupBy("language", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")))

    shares = int(round(100 * most_within))
    inner = F.expr("""explode(flatten(transform(sequence(2, size(words) - 1), k ->
        transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' ')))))""")
    within = (candidates.withColumn("words", F.split("phrase", " ")).where("size(words) > 2")
              .select("language", inner.alias("phrase"), F.col("a").alias("longer"))
              .groupBy("language", "phrase").agg(F.max("longer").alias("longer")))
    alone = (scored.join(within, ["language", "phrase"], "left")
             .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * shares)))
    order = Window.partitionBy("language").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    words = phrases.where("phrase = ''").select("language", F.col("n").alias("words"))
    return (alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(words, "language")
            .select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a",
                    "weakest.l", "weakest.r", F.col("words").alias("n"), "weakest.score"))


def mine_collocations(documents: DataFrame, at_least: int = 30, top: int = 2000, sampled: float = 1 / 16) -> DataFrame:
    """Collocations of ``documents``, which has ``text`` and ``lang``; other columns are ignored.

    Null texts count as empty and a null language as ``und``. Repeated rows count as often as they occur. A table
    without a frequent phrase gives no rows. Phrases do not reach across punctuation or line ends.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("language"), F.coalesce("text", F.lit("")).alias("text"))
    return collocations(frequent_phrases(texts, at_least, sampled), top=top)
