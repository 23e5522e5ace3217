"""Document fingerprints from hashes of randomised lexicons (I-Match).

Terms within a band of inverse document frequency form the lexicon. Random subsets of it, from
a quarter down to one term in 256, each give one hash: that of the document's sorted distinct terms in the
subset. An edit changes only the hashes of subsets that hold a changed term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.shingle_sets import mixed
from reelhouse.llm.storage import cut_lineage
from reelhouse.llm.word_features import find_words

SHARES = (1 / 4, 1 / 16, 1 / 64, 1 / 256)  # of the lexicon in a subset, by level
SUBSETS = 32  # for each level
ENOUGH = 8  # subsets with terms from which a level can tell the likeness
PLAIN = "-"  # begins the fingerprint of a text without any term of the lexicon


def _hashes(terms: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(t) for t in terms), dtype=np.uint64, count=len(terms))


@dataclass
class Lexicon:
    """Terms by number, their scrambled hashes, and the subsets that hold each."""

    numbers: dict[str, int]
    hashes: np.ndarray
    starts: np.ndarray
    subsets: np.ndarray

    @classmethod
    def of(cls, terms: list[str]) -> Lexicon:
        hashes = _hashes(terms)
        chosen = np.zeros((len(terms), len(SHARES) * SUBSETS), dtype=bool)
        for subset in range(chosen.shape[1]):
            chosen[:, subset] = mixed(hashes + np.uint64(subset + 1)) < np.uint64(int(SHARES[subset // SUBSETS] * 2 ** 64))
        # Numbers of one byte are sorted many times faster than longer ones.
        return cls({t: i for i, t in enumerate(terms)}, mixed(hashes), np.append(0, np.cumsum(chosen.sum(axis=1))),
                   np.nonzero(chosen)[1].astype(np.uint8))

    def fingerprint(self, text: str | None) -> str:
        """Four hexadecimal digits for each subset, 0000 where the text has no term of it."""
        words = set(find_words((text or "").lower()))
        terms = np.array([n for n in map(self.numbers.get, words) if n is not None], dtype=np.int64)
        if not len(terms):
            return PLAIN + xxhash.xxh3_64_hexdigest("\n".join(sorted(words)) if words else text or "")
        counts = self.starts[terms + 1] - self.starts[terms]
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        subsets = self.subsets[np.repeat(self.starts[terms], counts) + inside]
        order = np.argsort(subsets, kind="stable")
        subsets = subsets[order]
        codes = np.zeros(len(SHARES) * SUBSETS, dtype=">u2")
        if len(subsets):
            first = np.flatnonzero(np.append(True, subsets[1:] != subsets[:-1]))
            sums = np.add.reduceat(np.repeat(self.hashes[terms], counts)[order], first)
            codes[subsets[first]] = mixed(sums) % np.uint64(65535) + np.uint64(1)
        return codes.tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Share of equal hashes from 0 to 1, on the finest level on which enough subsets hold terms."""
    if one == other:
        return 1.0
    if one.startswith(PLAIN) or other.startswith(PLAIN):
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=">u2").reshape(len(SHARES), SUBSETS) for x in (one, other))
    for level in range(len(SHARES) - 1, -1, -1):
        held = (a[level] > 0) | (b[level] > 0)
        if held.sum() >= ENOUGH or level == 0:
            return float((a[level] == b[level])[held].mean()) if held.any() else 0.0
    return 0.0


def band_terms(documents: DataFrame, rarest: float = 0.001, commonest: float = 0.1) -> DataFrame:
    """``term`` and the number of ``documents`` that hold it, for terms in these shares of all documents.

    A document of t distinct terms adds at most t to all counts, so there are at most the mean t divided by ``rarest`` terms.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(set(find_words((text or "").lower())))
                if len(counts) > 500_000:
                    yield pd.DataFrame({"term": list(counts), "documents": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"term": list(counts), "documents": list(counts.values())})

    total = documents.count()
    held = documents.select("text").mapInPandas(count, "term string, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    return held.where(F.col("documents").between(max(2, rarest * total), max(2, commonest * total)))


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in ranges of ascending ``doc_id``, each ended by the first row of the next (``guest``).

    The last range ends with the table's first row. Rows without an id come first, and repeated ids go by text.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("at"), "doc_id", "text")
    ranges = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx("at", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] or []
    number = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))]), lambda c: c < F.col("at")))
    rows = rows.withColumn("range", number)
    firsts = [tuple(r) for r in rows.groupBy("range").agg(F.min("at")).orderBy("range").collect()]
    guest_in = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    places = F.array(F.struct("range", F.lit(0).alias("guest")))
    if guest_in:
        previous = F.create_map(*[F.lit(x) for pair in guest_in.items() for x in pair])[F.col("at")]
        places = F.when(previous.isNotNull(), F.array(F.struct("range", F.lit(0).alias("guest")),
                                                      F.struct(previous.alias("range"), F.lit(1).alias("guest")))).otherwise(places)
    return (rows.select("at", "doc_id", "text", F.explode(places).alias("p")).select("p.range", "p.guest", "at", "doc_id", "text")
            .repartition(ranges, "range").sortWithinPartitions("range", "guest", "at", "text"))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of the following one."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they and neighbouring texts are.

    Null texts count as empty. Texts without terms of the lexicon are alike only if their words are equal.
    """
    terms = [r.term for r in cut_lineage(band_terms(documents)).orderBy("term").toLocalIterator()]
    shared = documents.sparkSession.sparkContext.broadcast(Lexicon.of(terms))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon, last = shared.value, None
        for batch in batches:
            rows = []
            for place, guest, doc_id, text in zip(batch["range"], batch["guest"], batch["doc_id"], batch["text"]):
                text = text or ""
                own = lexicon.fingerprint(text)
                if last is not None and last[0] == place:
                    _, before, previous, known = last
                    other = edited(previous, text)
                    changed = lexicon.fingerprint(other)
                    rows.append((before, len(previous), sha256(other.encode()).hexdigest(), known, changed,
                                 likeness(known, changed), likeness(known, own)))
                last = None if guest else (place, doc_id, text, own)
            yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                              "near_edited", "near_next"]).astype({"doc_id": "Int64"})

    return with_next(documents).mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
