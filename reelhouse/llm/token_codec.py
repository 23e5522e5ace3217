"""BPE encoding as a streaming transducer with bounded lookahead, and incremental decoding.

How a text is cut into tokens at one place depends only on a bounded stretch of what
follows. ``sufficient_lookahead`` derives that bound from the merge list, so tokens that
end further than it before the end of what was read are final and can be passed on. The
transducer keeps one block and the lookahead, however long the text is.
"""

from __future__ import annotations

import codecs
import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from reelhouse.llm.byte_vocabulary import ByteVocabulary, default_vocabulary_path

NO_MERGE = 1 << 62
# Chunks that a task remembers when it passes whole lists of ids on. More would save little time and take much memory.
CHUNKS_BESIDE_LISTS = 200_000


def sufficient_lookahead(vocabulary: ByteVocabulary) -> int:
    """Bytes after a token's end beyond which no text can change that token.

    Unseen text decides at first only whether the last symbol read merges to the right.
    A merge whose right part may or may not be there makes its left part uncertain too,
    and only merges of later rank can carry this on. One pass over the merges in rank order
    therefore finds the longest uncertain stretch that can begin with each token.
    """
    size = [len(t) for t in vocabulary.tokens]
    reach = {i: 1 for i in vocabulary.byte_ids()}
    for left, right, merged in vocabulary.merges:
        uncertain = max(reach.get(left, 0), size[left] + reach.get(right, 0), size[merged])
        reach[left] = max(reach.get(left, 0), size[left] + reach.get(right, 0))
        reach[merged] = max(reach.get(merged, 0), uncertain)
    return max(reach.values(), default=1)


class StreamingEncoder:
    """Ids of one pre-token fed piece by piece."""

    def __init__(self, vocabulary: ByteVocabulary, block_bytes: int = 4096):
        # Rank and merged id in one number, so that the lowest number is the next merge.
        self._merges = {(left, right): rank << 32 | merged
                        for rank, (left, right, merged) in enumerate(vocabulary.merges)}
        self._byte_ids = vocabulary.byte_ids()
        self._sizes = [len(t) for t in vocabulary.tokens]
        self.lookahead = sufficient_lookahead(vocabulary)
        self._block = block_bytes

    def _merge(self, data: bytes) -> list[int]:
        """Merge the pair of lowest rank, the first of equals, until no pair merges."""
        merge_of = self._merges.get
        symbols = list(map(self._byte_ids.__getitem__, data))
        keys = list(map(merge_of, zip(symbols, symbols[1:]), repeat(NO_MERGE)))
        while keys and (lowest := min(keys)) != NO_MERGE:
            at = keys.index(lowest)
            symbols[at] = merged = lowest & 0xFFFFFFFF
            del symbols[at + 1], keys[at]
            if at:
                keys[at - 1] = merge_of((symbols[at - 1], merged), NO_MERGE)
            if at < len(keys):
                keys[at] = merge_of((merged, symbols[at + 1]), NO_MERGE)
        return symbols

    def encode(self, data: bytes) -> Iterable[int]:
        """Ids in order. At most a block and the lookahead are worked on at a time."""
        return self._merge(data) if len(data) <= self._block + self.lookahead else self._encode_long(data)

    def _encode_long(self, data: bytes) -> Iterator[int]:
        start, window = 0, self._block + self.lookahead
        while len(data) - start > window:
            ids, end = self._merge(data[start:start + window]), 0
            for i in ids:
                if end + self._sizes[i] > self._block:
                    break  # later text may still change this token
                end += self._sizes[i]
                yield i
            start += end
        yield from self._merge(data[start:])


class ChunkIds(dict):
    """Ids of chunks that follow a space, worked out when first asked for.

    At most ``remembered`` chunks are kept, and none longer than ``longest`` characters. When half of that number came up
    since the last time, all others are forgotten, so that common chunks stay.
    """

    def __init__(self, vocabulary: ByteVocabulary, remembered: int, longest: int):
        super().__init__()
        self._encoder = StreamingEncoder(vocabulary)
        self._words = vocabulary.splitter().words
        self._shared = list(range(len(vocabulary.tokens)))  # one object for each id, however often it is remembered
        self._older: dict[str, tuple[int, ...]] = {}
        self._remembered, self._longest = remembered, longest

    def encode(self, chunk: str) -> Iterable[int]:
        return chain.from_iterable(map(self._encoder.encode, map(str.encode, self._words(chunk))))

    def __missing__(self, chunk: str) -> Iterable[int]:
        ids = self._older.get(chunk)
        if ids is None:
            ids = self.encode(" " + chunk)
            if len(chunk) > self._longest:
                return ids
            ids = tuple(map(self._shared.__getitem__, ids))
        if len(self) >= max(1, self._remembered // 2):
            self._older = dict(self)
            self.clear()
        self[chunk] = ids
        return ids


class TokenCodec:
    """Encodes and decodes whole texts as streams of blocks of ids."""

    def __init__(self, vocabulary: ByteVocabulary, remembered: int = 500_000, block_ids: int = 65_536):
        self._chunk_ids = ChunkIds(vocabulary, remembered, longest=64)
        self._splitter = vocabulary.splitter()
        self._tokens = vocabulary.tokens
        self._specials = vocabulary.specials
        self._block_ids = block_ids

    def _chunks(self, text: str) -> Iterator[Iterable[Iterable[int]]]:
        for part, special in self._splitter.parts(text):
            if special:
                yield [(self._specials[part],)]
            else:
                first, *rest = self._splitter.chunks(part)
                yield [self._chunk_ids.encode(first)]
                yield map(self._chunk_ids.__getitem__, rest)

    def encode(self, text: str) -> Iterator[list[int]]:
        """The ids of the text, a block at a time."""
        ids = chain.from_iterable(chain.from_iterable(self._chunks(text)))
        while block := list(islice(ids, self._block_ids)):
            yield block

    def encode_all(self, texts: Iterable[str], held_ids: int = 262_144) -> Iterator[pa.ListArray]:
        """A list of ids for each text, passed on in arrays as soon as these have ``held_ids`` ids."""
        ids, ends = array("i"), [0]
        for text in texts:
            for block in self.encode(text):
                ids.extend(block)
            ends.append(len(ids))
            if len(ids) >= held_ids:
                yield _lists(ids, ends)
                ids, ends = array("i"), [0]
        if len(ends) > 1:
            yield _lists(ids, ends)

    def decode(self, blocks: Iterable[list[int]]) -> Iterator[str]:
        """Text of blocks of ids. Bytes of a character cut by a block's end wait for the next block."""
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in blocks:
            yield decoder.decode(b"".join(map(self._tokens.__getitem__, ids)))
        yield decoder.decode(b"", final=True)


def _lists(ids: array, ends: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(ids, dtype=np.int32)))


class CodecDigester:
    """Digests of a text's ids and of the text decoded from them."""

    def __init__(self, codec: TokenCodec, vocabulary: ByteVocabulary):
        self._codec = codec
        self._written = [str(i) for i in range(len(vocabulary.tokens))]

    def __call__(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids joined by commas, and SHA-256 of the decoded text."""
        count, ids_digest, text_digest = 0, hashlib.sha256(), hashlib.sha256()

        def passed_on() -> Iterator[list[int]]:
            nonlocal count
            for block in self._codec.encode(text):
                ids_digest.update((("," if count else "") + ",".join(map(self._written.__getitem__, block))).encode())
                count += len(block)
                yield block

        for piece in self._codec.decode(passed_on()):
            text_digest.update(piece.encode())
        return count, ids_digest.hexdigest(), text_digest.hexdigest()


def _shared_vocabulary(spark: SparkSession, path: str | None):
    return spark.sparkContext.broadcast(ByteVocabulary.read(path or default_vocabulary_path()))


def text_encoder(spark: SparkSession, vocabulary_path: str | None = None) -> Callable[[Column], Column]:
    """A column function: text to its token ids. Null and empty texts have no ids.

    Of a batch of texts one at a time is a Python string, and its ids leave the task before the batch ends.
    """
    shared = _shared_vocabulary(spark, vocabulary_path)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = TokenCodec(shared.value, remembered=CHUNKS_BESIDE_LISTS)
        for texts in batches:
            yield from codec.encode_all(text.as_py() for text in texts)

    return lambda text: encode(F.coalesce(text, F.lit("")))


def text_decoder(spark: SparkSession, vocabulary_path: str | None = None) -> Callable[[Column], Column]:
    """A column function: token ids to their text; bytes that are no UTF-8 become U+FFFD. Null gives an empty text."""
    shared = _shared_vocabulary(spark, vocabulary_path)

    @pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = TokenCodec(shared.value)
        for rows in batches:
            yield pd.Series(["".join(codec.decode([ids])) for ids in rows], dtype=object)

    return lambda ids: decode(F.coalesce(ids, F.array().cast("array<int>")))


def codec_digests(spark: SparkSession, vocabulary_path: str | None = None) -> Callable[[Column], Column]:
    """A column function: text to a struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Each text streams through encoder and decoder, so neither its ids nor its decoded text
    are ever held whole. Null counts as an empty text.
    """
    shared = _shared_vocabulary(spark, vocabulary_path)

    @pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        digests = CodecDigester(TokenCodec(shared.value), shared.value)
        for texts in batches:
            yield pd.DataFrame([digests(t) for t in texts],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return lambda text: digest(F.coalesce(text, F.lit("")))
