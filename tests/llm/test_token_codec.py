"""Streaming encoding and decoding against the tokenizers library."""

import hashlib
import random

import pytest

from reelhouse.llm.byte_vocabulary import ByteVocabulary, default_vocabulary_path
from reelhouse.llm.token_codec import (ChunkIds, CodecDigester, StreamingEncoder, TokenCodec, codec_digests, text_decoder,
                                       text_encoder)
from tests.llm.test_token_counts import ODD_TEXTS, random_texts


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.read(default_vocabulary_path())


def expected_digests(tokenizer, text: str) -> tuple[int, str, str]:
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest())


def test_round_trip_equals_the_library(vocabulary, tokenizer):
    digests = CodecDigester(TokenCodec(vocabulary, remembered=50, block_ids=7), vocabulary)
    for text in ODD_TEXTS + random_texts(1500):
        assert digests(text) == expected_digests(tokenizer, text)


def test_long_pre_tokens_are_cut_only_where_tokens_are_final(vocabulary, tokenizer):
    rng = random.Random(5)
    encoder = StreamingEncoder(vocabulary, block_bytes=64)
    for _ in range(20):
        word = "".join(rng.choices(["the", "ing", "a", "x", "er", "ation", "zz"], k=2000))
        assert list(encoder.encode(word.encode())) == tokenizer.encode(word, add_special_tokens=False).ids


def test_ids_are_passed_on_before_all_texts_are_read(vocabulary, tokenizer):
    read, texts = [], ["", *random_texts(200), ""]
    lists = TokenCodec(vocabulary).encode_all((read.append(t) or t for t in texts), held_ids=100)
    first = next(lists)
    assert len(first) == len(read) < len(texts)
    assert first.to_pylist() + [ids for rows in lists for ids in rows.to_pylist()] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_remembered_chunks_share_their_ids(vocabulary):
    ids = ChunkIds(vocabulary, remembered=10, longest=64)
    assert ids["wording"][0] > 256 and ids["wording"][0] is ids["wording."][0]


def test_common_chunks_stay_remembered_and_others_are_forgotten(vocabulary):
    ids = ChunkIds(vocabulary, remembered=10, longest=64)
    common = ids["common"]
    for i in range(100):
        assert len(ids) <= 5 and ids[f"rare{i}"] and ids["common"] is common


def test_decoder_waits_for_characters_cut_by_a_block(vocabulary):
    codec = TokenCodec(vocabulary)
    ids = next(codec.encode("漢字🙂é"))
    assert "".join(codec.decode([i] for i in ids)) == "漢字🙂é"


def test_columns_with_null_empty_repeated_and_extra_columns(spark):
    rows = spark.createDataFrame([(1, None, "k"), (2, "", "k"), (3, "two  words é", None), (3, "two  words é", None)],
                                 "doc_id long, text string, ids string")
    encoded = rows.select("doc_id", text_encoder(spark)(rows["text"]).alias("ids"))
    decoded = encoded.select("doc_id", text_decoder(spark)(encoded["ids"]).alias("text")).collect()
    assert sorted(map(tuple, decoded)) == [(1, ""), (2, ""), (3, "two  words é"), (3, "two  words é")]
    empty = hashlib.sha256(b"").hexdigest()
    digests = rows.select(codec_digests(spark)(rows["text"]).alias("d")).select("d.*").collect()
    assert [tuple(r) for r in digests[:2]] == [(0, empty, empty)] * 2
    assert digests[2] == digests[3]
