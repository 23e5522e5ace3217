"""Token counts against the tokenizers library."""

import random

from reelhouse.llm.byte_vocabulary import ByteVocabulary, default_vocabulary_path
from reelhouse.llm.token_counts import TextCounter, token_counter

# Made up for the test: spacing, contractions, scripts, runs and special strings.
ODD_TEXTS = ["", "a", " ", "\n\n a  b", "aaaaaaaa " * 9, "<|endoftext|>x <|endoftext|> y", "🙂🙂é́ 漢字  x",
             "don't  I'LL\t\tx", "x" * 5000, " a b\x85c", "١٢٣ abc१", "\x00\x01", "a \n b", "  <|endoftext|>  "]


def random_texts(count: int) -> list[str]:
    rng = random.Random(3)
    pieces = [*"ab  \n\t'sdl1.é漢　͸😀<|>-", "<|endoftext|>", " the", "\x1c", "\x85", "᠎", "​", "﻿"]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(count)]


def test_counts_equal_the_library(tokenizer):
    texts = ODD_TEXTS + random_texts(3000)
    expected = [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    vocabulary = ByteVocabulary.read(default_vocabulary_path())
    assert TextCounter(vocabulary).count(texts).tolist() == expected
    assert TextCounter(vocabulary, remembered=5, block_chars=50).count(texts).tolist() == expected


def test_column_keeps_other_columns_and_counts_null_as_empty(spark):
    rows = spark.createDataFrame([(1, None, "k"), (2, "", "k"), (2, "", "k"), (3, "two words", None)],
                                 "doc_id long, text string, n_tokens string")
    found = rows.select("doc_id", token_counter(spark)(rows["text"]).alias("n")).collect()
    assert sorted(map(tuple, found)) == [(1, 0), (2, 0), (2, 0), (3, 2)]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert rows.select(token_counter(spark)(rows["text"])).count() == 0
