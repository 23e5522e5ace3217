"""Language of texts by a linear-chain conditional random field over their words.

Every word has a label. Hashed affixes, n-grams and the word itself vote for labels, learned
transitions tie neighbours together, and forward-backward gives each word's probabilities, so a
text that switches languages is labelled stretch by stretch. A document's language is the one
with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelhouse.llm.word_features import WordTable, find_words, gram_buckets, sum_rows, word_buckets

UNDETERMINED = "und"
GRAM_SIZES, GRAM_BITS, LEXICON_BITS = (2, 3, 4), 16, 15
# Longer texts are labelled in stretches of so many words, and so many words at once with their padding.
STRETCH_WORDS, WORDS_AT_ONCE = 2000, 1_000_000


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of n-grams (affixes are those with an end mark) and of whole words, with their owners."""
    grams, owners = gram_buckets(words, GRAM_SIZES, GRAM_BITS)
    return (np.concatenate([grams, word_buckets(words, LEXICON_BITS) + (1 << GRAM_BITS)]),
            np.concatenate([owners, np.arange(len(words))]))


@dataclass
class LanguageField:
    """Label scores of feature buckets, scores of a label following another, and the labels."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        buckets, owners = _features(words)
        return sum_rows(self.weights, buckets, owners, len(words))


def forward_backward(scores: np.ndarray, transitions: np.ndarray, texts: list[np.ndarray]) -> Iterator[tuple]:
    """Steps from the last word to the first: (step, texts that reach it, label probabilities, pair probabilities).

    ``texts`` are word numbers, longest first, so those that reach a step are the first ones.
    """
    lengths = np.array([len(t) for t in texts])
    padded = np.zeros((int(lengths[0]), len(texts)), dtype=np.int32)
    for i, words in enumerate(texts):
        padded[:len(words), i] = words
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30
    move = np.exp(transitions - transitions.max())
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    forward = []
    for step, count in enumerate(active):
        state = emit[padded[step, :count]]
        if step:
            state = state * (forward[-1][:count] @ move)
        forward.append(state / state.sum(axis=1, keepdims=True))
    backward, later = np.ones((0, len(move))), None
    for step in range(len(active) - 1, -1, -1):
        count, pairs = active[step], None
        if later is not None:
            pairs = forward[step][:len(later), :, None] * move * later[:, None, :]
            pairs /= pairs.sum(axis=(1, 2), keepdims=True)
            backward = later @ move.T
            backward /= backward.sum(axis=1, keepdims=True)
        backward = np.concatenate([backward, np.ones((count - len(backward), len(move)))])
        at = forward[step] * backward
        yield step, count, at / at.sum(axis=1, keepdims=True), pairs
        later = backward * emit[padded[step, :count]]


def label_shares(model: LanguageField, scores: np.ndarray, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the expected share of its words in each language, and how sure its words' labels are on average.

    Texts that switch languages are as sure as others. Gibberish and languages never learned have few known features and are
    not. Without words both are zero.

    Stretches of similar length are labelled together, so memory stays bounded whatever the lengths of the texts.
    """
    total = np.zeros((len(texts), len(model.labels) + 1))
    stretches = sorted(((words[at:at + STRETCH_WORDS], i) for i, words in enumerate(texts) for at in range(0, len(words), STRETCH_WORDS)),
                       key=lambda s: -len(s[0]))
    while stretches:
        count = max(1, WORDS_AT_ONCE // len(stretches[0][0]))
        group, stretches = stretches[:count], stretches[count:]
        found = np.zeros((len(group), len(model.labels) + 1))
        for _, reached, labels, _ in forward_backward(scores, model.transitions, [words for words, _ in group]):
            found[:reached, :-1] += labels
            found[:reached, -1] += labels.max(axis=1)
        np.add.at(total, [i for _, i in group], found)
    total /= np.maximum([[len(t)] for t in texts], 1)
    return total[:, :-1], total[:, -1]


def fit_language_field(examples: Iterable[tuple[str, str]], stretch: int = 12, words_in_chain: int = 48,
                       chains: int = 6000, seed: int = 5) -> LanguageField:
    """Learn from (text, language) pairs by gradient steps on the chains' likelihood.

    Chains are put together from stretches of the texts, one in three in another language than
    the stretch before, so that the transitions learn from switches. Languages are equally frequent in them.
    """
    rng = np.random.default_rng(seed)
    words_of: dict[str, list[str]] = {}
    for text, language in examples:
        words_of.setdefault(language, []).extend(w.lower() for w in find_words(text or ""))
    labels = sorted(k for k, v in words_of.items() if v)
    model = LanguageField(labels, np.zeros(((1 << GRAM_BITS) + (1 << LEXICON_BITS), max(1, len(labels)))),
                          np.zeros((max(1, len(labels)),) * 2))
    squares, moved = np.full(model.weights.shape, 1e-6), np.full(model.transitions.shape, 1e-6)
    for _ in range(0, chains if len(labels) > 1 else 0, 100):
        words, truth = [], []
        for _ in range(100):
            label = rng.integers(len(labels))
            for _ in range(words_in_chain // stretch):
                own = words_of[labels[label]]
                at = rng.integers(max(1, len(own) - stretch))
                piece = (own[at:at + stretch] * stretch)[:stretch]
                words += piece
                truth += [label] * stretch
                if rng.random() < 1 / 3:
                    label = rng.integers(len(labels))
        buckets, owners = _features(words)
        scores = sum_rows(model.weights, buckets, owners, len(words))
        numbers = np.arange(len(words)).reshape(100, -1)
        answer = np.array(truth).reshape(100, -1)
        wrong = np.zeros(scores.shape)
        slope = np.zeros(model.transitions.shape)
        for step, _, found, pairs in forward_backward(scores, model.transitions, list(numbers)):
            wrong[numbers[:, step]] = found
            if pairs is not None:
                slope += pairs.sum(axis=0)
                np.subtract.at(slope, (answer[:, step], answer[:, step + 1]), 1)
        wrong[np.arange(len(words)), truth] -= 1
        used, place = np.unique(buckets, return_inverse=True)
        step_of = np.stack([np.bincount(place, column[owners]) for column in wrong.T], axis=1)
        squares[used] += step_of ** 2
        model.weights[used] -= 0.1 * step_of / np.sqrt(squares[used])
        moved += slope ** 2
        model.transitions -= 0.1 * slope / np.sqrt(moved)
    return model


def sample_examples(labelled: DataFrame, language: str, rows: int, seed: int = 3) -> list[tuple[str, str]]:
    """About ``rows`` of the rows with a text and a language, at most twice as many, the same on each run."""
    known = labelled.where(F.col("text").isNotNull() & F.col(language).isNotNull()).select("text", language)
    share = rows / max(1, known.select(language).count())
    drawn = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))
    return sorted(map(tuple, known.where(drawn).limit(2 * rows).collect()))


def language_predictor(spark: SparkSession, model: LanguageField) -> Callable[[Column], Column]:
    """A column function: text to a struct of ``lang_pred``, ``score``, its share of the words from 0 to 1, and ``certainty``.

    ``certainty`` is how sure the labels of single words are on average, low for what is written in none of the languages learned.
    Null texts and texts without a letter are ``und`` with scores of 0. If no language was learned, all texts are ``und`` and
    their ``certainty`` is null.
    """
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("lang_pred string, score double, certainty double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        field = shared.value
        table = WordTable(field.word_scores)
        names = np.array([*field.labels, UNDETERMINED], dtype=object)
        for texts in batches:
            if not field.labels:
                yield pd.DataFrame({"lang_pred": np.full(len(texts), UNDETERMINED, dtype=object), "score": np.zeros(len(texts)), "certainty": None})
                continue
            found = [label_shares(field, table.values, block) for block in table.blocks(texts)]
            shares = np.concatenate([np.zeros((0, len(field.labels))), *(s for s, _ in found)])
            certainty = np.concatenate([np.zeros(0), *(c for _, c in found)])
            best = np.where(shares.sum(axis=1) > 0, shares.argmax(axis=1), len(names) - 1)
            yield pd.DataFrame({"lang_pred": names[best], "score": np.clip(shares.max(axis=1), 0, 1), "certainty": certainty})

    return lambda text: predict(text)
