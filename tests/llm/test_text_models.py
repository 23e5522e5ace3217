"""Language and toxicity models on held-out texts of made-up words, and the sums behind them."""

import itertools
import random
import re
import timeit
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.language_field import fit_language_field, forward_backward, label_shares, language_predictor
from reelhouse.llm.toxicity_network import ToxicityNetwork, cut_windows, fit_toxicity, toxicity_scorer
from reelhouse.llm.word_features import WordTable, find_words

# Made up for the test: syllables of two invented languages, and an invented insult.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tur"], "bb": ["sch", "ein", "ung", "ker"]}


def made_up_text(rng: random.Random, language: str, words: int = 60) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def field():
    rng = random.Random(1)
    return fit_language_field([(made_up_text(rng, k), k) for k in SYLLABLES for _ in range(20)] + [(None, "aa")], chains=400)


def test_languages_of_held_out_and_switching_texts(spark, field):
    rng = random.Random(2)
    texts = [(made_up_text(rng, k), k) for k in SYLLABLES for _ in range(10)]
    texts += [(made_up_text(rng, "aa", 30) + " " + made_up_text(rng, "bb", 70), "bb"), (None, "und"), ("", "und"), ("12 !?", "und")]
    rows = spark.createDataFrame([(*t, "x") for t in texts * 2], "text string, lang string, score string")
    found = rows.select("lang", language_predictor(spark, field)(F.col("text")).alias("p")).select("lang", "p.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    assert found[20].score == pytest.approx(0.7, abs=0.05)
    assert rows.limit(0).select(language_predictor(spark, field)(F.col("text"))).count() == 0


def test_forward_backward_equals_all_labellings():
    rng = np.random.default_rng(3)
    scores, transitions = rng.standard_normal((6, 3)), rng.standard_normal((3, 3))
    text = np.array([0, 4, 2, 5])
    expected, total = np.zeros((4, 3)), 0.0
    for labels in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(scores[w, k] for w, k in zip(text, labels)) + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
        total += weight
        expected[range(4), labels] += weight
    for step, _, found, _ in forward_backward(scores, transitions, [text, text[:2]]):
        assert found[0] == pytest.approx(expected[step] / total)


def test_empty_texts_have_no_share(field):
    shares, certainty = label_shares(field, field.word_scores([""]), [np.zeros(0, dtype=int)])
    assert shares.sum() == certainty.sum() == 0


def test_a_very_long_text_among_short_ones_takes_little_memory(field):
    scores = field.word_scores(["", "kalomi", "scheinung"])
    texts = [np.array([1 + i % 2]) for i in range(5000)] + [np.tile([1, 1, 1, 2], 125_000)]
    tracemalloc.start()
    shares, _ = label_shares(field, scores, texts)
    assert tracemalloc.get_traced_memory()[1] < 500_000_000
    tracemalloc.stop()
    assert shares.sum(axis=1) == pytest.approx(np.ones(5001))
    assert shares[0] == pytest.approx(label_shares(field, scores, texts[:1])[0][0])


def test_numerals_are_no_letters_and_gibberish_is_uncertain(spark, field):
    rows = spark.createDataFrame([("½ ²",), ("Ⅷ ①",), ("xqz vjjw pfff",), ("kalomi scheinung",)], "text string")
    found = [r[0] for r in rows.select(language_predictor(spark, field)(F.col("text"))).collect()]
    assert [r.lang_pred for r in found[:2]] == ["und", "und"]
    assert found[2].certainty < 0.6 < found[3].certainty


def test_nothing_learned_without_labels(spark):
    rows = spark.createDataFrame([("kalo",), (None,)], "text string")
    found = [r[0] for r in rows.select(language_predictor(spark, fit_language_field([]))(F.col("text"))).collect()]
    assert [tuple(r) for r in found] == [("und", 0.0, None)] * 2


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)

    def text(toxic: int) -> str:
        words = made_up_text(rng, rng.choice(list(SYLLABLES)), rng.randint(1, 150)).split()
        for _ in range(2 * toxic):
            words.insert(rng.randint(0, len(words)), "zonkwit" + rng.choice(["", "mi", "ung"]))
        return " ".join(words)

    scorer = toxicity_scorer(spark, fit_toxicity([(text(i % 2), i % 2) for i in range(300)]))
    rows = spark.createDataFrame([(text(i % 2), i % 2) for i in range(200)] + [(None, 0), ("", 0), ("...", 0)], "text string, toxic int")
    found = rows.select("toxic", scorer(F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([(r.score >= 0.7) == r.toxic for r in found]) >= 0.97


def test_gradients_equal_differences():
    network, windows = ToxicityNetwork(), np.array([[1, 2, 3, 0], [3, 1, 0, 0]])
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    truth, words = np.array([1.0, 0.0]), ["kalo", "mitur", "schein"]

    def loss() -> float:
        p = network.scores(network.gate_inputs(["", *words]).astype(np.float64), windows).astype(np.float64)
        return float(-np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p)))

    found = network.gradients(words, windows, truth)
    for name in ("attend", "out", "gates_ahead", "in_back", "bias_back"):
        at = tuple(0 for _ in network.p[name].shape)
        network.p[name][at] += 1e-2
        above = loss()
        network.p[name][at] -= 2e-2
        assert (above - loss()) / 2e-2 == pytest.approx(found[name][at], rel=0.05, abs=1e-4)
        network.p[name][at] += 1e-2


def test_windows_cover_every_word():
    table = WordTable(lambda words: np.zeros((len(words), 1)))
    letters = "abcdefghij"
    texts = [" ".join(letters[i // 10 % 10] + letters[i % 10] for i in range(n)) for n in (0, 1, 32, 33, 48, 49, 100)]
    block = next(table.blocks(texts))
    windows, owners = cut_windows(block)
    for i, words in enumerate(block):
        assert set(words.tolist()) == set(windows[owners == i].ravel().tolist()) - {0}


def test_words_are_stretches_of_letters_and_found_about_as_fast_as_by_a_plain_pattern():
    assert find_words("x²y ½ Ⅷ 一二 a1b_c é٣") == ["x", "y", "一二", "a", "b", "c", "é"]
    text, plain = made_up_text(random.Random(3), "bb", 20_000), re.compile(r"[^\W\d_]+")
    assert find_words(text) == plain.findall(text)
    taken, least = (min(timeit.repeat(lambda: find(text), number=1, repeat=5)) for find in (find_words, plain.findall))
    assert taken < 6 * least
