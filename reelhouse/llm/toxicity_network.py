"""Toxicity of texts by a small bidirectional gated recurrent network with attention pooling.

A word enters as the vector of its hash bucket, the mean vector of its character n-grams, and how
telling its most telling n-gram was in the training texts.
Overlapping windows of words are scored, and a text is as toxic as its worst window. The
network is trained in numpy. As only whole texts are labelled, training looks for the telling
window of each toxic text, first by word evidence and then by the network's own scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelhouse.llm.word_features import WordTable, gram_buckets, word_buckets

WINDOW, STRIDE, GRAM_SIZES = 32, 16, (4,)
WORD_BITS, GRAM_BITS, TELLING_BITS, WIDTH, HIDDEN = 15, 16, 20, 8, 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ToxicityNetwork:
    """Weights and both passes of the network."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        self.p = {"words": normal(1 << WORD_BITS, WIDTH, scale=0.05), "grams": normal(1 << GRAM_BITS, WIDTH, scale=0.05),
                  "attend": normal(2 * HIDDEN, scale=0.1), "out": normal(2 * HIDDEN, scale=0.3),
                  "bias": np.zeros(1, dtype=np.float32)}
        self.telling = np.zeros(1 << TELLING_BITS, dtype=np.float32)  # by n-gram; counted, not trained
        for way in ("ahead", "back"):
            self.p[f"in_{way}"] = normal(2 * WIDTH + 1, 3 * HIDDEN, scale=0.3)
            self.p[f"gates_{way}"] = normal(HIDDEN, 3 * HIDDEN, scale=0.3)
            self.p[f"bias_{way}"] = np.zeros(3 * HIDDEN, dtype=np.float32)

    def word_inputs(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        fine, owners = gram_buckets(words, GRAM_SIZES, TELLING_BITS)
        grams = fine >> TELLING_BITS - GRAM_BITS
        counts = np.maximum(1, np.bincount(owners, minlength=len(words)))[:, None]
        means = np.stack([np.bincount(owners, c[grams], minlength=len(words)) for c in self.p["grams"].T], axis=1) / counts
        buckets = word_buckets(words, WORD_BITS)
        telling = np.zeros(len(words))
        np.maximum.at(telling, owners, self.telling[fine])
        x = np.concatenate([self.p["words"][buckets], means, telling[:, None]], axis=1)
        return x.astype(np.float32), (buckets, grams, owners, counts)

    def gate_inputs(self, words: list[str]) -> np.ndarray:
        """What a word adds to the gates of both directions; worked out once per distinct word."""
        x = self.word_inputs(words)[0]
        return np.concatenate([x @ self.p[f"in_{way}"] + self.p[f"bias_{way}"] for way in ("ahead", "back")], axis=1)

    def _run(self, gates: np.ndarray, windows: np.ndarray, way: str, kept: list | None = None) -> np.ndarray:
        """Hidden states (step, window, unit); padding leaves the state as it is."""
        recurrent, steps = self.p[f"gates_{way}"], range(windows.shape[1])
        columns = slice(0, 3 * HIDDEN) if way == "ahead" else slice(3 * HIDDEN, None)
        own = np.ascontiguousarray(gates[:, columns])
        state = np.zeros((len(windows), HIDDEN), dtype=np.float32)
        states = np.zeros((windows.shape[1], len(windows), HIDDEN), dtype=np.float32)
        for t in steps if way == "ahead" else reversed(steps):
            x = own[windows[:, t]]
            both = _sigmoid(x[:, :2 * HIDDEN] + state @ recurrent[:, :2 * HIDDEN])
            update, reset = both[:, :HIDDEN] * (windows[:, t] > 0)[:, None], both[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + (reset * state) @ recurrent[:, 2 * HIDDEN:])
            if kept is not None:
                kept.append((t, state, update, reset, new))
            state = state + update * (new - state)
            states[t] = state
        return states

    def _pool(self, states: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = np.where(windows.T > 0, states @ self.p["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        return weight, np.einsum("tb,tbh->bh", weight, states)

    def scores(self, gates: np.ndarray, windows: np.ndarray, block: int = 8192) -> np.ndarray:
        """The toxicity of each window of word numbers, 0 being padding."""
        found = [np.zeros(0, dtype=np.float32)]
        for start in range(0, len(windows), block):
            part = windows[start:start + block]
            states = np.concatenate([self._run(gates, part, way) for way in ("ahead", "back")], axis=2)
            found.append(_sigmoid(self._pool(states, part)[1] @ self.p["out"] + self.p["bias"]))
        return np.concatenate(found)

    def gradients(self, words: list[str], windows: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; ``words`` are numbered from 1 in ``windows``."""
        x, (buckets, grams, owners, counts) = self.word_inputs(["", *words])
        gates = np.concatenate([x @ self.p[f"in_{w}"] + self.p[f"bias_{w}"] for w in ("ahead", "back")], axis=1)
        kept: dict[str, list] = {"ahead": [], "back": []}
        states = np.concatenate([self._run(gates, windows, way, kept[way]) for way in kept], axis=2)
        weight, pooled = self._pool(states, windows)
        error = (_sigmoid(pooled @ self.p["out"] + self.p["bias"]) - truth) / len(truth)
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
        to_attention = weight * (to_weight - (weight * to_weight).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", to_attention, states)
        to_states = weight[:, :, None] * to_pooled + to_attention[:, :, None] * self.p["attend"]
        to_x = np.zeros_like(x)
        for k, way in enumerate(kept):
            recurrent, columns = self.p[f"gates_{way}"], slice(k * HIDDEN, (k + 1) * HIDDEN)
            steps, to_recurrent = np.zeros((windows.shape[1], len(windows), 3 * HIDDEN)), np.zeros_like(recurrent)
            flow = np.zeros((len(windows), HIDDEN), dtype=np.float32)
            for t, state, update, reset, new in reversed(kept[way]):
                flow = flow + to_states[t][:, columns]
                d_new = flow * update * (1 - new ** 2)
                d_reset_state = d_new @ recurrent[:, 2 * HIDDEN:].T
                d_both = np.concatenate([flow * (new - state) * update * (1 - update),
                                         d_reset_state * state * reset * (1 - reset)], axis=1)
                to_recurrent[:, :2 * HIDDEN] += state.T @ d_both
                to_recurrent[:, 2 * HIDDEN:] += (reset * state).T @ d_new
                steps[t, :, :2 * HIDDEN], steps[t, :, 2 * HIDDEN:] = d_both, d_new
                flow = flow * (1 - update) + d_reset_state * reset + d_both @ recurrent[:, :2 * HIDDEN].T
            to_gates = np.stack([np.bincount(windows.T.ravel(), c, minlength=len(x)) for c in steps.reshape(-1, 3 * HIDDEN).T], axis=1)
            to_gates[0] = 0
            g |= {f"gates_{way}": to_recurrent, f"in_{way}": x.T @ to_gates, f"bias_{way}": to_gates.sum(axis=0)}
            to_x += to_gates @ self.p[f"in_{way}"].T
        g["words"] = (buckets, to_x[:, :WIDTH])
        g["grams"] = (grams, (to_x[:, WIDTH:2 * WIDTH] / counts)[owners])
        return g

    def fit(self, words: list[str], windows: np.ndarray, truth: np.ndarray, epochs: int, rate: float = 0.03,
            batch: int = 128, least_steps: int = 100, seed: int = 2) -> None:
        """Adagrad steps over shuffled batches; few windows are gone over more often."""
        rng = np.random.default_rng(seed)
        squares = {k: np.full(v.shape, 1e-4, dtype=np.float32) for k, v in self.p.items()}
        names = np.array(["", *words], dtype=object)
        for _ in range(max(epochs, -(-least_steps * batch // max(1, len(windows))))):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), batch):
                rows = order[start:start + batch]
                used, local = np.unique(np.append(windows[rows], 0), return_inverse=True)
                found = self.gradients(names[used[1:]].tolist(), local[:-1].reshape(len(rows), -1), truth[rows])
                for name, g in found.items():
                    pace = rate
                    if isinstance(g, tuple):  # vectors of single words and n-grams learn slowly, or they learn texts by heart
                        pace = 0.1 * rate
                        at, place = np.unique(g[0], return_inverse=True)
                        g = np.stack([np.bincount(place, c) for c in g[1].T], axis=1)
                    else:
                        at = slice(None)
                    squares[name][at] += g ** 2
                    self.p[name][at] -= pace * g / np.sqrt(squares[name][at])


def cut_windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows that cover every word of every text, and the text of each window."""
    owners = np.repeat(np.arange(len(texts)), [-(-max(0, len(t) - WINDOW) // STRIDE) + 1 if len(t) else 0 for t in texts])
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.cumsum(lengths) - lengths
    first = np.searchsorted(owners, owners)
    inside = ((np.arange(len(owners)) - first) * STRIDE)[:, None] + np.arange(WINDOW)
    flat = np.concatenate([np.zeros(0, dtype=np.int32), *texts])
    within = inside < lengths[owners][:, None]
    return np.where(within, flat[np.where(within, begins[owners][:, None] + inside, 0)] if len(flat) else 0, 0), owners


def fit_toxicity(examples: list[tuple[str, int]], rounds: int = 3, epochs: int = 4) -> ToxicityNetwork:
    """Train on (text, toxic) pairs.

    Each round takes from every toxic text its most telling window and from every other text the one
    that looks most toxic, with some more at random, then trains on these.
    """
    network, rng = ToxicityNetwork(), np.random.default_rng(4)
    toxic = np.array([t for _, t in examples], dtype=np.float32)
    if len(set(toxic.tolist())) < 2:
        return network
    table = WordTable(lambda words: np.zeros((len(words), 1)), remembered=1 << 40, block_chars=1 << 40)
    texts = next(table.blocks([t for t, _ in examples]))
    windows, owners = cut_windows(texts)
    words = table.words()
    network.telling = _telling_grams(words, texts, toxic)
    telling = network.word_inputs(words)[0][:, -1][windows].max(axis=1)
    for _ in range(rounds):
        order = np.lexsort((telling, owners))
        worst = order[np.append(owners[order][1:] != owners[order][:-1], True)]
        others = rng.permutation(np.flatnonzero(toxic[owners] == 0))[:len(texts) // 4]
        chosen = np.concatenate([worst, others])
        network.fit(words[1:], windows[chosen], toxic[owners[chosen]], epochs)
        telling = network.scores(network.gate_inputs(words), windows)
    return network


def _telling_grams(words: list[str], texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each n-gram, how much greater at least its log odds in toxic texts are, two standard errors taken off."""
    buckets, owners = gram_buckets(words, GRAM_SIZES, TELLING_BITS)
    starts = np.searchsorted(owners, np.arange(len(words) + 1))
    counts = np.zeros((2, 1 << TELLING_BITS))
    for text, label in zip(texts, toxic):
        found = [buckets[starts[w]:starts[w + 1]] for w in np.unique(text)]
        if found:
            counts[int(label), np.unique(np.concatenate(found))] += 1
    sizes = np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]])
    odds = np.log((counts + 0.5) / (sizes - counts + 0.5))
    errors = np.sqrt((1 / (counts + 0.5)).sum(axis=0))
    return np.maximum(0, odds[1] - odds[0] - 2 * errors).astype(np.float32)


def sample_labelled(documents: DataFrame, labels: DataFrame, rows: int, seed: int = 9) -> list[tuple[str, int]]:
    """Texts of up to ``rows`` toxic and six times as many other documents, the same on each run.

    A document labelled more than once is toxic if any label says so; null labels do not count.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.lit(seed), "doc_id")
    drawn = known.where("toxic = 1").orderBy(order).limit(rows).union(
        known.where("toxic = 0").orderBy(order).limit(6 * rows))
    texts = documents.where("text is not null").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic")
    return [(r.text, r.toxic) for r in sorted(texts.collect(), key=lambda r: (r.doc_id, r.text))]


def toxicity_scorer(spark: SparkSession, network: ToxicityNetwork) -> Callable[[Column], Column]:
    """A column function: text to its toxicity from 0 to 1. Texts without words, null included, score 0."""
    shared = spark.sparkContext.broadcast(network)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(shared.value.gate_inputs, block_chars=2_000_000)
        for texts in batches:
            found = [np.zeros(0)]
            for block in table.blocks(texts):
                windows, owners = cut_windows(block)
                worst = np.zeros(len(block))
                np.maximum.at(worst, owners, shared.value.scores(table.values, windows))
                found.append(worst)
            yield pd.Series(np.concatenate(found))

    return lambda text: score(text)
