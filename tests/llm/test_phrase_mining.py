"""Collocations against counting every phrase of small tables by hand."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from reelhouse.llm import phrase_mining
from reelhouse.llm.phrase_mining import mine_collocations, plain_blocks, text_blocks, words_of

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows: list[tuple], at_least: int, top: int) -> set[tuple]:
    counts, found = defaultdict(Counter), set()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain_lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, of in counts.items():
        candidates = {p: a for p, a in of.items() if len(p) > 1 and a >= at_least}
        scored = []
        for phrase, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (of[phrase[:k]] + of[phrase[k:]]), k, of[phrase[:k]], of[phrase[k:]])
                                 for k in range(1, len(phrase)))
            inside = any(len(longer) > len(phrase) and 100 * f >= 80 * a and
                         any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
                         for longer, f in candidates.items())
            if not inside:
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        total = sum(f for p, f in of.items() if len(p) == 1)
        found |= {(lang, i, phrase.decode(), -a, l, r, total, -score) for i, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)}
    return found


def made_up_rows() -> list[tuple]:
    """Made up for the test: words of uneven frequency, set phrases among them, and odd rows."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "É", "ß x", "a-b"]
    rows: list[tuple] = [(None, None), ("en", ""), ("en", " \t\n"), (None, "one two"), ("en", "New York.New  york,NEW\tYORK")]
    for number in range(300):
        words = [vocabulary[min(int(rng.paretovariate(0.7)) - 1, 63)] for _ in range(rng.randrange(40))]
        for phrase in ("new york city", "of the people by", "once upon"):
            if rng.random() < 0.3:
                words.insert(rng.randrange(len(words) + 1), phrase)
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice([" ", "  ", ", ", "\t"]).join(words)))
    return rows + rows[50:60]


@pytest.mark.parametrize("sampled", [1 / 16, 0.0, 1.0])
def test_equals_counting_all_phrases(spark, sampled):
    """Whatever the sample proposes, from nothing to everything, the passes end with the same phrases."""
    rows = made_up_rows()
    table = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "n long, lang string, text string, phrase string").repartition(5)
    found = mine_collocations(table, at_least=12, top=40, sampled=sampled)
    assert found.columns == COLUMNS
    assert {tuple(r) for r in found.collect()} == expected(rows, 12, 40)


def test_tables_without_frequent_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert mine_collocations(empty).collect() == []
    assert mine_collocations(spark.createDataFrame([("en", "a b c")], "lang string, text string")).collect() == []


def test_blocks_end_where_pieces_do():
    texts = ["x " * 300_000 + "word", "word. " * 50, "a b, c", ""]
    blocks = list(plain_blocks(texts, size=100))
    assert [w for b in blocks for w in b.split()] == [w for t in texts for w in t.replace(".", " ").replace(",", " ").encode().split()]
    long = words_of(blocks[0])
    assert long.hashes[-1] == words_of(b"word").hashes[0] and len(set(long.pieces)) == 1
    assert all(len(b) <= 100 for b in blocks[1:])


def test_a_pass_holds_few_texts_and_phrases_however_large_a_batch_is(monkeypatch):
    for name, most in {"SLICE_BYTES": 2000, "HELD_PHRASES": 500, "SENT_PHRASES": 200}.items():
        monkeypatch.setattr(phrase_mining, name, most)
    texts = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(50)]
    batch = pa.record_batch({"language": ["en"] * 50, "text": texts})
    blocks = [block for _, block in text_blocks([batch])]
    assert max(map(len, blocks)) <= 2000 and b"\n".join(blocks).decode() == "\n".join(texts)
    sent = [sum(map(len, rows["keys"].to_pylist())) // 8 for rows in phrase_mining._survey(3, None, None)(iter([batch]))]
    assert max(sent) <= 200 and sum(sent) == 50 * (100 + 99 + 98 + 97) + 1
