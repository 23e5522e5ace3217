"""Text measures against plain Python, and which documents common lines cost their place."""

import random
import re

from reelhouse.llm.line_quality import judge_documents

SCHEMA = "doc_id long, text string, source string, line string"


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", "\n \t", "a b c d e", "a b c d e a b c d e", "x " * 40, "é# 𝄞$ %\n\ré# 𝄞$ %", "a\x0bb\x0cc\x1cd"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "a b c d e f ", "#% ", "\t"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = [(i, t, rng.choice([None, "s", "t"]), "x") for i, t in enumerate(texts)]
    found = judge_documents(spark.createDataFrame(rows + rows[-3:], SCHEMA).repartition(4)).collect()
    assert len(found) == len(rows) + 3
    for row in found:
        words, *others = measures(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (words, *others)
        assert row["base_failed"] == (words < 10 or 100 * others[-1] > 20 * words)
        assert not (row["base_failed"] and row["kept"])


def test_documents_of_common_lines_are_rejected(spark):
    """Made up for the test: a notice on most pages of one host, and pages that hold little else."""
    rng = random.Random(3)
    def prose(words):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))
    notice = "Copyright 2019 by the makers of this page and all who read it here today"
    rows = [(i, f"{prose(60)}\n{notice.upper() if i % 2 else notice}", "shop", "") for i in range(40)]
    rows += [(100 + i, f"{notice.replace('2019', str(2000 + i))}\n{prose(2)}", "shop", "") for i in range(5)]
    rows += [(200, f"{notice}\n{prose(2)}", "elsewhere", "")]
    again = prose(50)
    rows += [(300 + i, again, "shop", "") for i in range(30)]
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i, k in kept.items() if not k} == set(range(100, 105))


def test_no_documents(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []
