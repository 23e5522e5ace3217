"""Quality rules for documents: measures of one text, and lines that many documents of a host repeat.

Navigation, notices and other boilerplate recur line by line across the documents of a host. Lines are
normalised and hashed, the distinct texts that hold each are counted for every host, lines above the
limits are taken out, and documents that lose most of their text with them are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import write_rows

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
# Up to this many common lines are sent to every task; more are joined by a shuffle.
BROADCAST_LINES = 200_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that occur more than once in the text.

    Windows are compared by hash. Only texts with a repeated window sort theirs to find where they lie.
    """
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]))

    def covered(found: Column) -> Column:
        in_order = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = _let(in_order, lambda o: F.filter(o, lambda w, i: (w["hash"] == F.get(o, i - 1)["hash"]) | (w["hash"] == F.get(o, i + 1)["hash"])))
        starts = F.sort_array(F.transform(again, lambda w: w["at"]))
        steps = _let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.get(s, i + 1) - at)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    counted = _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows),
                   lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0))
    return F.when(F.size(words) > WINDOW_WORDS, counted).otherwise(0).cast("long")


def text_measures(documents: DataFrame) -> DataFrame:
    """The rows of ``doc_id``, ``host`` and ``text`` with their measures, and each text's lines as hashes and lengths."""
    found = (documents.select("doc_id", "host", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
             .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)))
    # Case, digits and spacing vary between copies of one notice.
    plain = F.translate(F.lower("text"), "123456789" + SPACES.replace("\n", ""), "000000000")
    normal = F.filter(F.split(plain, "\n"), lambda line: F.length(line) > 0)
    return found.select(
        "doc_id", "host", F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.transform(normal, lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("chars"))).alias("lines"))


def common_lines(measured: DataFrame, least_texts: int, least_share: float) -> DataFrame:
    """``host`` and ``line`` for lines in at least so many distinct texts of the host, and so large a share of them.

    Copies of one text count once: a text that was posted again is no boilerplate.
    """
    texts = measured.select("host", "text_hash", F.array_distinct(F.col("lines.line")).alias("lines")).dropDuplicates(["host", "text_hash"])
    of_host = texts.groupBy("host").agg(F.count("*").alias("texts"))
    limit = F.greatest(F.lit(float(least_texts)), F.col("texts") * least_share)
    counted = (texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
               .where(F.col("n") >= least_texts))
    return counted.join(of_host, "host").where(F.col("n") >= limit).select("host", "line")


def judge_documents(documents: DataFrame, host: str = "source", least_words: int = 10, most_repeated: int = 20,
                    least_texts: int = 10, least_share: float = 0.01, least_left: float = 0.3) -> DataFrame:
    """``doc_id``, the measures of its text, ``base_failed``, ``share_left`` and ``kept`` for every row.

    A text fails at once with fewer than ``least_words`` words, or if more than ``most_repeated`` % of them lie in repeated
    windows. Others are kept unless less than ``least_left`` of their characters remain without the common lines of their
    host. A null text counts as empty and a null host as one host. Repeated rows are judged alike, and an empty table gives
    no rows. Of the input only ``doc_id``, ``text`` and the host's column are read.
    """
    rows = documents.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    measured = write_rows(text_measures(rows).withColumn("row", F.monotonically_increasing_id()))
    common = write_rows(common_lines(measured, least_texts, least_share))
    if common.count() <= BROADCAST_LINES:
        common = F.broadcast(common)
    removed = (measured.select("row", "host", F.inline("lines")).join(common, ["host", "line"])
               .groupBy("row").agg(F.sum("chars").alias("removed")))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    left = 1 - F.coalesce(F.try_divide("removed", chars), F.lit(0.0))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    return (measured.join(removed, "row", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), left.alias("share_left"), (~failed & (left >= least_left)).alias("kept")))
