"""Text cleaning expressed as Spark column expressions (all JVM-side)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (U+0020, U+00A0, U+2000..U+200A, U+3000, ...).  Tabs
# and line breaks are not space separators and are kept.
SPACE_CLASS = r"\p{Zs}"
_TRIM_PATTERN = rf"^{SPACE_CLASS}+|{SPACE_CLASS}+\z"

# Text values read as missing in landed CSV files: the empty field and the
# default missing-value markers of common CSV tooling, in this order.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c) -> Column:
    """Remove leading and trailing Unicode space separators (not tabs or newlines)."""
    return F.regexp_replace(_col(c), _TRIM_PATTERN, "")


def collapse_spaces(c) -> Column:
    """Turn every run of Unicode space separators into one plain space."""
    return F.regexp_replace(_col(c), rf"{SPACE_CLASS}+", " ")


def null_if_token(c, tokens=NULL_TOKENS) -> Column:
    """Null for an empty value or one equal to a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def split_list(c, sep: str = ",") -> Column:
    """Split a packed list at every literal separator, keeping empty pieces,
    and trim each piece of Unicode space separators."""
    pieces = F.split(_col(c), _regex_literal(sep), -1)
    return F.transform(pieces, lambda p: unicode_trim(p))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def _one_to_one_upper_table() -> tuple[str, str]:
    """Characters whose full upper case has several characters, and stand-ins.

    Spark's ``upper`` applies full case mapping, so ``ß`` becomes ``SS`` and a
    ligature such as ``ﬁ`` becomes ``FI``, merging titles that a one-to-one
    upper case keeps apart.  Each such character is first replaced by a
    stand-in that ``upper`` leaves alone: ``ß`` by ``ẞ`` (its capital), every
    other one by a private-use character shared with its title-case form, so
    that characters with the same one-to-one upper case still compare equal.
    """
    sources, targets = ["ß"], ["ẞ"]
    classes: dict[str, str] = {}
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if ch == "ß" or len(ch.upper()) == 1 or unicodedata.category(ch) == "Cn":
            continue
        title = ch.title()
        representative = title if len(title) == 1 else ch
        if representative not in classes:
            classes[representative] = chr(0xE000 + len(classes))
        sources.append(ch)
        targets.append(classes[representative])
    for representative, stand_in in list(classes.items()):
        if representative not in sources and len(representative.upper()) > 1:
            sources.append(representative)
            targets.append(stand_in)
    return "".join(sources), "".join(targets)


_UPPER_FROM, _UPPER_TO = _one_to_one_upper_table()


def upper_one_to_one(c) -> Column:
    """Upper case that maps each character to exactly one character.

    Used as a grouping key: two texts get equal keys exactly when their
    character-by-character upper cases are equal.  Full and one-to-one upper
    case differ only where a character expands, so the substitution runs only
    on texts whose upper case is longer than themselves.
    """
    c = _col(c)
    full = F.upper(c)
    return F.when(F.char_length(full) == F.char_length(c), full).otherwise(
        F.upper(F.translate(c, _UPPER_FROM, _UPPER_TO)))
