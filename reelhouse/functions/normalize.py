"""Title match keys that ignore spacing, punctuation, case and compatibility forms."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's functions with the task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_key_text(text: str | None) -> str | None:
    """NFKC, case folding, non-alphanumerics as spaces, spaces collapsed and trimmed."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    spaced = "".join(ch if ch.isalnum() else " " for ch in folded)
    return " ".join(part for part in spaced.split(" ") if part)


@F.pandas_udf(StringType())
def title_match_key(titles: pd.Series) -> pd.Series:
    """Vectorised :func:`match_key_text` (Spark has no Unicode normalisation built in)."""
    return titles.map(match_key_text, na_action="ignore")
