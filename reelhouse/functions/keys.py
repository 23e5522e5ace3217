"""Deterministic hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import _col

# Text hashed in place of a missing value, so that keys stay compatible with
# warehouses built by the common dbt surrogate-key macro.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the values as text, joined by ``-``; nulls hashed as a marker.

    With one column the key is simply the MD5 of its UTF-8 bytes.  The key is
    a pure function of the values, so bridges never need to look keys up.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    joined = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(joined)
