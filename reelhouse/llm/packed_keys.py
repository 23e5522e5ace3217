"""Hashed keys on their way through a shuffle as packed arrays, hundreds or thousands to a row.

Counting or matching billions of keys costs more in handling rows than in the work itself. So tasks deal their keys to parts by
hash and send each part's keys as one binary value, and a part is put together with numpy. The number of parts grows
with the text, so a part's keys fit into memory at any size.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 6_000_000


def text_parts(documents: DataFrame, part_bytes: int = PART_BYTES) -> int:
    """How many parts the keys of ``text`` should be dealt to."""
    return (documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // part_bytes + 1


def packed(parts: int, keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """A row for each part that has any of the 64-bit ``keys``: ``part``, ``keys`` and their 64-bit ``values``."""
    part_of = (keys.view(np.uint64) >> np.uint64(11)) % np.uint64(parts)
    order = np.argsort(part_of, kind="stable")
    keys, values, part_of = keys[order], values[order], part_of[order]
    starts = np.flatnonzero(np.append(True, part_of[1:] != part_of[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    ends = np.append(starts[1:], len(keys))
    return pd.DataFrame({"part": part_of[starts].astype(np.int64), "keys": pd.Series([keys[a:b].tobytes() for a, b in zip(starts, ends)], dtype=object),
                         "values": pd.Series([values[a:b].tobytes() for a, b in zip(starts, ends)], dtype=object)})


def unpacked(column: Iterable[bytes | None], dtype: type) -> np.ndarray:
    """All values of a packed column one after another; rows with null have none."""
    return np.frombuffer(b"".join(c for c in column if c is not None), dtype=dtype)
