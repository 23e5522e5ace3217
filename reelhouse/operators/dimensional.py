"""Star-schema building blocks: dimensions and bridges over hashed keys.

With ``by``, one call builds them for every value of these columns apart, such as every delivery of a catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.keys import surrogate_key


def build_dimension(pairs: DataFrame, column: str, key_name: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values of ``column`` with a hashed key: ``(<column>_key, <column>)``."""
    key_name = key_name or f"{column}_key"
    values = pairs.where(F.col(column).isNotNull()).select(*by, column).distinct()
    return values.select(*by, surrogate_key(column).alias(key_name), F.col(column))


def build_bridge(pairs: DataFrame, entity: str, column: str, entity_key: str = "title_key",
                 value_key: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Hash both sides of each ``(entity, column)`` pair into a two-key link table.

    Keys are computed from the values, so no dimension lookup (and no join) is
    needed; they match the dimension keys by construction.
    """
    value_key = value_key or f"{column}_key"
    return pairs.select(*by, surrogate_key(entity).alias(entity_key), surrogate_key(column).alias(value_key))


def impute_through_relation(missing: DataFrame, links: DataFrame, donors: DataFrame,
                            entity: str, via: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Give each entity of ``missing`` the ``value`` of every related ``via`` row.

    ``links`` holds ``(entity, via)`` pairs and ``donors`` one ``(via, value)``
    row per ``via``.  One hop only; an entity without a donor gets no row.
    """
    return (
        missing.select(*by, entity).distinct()
        .join(links.select(*by, entity, via), [*by, entity])
        .join(donors.select(*by, via, value), [*by, via])
        .select(*by, entity, value)
        .distinct()
    )
