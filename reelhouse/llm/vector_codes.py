"""Vectors as short codes by product quantisation over integers, with exact arithmetic.

Components become integers, vectors are cut into parts, and every part is replaced by the number of the nearest
entry in the codebook of its position. Distances are never computed vector by vector: a dictionary holds the distinct
integers of each dimension, a table their squared differences to all entries, and the distances of a part are rows of
these tables, gathered by dictionary code and added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import write_rows

STEPS_PER_UNIT = 256
# Integers beyond this count as this, so that the errors of a vector fit into 64 bits.
LARGEST = 1 << 24
BLOCK_ROWS = 4096
# Up to this many groups their sums are sent to every task; more are joined by a shuffle.
BROADCAST_GROUPS = 100_000

Codebooks = list[np.ndarray]


def part_slices(size: int, parts: int) -> list[slice]:
    """Consecutive parts of equal size; if ``size`` is no multiple of ``parts``, the first ones are longer by one."""
    ends = np.cumsum([size // parts + (i < size % parts) for i in range(parts)])
    return [slice(start, end) for start, end in zip([0, *ends], ends)]


def as_integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * STEPS_PER_UNIT), -LARGEST, LARGEST).astype(np.int64)


def nearest_entries(values: np.ndarray, codebooks: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """For each row and part the nearest entry, ties to the lower one, and its squared distance."""
    codes, errors = (np.zeros((len(values), len(codebooks)), dtype=np.int64) for _ in range(2))
    for part, (own, entries) in enumerate(zip(part_slices(values.shape[1], len(codebooks)), codebooks)):
        distances = np.zeros((len(values), len(entries)), dtype=np.int64)
        for column, entry_values in zip(values[:, own].T, entries.T):
            dictionary, at = np.unique(column, return_inverse=True)
            distances += ((dictionary[:, None] - entry_values[None, :]) ** 2)[at]
        codes[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances[np.arange(len(values)), codes[:, part]]
    return codes, errors


def codebooks_digest(codebooks: Codebooks) -> str:
    """SHA-256 of all entries' components as decimal text, joined by commas."""
    return hashlib.sha256(",".join(str(v) for entries in codebooks for v in entries.ravel()).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """Whether a vector and its components are neither null nor infinite nor NaN."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def _same_size(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Blocks of rows with vectors of one size, and these vectors as integers."""
    for batch in batches:
        for _, rows in batch.groupby(batch["embedding"].map(len)):
            for start in range(0, len(rows), BLOCK_ROWS):
                block = rows.iloc[start:start + BLOCK_ROWS]
                yield block, as_integers(np.stack(block["embedding"].to_numpy()))


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> dict[int, Codebooks]:
    """For each vector size the parts of its ``entries`` vectors with the smallest ids."""
    order = Window.partitionBy(F.size("embedding")).orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
    first = vectors.withColumn("place", F.row_number().over(order)).where(F.col("place") <= entries).orderBy("place")
    by_size: dict[int, list] = {}
    for row in first.select("embedding").collect():
        by_size.setdefault(len(row[0]), []).append(row[0])
    return {size: [as_integers(np.array(found).reshape(len(found), size))[:, own] for own in part_slices(size, parts)]
            for size, found in by_size.items()}


def refine(vectors: DataFrame, codebooks: dict[int, Codebooks]) -> dict[int, Codebooks]:
    """Entries moved to the floor of the mean of the parts nearest to them; those without any stay."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {size: [np.zeros((len(b), b.shape[1] + 1), dtype=np.int64) for b in books] for size, books in codebooks.items()}
        for _, values in _same_size(batches):
            books = codebooks[values.shape[1]]
            codes, _ = nearest_entries(values, books)
            for part, own in enumerate(part_slices(values.shape[1], len(books))):
                counted = np.column_stack([np.ones(len(values), dtype=np.int64), values[:, own]])
                np.add.at(totals[values.shape[1]][part], codes[:, part], counted)
        for size, parts in totals.items():
            for part, found in enumerate(parts):
                entry, column = np.indices(found.shape)
                yield pd.DataFrame({"size": size, "part": part, "entry": entry.ravel(), "column": column.ravel(), "total": found.ravel()})

    summed = (vectors.select("embedding").mapInPandas(sums, "size int, part int, entry int, column int, total long")
              .groupBy("size", "part", "entry", "column").agg(F.sum("total").alias("total")))
    totals = {size: [np.zeros((len(b), b.shape[1] + 1), dtype=np.int64) for b in books] for size, books in codebooks.items()}
    for size, part, entry, column, total in summed.collect():
        totals[size][part][entry, column] = total
    return {size: [np.where(t[:, :1] > 0, t[:, 1:] // np.maximum(t[:, :1], 1), b) for t, b in zip(totals[size], books)]
            for size, books in codebooks.items()}


def compress_vectors(table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for rows of ``vec_id``, ``embedding`` and ``label``.

    ``code`` has two hex digits for each part, ``error`` is the squared distance between a vector and what its code stands
    for, and ``label_error`` its sum over the rows of one label, null being a label too. Rows whose vector is null or has a
    null or non-finite component are left out. Vectors of different sizes have codebooks of their own, which a table has few
    of. Repeated rows and ids stay, an empty table gives no rows, and other columns are ignored. Codebooks are all that the
    driver gathers: ``entries`` vectors of each size.
    """
    vectors = table.select("vec_id", "label", "embedding").where(usable(F.col("embedding")))
    codebooks = first_codebooks(vectors, parts, entries)
    for _ in range(rounds):
        codebooks = refine(vectors, codebooks)
    digests = {size: codebooks_digest(books) for size, books in codebooks.items()}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, values in _same_size(batches):
            codes, errors = nearest_entries(values, codebooks[values.shape[1]])
            yield pd.DataFrame({"vec_id": block["vec_id"].astype("Int64"), "label": block["label"],
                                "code": [row.tobytes().hex() for row in codes.astype(np.uint8)],
                                "error": errors.sum(axis=1), "codebooks_sha256": digests[values.shape[1]]})

    coded = write_rows(vectors.withColumn("label", F.col("label").cast("string"))
                       .mapInPandas(encode, "vec_id long, label string, code string, error long, codebooks_sha256 string"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    if by_label.count() <= BROADCAST_GROUPS:
        by_label = F.broadcast(by_label)
    by_label = by_label.withColumnRenamed("label", "of_label")
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))
