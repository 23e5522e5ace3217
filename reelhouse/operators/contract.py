"""Data contracts checked at the ingestion boundary.

A contract names the expected columns and the row rules they must satisfy.
Rule failures are reported in one shape, ``(row_key, column, check, value)``,
and counted in one pass, so that every failure is known before anything is
written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILURE_COLUMNS = ["row_key", "column", "check", "value"]


@dataclass(frozen=True)
class Contract:
    """Expected columns and row rules of a landed table.

    ``coercions`` maps a column to a function giving its typed value; rules on
    that column see the typed value.  ``coerce_checked`` columns also fail a
    ``coerce`` rule when text is present but cannot be typed.
    """

    columns: Sequence[str]
    key: str
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    domains: dict = field(default_factory=dict)
    ranges: dict = field(default_factory=dict)
    coercions: dict = field(default_factory=dict)

    def typed(self, column: str) -> Column:
        fn: Callable | None = self.coercions.get(column)
        return fn(F.col(column)) if fn else F.col(column)

    def rules(self) -> list[tuple[str, str]]:
        """All ``(column, check)`` rules in reporting order."""
        out = [(c, "not_null") for c in self.not_null]
        out += [(c, "unique") for c in self.unique]
        out += [(c, "isin") for c in self.domains]
        out += [(c, "in_range") for c in self.ranges]
        out += [(c, "coerce") for c in self.coercions]
        return out

    def row_rule_failures(self) -> dict[tuple[str, str], Column]:
        """Per-row failure predicates of every rule except uniqueness."""
        preds: dict[tuple[str, str], Column] = {}
        for c in self.not_null:
            preds[(c, "not_null")] = self.typed(c).isNull()
        for c, values in self.domains.items():
            v = self.typed(c)
            preds[(c, "isin")] = v.isNotNull() & ~v.isin(list(values))
        for c, (lo, hi) in self.ranges.items():
            v = self.typed(c)
            preds[(c, "in_range")] = v.isNotNull() & ((v < lo) | (v > hi))
        for c in self.coercions:
            preds[(c, "coerce")] = F.col(c).isNotNull() & self.typed(c).isNull()
        return preds


def column_drift(header: Column, expected: Sequence[str]) -> Column:
    """Array of ``(column, problem)`` structs comparing a header array with the contract.

    Names compare exactly; order is free.
    """
    want = F.array(*[F.lit(c) for c in expected])
    unexpected = F.transform(F.array_distinct(F.array_except(header, want)),
                             lambda c: F.struct(c.alias("column"), F.lit("unexpected").alias("problem")))
    missing = F.transform(F.array_except(want, header),
                          lambda c: F.struct(c.alias("column"), F.lit("missing").alias("problem")))
    return F.concat(unexpected, missing)


def coerce(df: DataFrame, contract: Contract) -> DataFrame:
    """Replace coerced columns by their typed values."""
    return df.select(*[contract.typed(c).alias(c) if c in contract.coercions else F.col(c) for c in df.columns])


def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` held by two or more rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(column)
    )


def not_null_failures(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per row and required column whose (typed) value is null."""
    checks = F.array(*[
        F.when(contract.typed(c).isNull(), F.lit(c)) for c in contract.not_null
    ])
    return (
        df.select(F.col(contract.key).alias("row_key"), F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("column"))
        .select("row_key", "column", F.lit("not_null").alias("check"), F.lit(None).cast("string").alias("value"))
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Every row whose non-null ``column`` value is shared with another row."""
    dups = duplicate_keys(df, column)
    return (
        df.select(column).join(dups, column, "left_semi")
        .select(F.col(column).alias("row_key"), F.lit(column).alias("column"),
                F.lit("unique").alias("check"), F.col(column).cast("string").alias("value"))
    )


def domain_failures(df: DataFrame, contract: Contract, column: str) -> DataFrame:
    """Rows whose non-null value lies outside the column's accepted values."""
    values = contract.domains[column]
    v = contract.typed(column)
    return (
        df.where(v.isNotNull() & ~v.isin(list(values)))
        .select(F.col(contract.key).alias("row_key"), F.lit(column).alias("column"),
                F.lit("isin").alias("check"), v.cast("string").alias("value"))
    )


def range_failures(df: DataFrame, contract: Contract, column: str) -> DataFrame:
    """Rows whose non-null typed value lies outside the inclusive range."""
    lo, hi = contract.ranges[column]
    v = contract.typed(column)
    return (
        df.where(v.isNotNull() & ((v < lo) | (v > hi)))
        .select(F.col(contract.key).alias("row_key"), F.lit(column).alias("column"),
                F.lit("in_range").alias("check"), v.cast("string").alias("value"))
    )


def failure_report(df: DataFrame, contract: Contract) -> DataFrame:
    """``(column, check, n_failures)`` for every rule, zeros included, in rule order.

    Row rules are counted in a single aggregate; uniqueness needs its own
    grouping (rows in repeated groups) and is added as one more row per column.
    """
    order = {rule: i for i, rule in enumerate(contract.rules())}
    preds = contract.row_rule_failures()
    row_counts = df.agg(*[
        F.count_if(p).alias(f"{c}:{chk}") for (c, chk), p in preds.items()
    ])
    entries = [
        F.struct(F.lit(order[(c, chk)]).alias("_ord"), F.lit(c).alias("column"), F.lit(chk).alias("check"),
                 F.col(f"`{c}:{chk}`").cast("bigint").alias("n_failures"))
        for (c, chk) in preds
    ]
    report = row_counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
    for c in contract.unique:
        dup_rows = (
            df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_failures"))
            .select(F.lit(order[(c, "unique")]).alias("_ord"), F.lit(c).alias("column"),
                    F.lit("unique").alias("check"), "n_failures")
        )
        report = report.unionByName(dup_rows)
    return report.orderBy("_ord").drop("_ord")


def label_failures(df: DataFrame, contract: Contract) -> DataFrame:
    """Every input row with ``failed_rules`` (sorted ``column:check`` names) and ``valid``.

    Uniqueness is resolved with a left join against the repeated keys, so every
    row of a repeated group is labelled.
    """
    preds = contract.row_rule_failures()
    labelled = df
    flags = []
    for c in contract.unique:
        flag = f"_dup_{c}"
        dups = duplicate_keys(df, c).select(F.col(c).alias(f"_dupkey_{c}"), F.lit(True).alias(flag))
        labelled = labelled.join(dups, F.col(c) == F.col(f"_dupkey_{c}"), "left").drop(f"_dupkey_{c}")
        flags.append((c, flag))
    reasons = [F.when(p, F.lit(f"{c}:{chk}")) for (c, chk), p in preds.items()]
    reasons += [F.when(F.col(flag).isNotNull(), F.lit(f"{c}:unique")) for c, flag in flags]
    failed = F.array_sort(F.array_distinct(F.filter(F.array(*reasons), lambda x: x.isNotNull())))
    return labelled.select(*[F.col(c) for c in df.columns], failed.alias("failed_rules")).withColumn(
        "valid", F.size("failed_rules") == 0)
