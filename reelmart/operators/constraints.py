"""Checks for not-null, unique and foreign key constraints, which Parquet does not enforce.

Each check returns the violating rows, so it can be used either for reporting or to fail a load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join, prefilter_by_keys
from reelmart.operators.reshape import union_all


class ConstraintViolation(ValueError):
    """Raised when rows violate a warehouse constraint. No output from the failed step is published."""


def find_missing_values(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, with that column's name in ``column_name``."""
    null_checks = ", ".join(
        f"IF(`{name}` IS NULL, '{name}', NULL)" for name in required
    )
    incomplete = df.where(" OR ".join(f"`{name}` IS NULL" for name in required))
    return incomplete.selectExpr(
        "*", f"explode(array_compact(array({null_checks}))) AS column_name"
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Return keys of ``df`` that repeat or are already in ``existing``, with ``occurrences``. Nulls compare equal."""
    keys = df.select(*key, F.lit(True).alias("_is_new"))
    if existing is not None:
        keys = keys.union(
            prefilter_by_keys(existing.select(*key), df, key).withColumn(
                "_is_new", F.lit(False)
            )
        )
    key_counts = keys.groupBy(*key).agg(
        F.expr("count(*) AS occurrences"), F.expr("max(_is_new) AS _is_new")
    )
    return key_counts.where("_is_new AND occurrences > 1").drop("_is_new")


def find_orphan_rows(df: DataFrame, parent: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose foreign key is non-null and has no match in ``parent``."""
    non_null = df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
    return lookup_join(non_null, parent.select(*key), key, "left_anti").select(
        *df.columns
    )


class RowRules(NamedTuple):
    """Row-level rules evaluated in a single pass over ``rows``.

    ``faults`` maps each rule's description to its violation condition. ``shown`` lists the columns to report.
    """

    rows: DataFrame
    faults: Mapping[str, Column]
    shown: Sequence[str]

    def findings(self) -> DataFrame:
        failed_rules = F.array_compact(
            F.array(
                *(
                    F.when(condition, F.lit(rule))
                    for rule, condition in self.faults.items()
                )
            )
        )
        invalid_rows = self.rows.where(reduce(or_, self.faults.values()))
        return invalid_rows.select(
            F.explode(failed_rules), F.to_json(F.struct(*self.shown))
        )


def enforce_constraints(checks: Mapping[str, DataFrame], *row_rules: RowRules) -> None:
    """Raise ``ConstraintViolation`` if any of the ``checks`` or ``row_rules`` fail.

    ``checks`` maps each rule's description to its violating rows. All rules run as a single query.
    The error message includes a count and one example for each failed rule.
    """
    rules = [*(rule for rule_set in row_rules for rule in rule_set.faults), *checks]
    if not rules:
        return
    findings = [rule_set.findings() for rule_set in row_rules if rule_set.faults]
    findings += [
        df.select(F.lit(rule), F.to_json(F.struct("*"))) for rule, df in checks.items()
    ]
    violations = union_all(df.toDF("rule", "example") for df in findings)
    # Sorting makes take(1) a single pass; otherwise Spark would scan more and more partitions in successive jobs.
    if violations.select("rule").orderBy("rule").take(1):
        failures = (
            violations.groupBy("rule").agg(F.count("*"), F.min("example")).collect()
        )
        failures.sort(key=lambda failure: rules.index(failure.rule))
        raise ConstraintViolation(
            "; ".join(
                f"{rule}: {count} found, such as {example}"
                for rule, count, example in failures
            )
        )
