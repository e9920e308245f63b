"""Validation, quarantine routing and data-quality metrics.

Validation is a single narrow projection: every rule becomes one native boolean
expression, so the whole check runs inside one code-generated stage with no
shuffle. Clean and quarantined rows partition the input exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.functions.rules import Rule
from sieveline.functions.timeparse import parse_event_time

QUARANTINED = "quarantined"
RULE_RESULTS = "__rule_results"


def parse_times(df: DataFrame, time_columns: Sequence[str]) -> DataFrame:
    """Replace each text time column by its strictly parsed timestamp (null when invalid)."""
    return df.withColumns({c: parse_event_time(c) for c in time_columns})


def with_rule_results(df: DataFrame, rules: Sequence[Rule], flag: str = QUARANTINED) -> DataFrame:
    """Add every rule's result as one boolean array, and ``flag`` when any is false.

    Each rule is evaluated once per row; the flag and any per-rule counts read
    the array, so the rule expressions are never copied into later operators.
    """
    checked = df.withColumn(RULE_RESULTS, F.array(*[r.predicate() for r in rules]))
    return checked.withColumn(flag, F.array_contains(F.col(RULE_RESULTS), False))


def rule_count_columns(rules: Sequence[Rule]) -> list[Column]:
    """Row count and per-rule pass counts read from the rule-result array."""
    return [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(RULE_RESULTS)[i]).alias(r.name) for i, r in enumerate(rules)
    ]


def flag_quarantine(df: DataFrame, rules: Sequence[Rule], flag: str = QUARANTINED) -> DataFrame:
    """Add ``flag``: true when any rule fails (a null rule result is a failure)."""
    return with_rule_results(df, rules, flag).drop(RULE_RESULTS)


def validate(
    df: DataFrame,
    rules: Sequence[Rule],
    time_columns: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    flag: str = QUARANTINED,
) -> DataFrame:
    """Parse times, apply the rules and return every row with the quarantine flag."""
    if columns is not None:
        df = df.select(*columns)
    return flag_quarantine(parse_times(df, time_columns), rules, flag)


def clean_rows(flagged: DataFrame, flag: str = QUARANTINED) -> DataFrame:
    """Rows passing every rule, without the flag."""
    return flagged.where(~F.col(flag)).drop(flag)


def quarantine_rows(flagged: DataFrame, flag: str = QUARANTINED) -> DataFrame:
    """Rows failing any rule, with all their columns but the flag."""
    return flagged.where(F.col(flag)).drop(flag)


def rule_counts(df: DataFrame, rules: Sequence[Rule], feed: str) -> DataFrame:
    """Passed and failed counts per rule in one pass; no row is removed.

    One aggregate with a ``count_if`` per rule (partial aggregation map-side),
    then a narrow unpivot to one row per rule.
    """
    aggs = [F.count_if(r.predicate()).alias(f"p{i}") for i, r in enumerate(rules)]
    totals = df.agg(F.count(F.lit(1)).alias("n"), *aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(r.name).alias("rule"), F.col(f"p{i}").alias("passed"))
                for i, r in enumerate(rules)
            ]
        )
    ).alias("r")
    return totals.select(F.col("n"), stacked).select(
        F.lit(feed).alias("feed"),
        F.col("r.rule").alias("rule"),
        F.col("r.passed").cast("bigint").alias("passed"),
        (F.col("n") - F.col("r.passed")).cast("bigint").alias("failed"),
    )


def rate_by_group(
    flagged: DataFrame,
    groups: Mapping[str, Column],
    flag: str = QUARANTINED,
) -> DataFrame:
    """Row count, flagged count and flagged share per group."""
    return (
        flagged.groupBy(*[c.alias(n) for n, c in groups.items()])
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(flag)).alias("n_quarantined"),
        )
        .withColumn("quarantine_share", F.col("n_quarantined") / F.col("n_rows"))
    )
