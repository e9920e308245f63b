"""Declarative data-quality rules compiled to native Spark predicates.

A rule names one boolean check on a row. Rules are grouped by tag so one
catalog can serve several feeds. Every rule is null-safe: a check that cannot be
decided (null input, a user expression returning null) counts as a failure, so
a row is never silently lost between the clean and quarantine outputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One named check.

    kind is one of ``not_null``, ``range`` (inclusive, NaN fails), ``domain``
    (exact text membership), ``like`` (SQL LIKE, ``_`` matches any character)
    or ``sql`` (a free SQL predicate in ``expr``).
    """

    name: str
    column: str
    kind: str
    low: float | None = None
    high: float | None = None
    values: tuple = ()
    pattern: str | None = None
    expr: str | None = None
    tags: tuple[str, ...] = field(default_factory=tuple)

    def predicate(self) -> Column:
        """The rule as a boolean column that is never null."""
        c = F.col(self.column)
        if self.kind == "not_null":
            check = c.isNotNull()
        elif self.kind == "range":
            check = c.isNotNull() & ~F.isnan(c) & c.between(F.lit(self.low), F.lit(self.high))
        elif self.kind == "domain":
            check = c.isNotNull() & c.isin(*self.values)
        elif self.kind == "like":
            check = c.isNotNull() & c.like(self.pattern)
        elif self.kind == "sql":
            check = F.expr(self.expr)
        else:
            raise ValueError(f"unknown rule kind {self.kind!r}")
        return F.coalesce(check, F.lit(False))


def rules_by_tag(catalog: Iterable[Rule], tag: str) -> list[Rule]:
    """The rules of ``catalog`` carrying ``tag``, in catalog order."""
    chosen = [r for r in catalog if tag in r.tags]
    if not chosen:
        raise ValueError(f"no rule carries tag {tag!r}")
    return chosen


def all_pass(rules: Sequence[Rule]) -> Column:
    """True when every rule holds; null rule results count as failures."""
    result = F.lit(True)
    for rule in rules:
        result = result & rule.predicate()
    return result
