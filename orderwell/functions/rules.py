"""Classification rules kept as data and compiled into Spark ``CASE WHEN`` expressions.

A rule book is a small configuration table (``rule_set, priority, match_kind, pattern,
threshold, label``). Within a rule set, the first matching row by priority gives the
label. Rules run JVM-side inside whole-stage code generation; no row ever goes through
Python.

Match kinds:

* ``contains``: case-insensitive, accent-sensitive substring of the value.
* ``like``: the same, with ``%`` standing for any run of characters.
* ``exact``: equal to the untrimmed value.
* ``exact_trimmed``: equal after trimming spaces.
* ``at_least`` / ``above``: number >= / > threshold.
* ``otherwise``: always matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rule books are configuration; a table larger than this is refused rather than
#: compiled into one giant expression.
MAX_RULES = 10_000

MATCH_KINDS = {"contains", "like", "exact", "exact_trimmed", "at_least", "above", "otherwise"}


@dataclass(frozen=True)
class Rule:
    rule_set: str
    priority: int
    match_kind: str
    pattern: str | None
    threshold: Decimal | None
    label: str


def _like_escape(text: str) -> str:
    """Escape LIKE metacharacters other than the ``%`` wildcard that ``like`` rules keep."""
    return text.replace("\\", "\\\\").replace("_", "\\_")


class RuleBook:
    """Ordered rule sets compiled into Column expressions."""

    def __init__(self, rules: list[Rule]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"rule book has {len(rules)} rows; at most {MAX_RULES} are allowed")
        by_set: dict[str, list[Rule]] = {}
        seen: set[tuple[str, int]] = set()
        for r in rules:
            if r.match_kind not in MATCH_KINDS:
                raise ValueError(f"unknown match_kind {r.match_kind!r} in rule set {r.rule_set!r}")
            if (r.rule_set, r.priority) in seen:
                continue  # the table promises that such rows are copies
            seen.add((r.rule_set, r.priority))
            by_set.setdefault(r.rule_set, []).append(r)
        self._sets = {k: sorted(v, key=lambda r: r.priority) for k, v in by_set.items()}

    @classmethod
    def from_dataframe(cls, df: DataFrame) -> "RuleBook":
        """Load a rule table. Its size is checked before the rows reach the driver."""
        rows = (df.select("rule_set", "priority", "match_kind", "pattern", "threshold", "label")
                .limit(MAX_RULES + 1).collect())
        return cls([Rule(r.rule_set, int(r.priority), r.match_kind, r.pattern,
                         r.threshold, r.label) for r in rows])

    @classmethod
    def from_rows(cls, rows) -> "RuleBook":
        return cls([Rule(*r) for r in rows])

    def rules(self, rule_set: str) -> list[Rule]:
        return list(self._sets.get(rule_set, []))

    def __contains__(self, rule_set: str) -> bool:
        return rule_set in self._sets

    @staticmethod
    def condition(rule: Rule, value: Column) -> Column:
        kind = rule.match_kind
        if kind == "contains":
            return F.lower(value).contains(F.lower(F.lit(rule.pattern)))
        if kind == "like":
            return F.lower(value).like("%" + _like_escape(rule.pattern.lower()) + "%")
        if kind == "exact":
            return value == F.lit(rule.pattern)
        if kind == "exact_trimmed":
            return F.trim(value) == F.lit(rule.pattern)
        if kind == "at_least":
            return value >= F.lit(rule.threshold)
        if kind == "above":
            return value > F.lit(rule.threshold)
        return F.lit(True)

    def label(self, rule_set: str, value: Column | str, default: Column | str | None = None) -> Column:
        """First matching label of ``rule_set`` for ``value``, else ``default``."""
        value = F.col(value) if isinstance(value, str) else value
        if default is None or isinstance(default, str):
            default = F.lit(default).cast("string")
        expr = None
        for rule in self.rules(rule_set):
            cond = self.condition(rule, value)
            expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
            if rule.match_kind == "otherwise":
                return expr
        return default if expr is None else expr.otherwise(default)

    def matches(self, rule_set: str, value: Column | str) -> Column:
        """True when any rule of the set matches (for flag rule sets); NULL input gives false."""
        value = F.col(value) if isinstance(value, str) else value
        cond = F.lit(False)
        for rule in self.rules(rule_set):
            cond = cond | F.coalesce(self.condition(rule, value), F.lit(False))
        return cond
