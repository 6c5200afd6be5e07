"""Declared data tests: each check returns its failures; empty means pass.

Checks are declared as :class:`Check` values and evaluated together by
:func:`quality_report`, which returns one row per check with its failure
count and status.  Row checks on the same frame (not-null, expression) are
counted in one aggregation pass over that frame; key checks (unique,
accepted values, relationships) are one aggregation or anti-join each.

Where the frames are about to be written as tables anyway,
:class:`CheckedWriter` counts the row checks during the write, and the report
then reads the tables for key checks only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

ERROR = "error"
WARN = "warn"
ROW_KINDS = ("not_null", "expression")


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def unique_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL values held by more than one row, with their counts."""
    keyed = df
    for c in columns:
        keyed = keyed.filter(F.col(c).isNotNull())
    counts = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


def accepted_values_failures(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values``, with their counts."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("copies"))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, field_: str) -> DataFrame:
    """Non-NULL child values with no equal parent value, with their row counts."""
    keys = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("copies"))
    parents = parent.select(F.col(field_).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return keys.join(parents, on=column, how="left_anti")


def expression_failures(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))


@dataclass(frozen=True)
class Check:
    """One declared test over a named frame.

    ``kind`` is not_null, unique, accepted_values, relationships or
    expression; ``target`` is the frame name, ``column`` the tested column
    (or the expression's label).
    """

    kind: str
    target: str
    column: str
    severity: str = ERROR
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None
    predicate: str | None = None
    name: str | None = None

    @property
    def test_name(self) -> str:
        return self.name or f"{self.kind}:{self.target}.{self.column}"

    @property
    def row_failures(self) -> Column:
        """Number of failing rows, for the checks that look at one row at a time."""
        failing = F.col(self.column).isNull() if self.kind == "not_null" else ~F.coalesce(F.expr(self.predicate), F.lit(True))
        return F.count_if(failing).cast("bigint")


class CheckedWriter:
    """Writes tables with ``write(df, name)`` and counts the failures of their row checks on the way.

    ``failures`` holds the counts by test name.  A table whose write reported no
    counts is left out, so that a report reads it instead.
    """

    def __init__(self, checks: Sequence[Check], write: Callable[[DataFrame, str], DataFrame]) -> None:
        self.checks = [c for c in checks if c.kind in ROW_KINDS]
        self.write = write
        self.failures: dict[str, int] = {}

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        own = [c for c in self.checks if c.target == name]
        if not own:
            return self.write(df, name)
        seen = Observation()
        stored = self.write(df.observe(seen, *[c.row_failures.alias(f"c{i}") for i, c in enumerate(own)]), name)
        counts = seen.get
        self.failures |= {c.test_name: counts[f"c{i}"] for i, c in enumerate(own) if f"c{i}" in counts}
        return stored


def _count_failures(check: Check, frames: Mapping[str, DataFrame]) -> DataFrame:
    df = frames[check.target]
    if check.kind == "unique":
        fails = unique_failures(df, [check.column])
    elif check.kind == "accepted_values":
        fails = accepted_values_failures(df, check.column, check.values)
    elif check.kind == "relationships":
        fails = relationship_failures(df, check.column, frames[check.parent], check.parent_field)
    else:
        raise ValueError(check.kind)
    return fails.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(check.test_name).alias("test"), F.lit(check.severity).alias("severity"), "failures"
    )


def _row_checks(target: str, checks: list[Check], frames: Mapping[str, DataFrame]) -> DataFrame:
    """Count every not-null and expression check on one frame in a single pass."""
    row = frames[target].agg(*[c.row_failures.alias(f"c{i}") for i, c in enumerate(checks)])
    stack = ", ".join(f"'{c.test_name}', '{c.severity}', c{i}" for i, c in enumerate(checks))
    return row.select(F.expr(f"stack({len(checks)}, {stack}) as (test, severity, failures)"))


def _known(checks: Sequence[Check], failures: Mapping[str, int], spark: SparkSession) -> DataFrame:
    """Report rows of checks whose failures are counted already."""
    rows = [F.struct(F.lit(c.test_name).alias("test"), F.lit(c.severity).alias("severity"), F.lit(failures[c.test_name]).cast("bigint").alias("failures")) for c in checks]
    return spark.range(1).select(F.inline(F.array(*rows)))


def quality_report(checks: Sequence[Check], frames: Mapping[str, DataFrame], counted: Mapping[str, int] | None = None) -> DataFrame:
    """One row per check: test, severity, failures, status ('pass' or the severity).

    ``counted`` gives failures that are known by test name, as from :class:`CheckedWriter`.
    """
    counted = counted or {}
    known = [c for c in checks if c.test_name in counted]
    checks = [c for c in checks if c.test_name not in counted]
    parts = [_known(known, counted, frames[known[0].target].sparkSession)] if known else []
    by_target: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ROW_KINDS:
            by_target.setdefault(c.target, []).append(c)
    for target, group in by_target.items():
        parts.append(_row_checks(target, group, frames))
    for c in checks:
        if c.kind not in ROW_KINDS:
            parts.append(_count_failures(c, frames))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "test",
        "severity",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")).alias("status"),
    )


@dataclass
class GateResult:
    """Outcome of a quality gate: the report rows and whether an error failed."""

    rows: list = field(default_factory=list)

    @property
    def failed_errors(self) -> list:
        return [r for r in self.rows if r["status"] == ERROR]

    @property
    def passed(self) -> bool:
        return not self.failed_errors


class QualityGateError(RuntimeError):
    """Raised when an error-severity test fails, stopping later outputs."""


def enforce(report: DataFrame) -> GateResult:
    """Collect the (small, one row per test) report and stop on any failed error test."""
    result = GateResult(rows=[r.asDict() for r in report.collect()])
    if not result.passed:
        names = ", ".join(r["test"] for r in result.failed_errors)
        raise QualityGateError(f"data tests failed: {names}")
    return result
