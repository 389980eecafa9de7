"""Data quality checks. Each check computes one metric and passes if the value is within its bounds.

All checks on a table are evaluated in a single aggregation, so adding a check does not add a scan.
Only uniqueness checks need a separate pass, over the key columns.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from playledger.functions.rows import explode_records

# Inclusive lower and upper bounds; None means unbounded on that side.
Bounds = tuple[float | None, float | None]


class DataQualityError(Exception):
    """Raised to fail a job when any data quality check fails."""

    def __init__(self, failed_names: Sequence[str]):
        super().__init__(f"failed checks: {', '.join(failed_names)}")
        self.failed = list(failed_names)


@dataclass(frozen=True)
class Check:
    """A named expectation on a table, created by the factory functions below.

    Exactly one of these fields defines the observed value: ``metric`` (an aggregate expression),
    ``offends`` (a predicate matching invalid rows) or ``key`` (columns that must be unique together).
    """

    name: str
    band: Bounds = (0, 0)
    metric: Column | None = None
    offends: Column | None = None
    key: Sequence[str] = ()
    null_passes: bool = False
    column: str | None = None

    def observed(self, df: DataFrame) -> Column:
        """Return an expression that aggregates ``df`` to the observed value."""
        if self.key:
            return self._shared_keys(df).agg(zeroifnull(F.sum("count"))).scalar()
        return self.metric if self.offends is None else count_if(self.offends)

    def passes(self, observed: Column) -> Column:
        """Return whether the observed value passes the check. The result is never null."""
        lower, upper = self.band
        in_bounds = lit(True)
        if lower is not None:
            in_bounds &= observed >= lower
        if upper is not None:
            in_bounds &= observed <= upper
        return when(observed.isNull(), self.null_passes).otherwise(in_bounds)

    def offending_rows(self, df: DataFrame) -> DataFrame | None:
        """Return the rows that violate the check, or None for a table-level check."""
        if self.key:
            key = struct(*self.key)
            duplicate_keys = self._shared_keys(df).select(key.alias("_key"))
            return (
                df.withColumn("_key", key)
                .join(duplicate_keys, "_key", "left_semi")
                .drop("_key")
            )
        return None if self.offends is None else df.filter(self.offends)

    def _shared_keys(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).count().filter(col("count") > 1)


def expect_no_rows_where(
    name: str, condition: Column, column: str | None = None
) -> Check:
    """Expect no rows to match the condition. Rows where it evaluates to null are not violations."""
    return Check(name, offends=condition, column=column)


def not_null(name: str, column: str) -> Check:
    """Expect the column to contain no nulls."""
    return expect_no_rows_where(name, col(column).isNull(), column)


def accepted_values(name: str, column: str, values: Sequence) -> Check:
    """Expect every non-null value to be in ``values``."""
    return expect_no_rows_where(name, ~col(column).isin(*values), column)


def unique(name: str, *key_cols: str) -> Check:
    """Expect the key to be unique. Every row with a duplicated key counts as a violation."""
    return Check(name, key=key_cols, column=",".join(key_cols))


def expect_metric_between(
    name: str, metric: Column, bounds: Bounds, null_passes: bool = False
) -> Check:
    """Expect an aggregate metric to be within ``bounds``."""
    return Check(name, bounds, metric=metric, null_passes=null_passes)


def expect_metric_close_to(
    name: str, metric: Column, expected: float, tolerance: float = 0.001
) -> Check:
    """Expect an aggregate metric to be within an absolute tolerance of ``expected``."""
    return expect_metric_between(
        name, metric, (expected - tolerance, expected + tolerance)
    )


def row_count(name: str, bounds: Bounds) -> Check:
    """Expect the row count to be within ``bounds``."""
    return expect_metric_between(name, count("*"), bounds)


def not_empty() -> Check:
    """Expect at least one row."""
    return row_count("not_empty", (1, None))


def expect_column_count(name: str, df: DataFrame, expected: int) -> Check:
    """Expect ``df`` to have exactly ``expected`` columns."""
    return expect_metric_between(name, lit(len(df.columns)), (expected, expected))


def expect_date_coverage(
    name: str, column: str, starts_by: date, reaches: date
) -> Check:
    """Expect the date range to span ``starts_by`` through ``reaches``. The observed value is 1 if it does not."""
    is_incomplete = (F.min(column) > starts_by) | (F.max(column) < reaches)
    return expect_metric_between(name, when(is_incomplete, 1).otherwise(0), (0, 0))


def count_missing_values(column: str, required: Iterable[str]) -> Column:
    """Return an aggregate expression counting the required values that are missing from the column."""
    return sum(
        ((count_if(col(column) == value) == 0).cast("int") for value in required),
        lit(0),
    )


@dataclass(frozen=True)
class Suite:
    """A table and the checks to run against it."""

    table_name: str
    rows: DataFrame
    checks: Sequence[Check]

    def report(self) -> DataFrame:
        """Return one result row per check, including both passed and failed checks."""
        aliases = [f"observed_{index}" for index in range(len(self.checks))]
        aggregate_checks = {
            alias: check for alias, check in zip(aliases, self.checks) if not check.key
        }
        uniqueness_checks = {
            alias: check for alias, check in zip(aliases, self.checks) if check.key
        }
        observations = self.rows.agg(
            count("*").alias("row_count"),
            *(
                check.observed(self.rows).alias(alias)
                for alias, check in aggregate_checks.items()
            ),
        ).withColumns(
            {
                alias: check.observed(self.rows)
                for alias, check in uniqueness_checks.items()
            }
        )
        records = (
            {
                "table_name": self.table_name,
                "column_name": lit(check.column).cast("string"),
                "check_name": check.name,
                "observed": col(alias).cast("double"),
                "low": lit(check.band[0]).cast("double"),
                "high": lit(check.band[1]).cast("double"),
                "passed": check.passes(col(alias)),
            }
            for alias, check in zip(aliases, self.checks)
        )
        return observations.select(explode_records(records), "row_count")

    def offending_rows(self) -> DataFrame:
        """Return the rows that violate row-level checks, once per violated check, labelled with ``check_name``."""
        violations = (
            (check.name, check.offending_rows(self.rows)) for check in self.checks
        )
        labelled = (
            df.select(lit(name).alias("check_name"), "*")
            for name, df in violations
            if df is not None
        )
        return reduce(
            DataFrame.union,
            labelled,
            self.rows.select(lit("").alias("check_name"), "*").limit(0),
        )


def run_suites(suites: Iterable[Suite]) -> DataFrame:
    """Union the reports of all suites."""
    return reduce(DataFrame.union, (suite.report() for suite in suites))


def failed_checks(report: DataFrame) -> list[str]:
    """Return the names of the failed checks. A report has one row per check, so it is safe to collect."""
    qualified_name = concat_ws(".", "table_name", "column_name", "check_name")
    return sorted(
        row[0] for row in report.filter(~col("passed")).select(qualified_name).collect()
    )


def assert_passed(report: DataFrame) -> None:
    """Raise ``DataQualityError`` unless every check in the report passed."""
    if failed_names := failed_checks(report):
        raise DataQualityError(failed_names)


def summarize_by_table(report: DataFrame) -> DataFrame:
    """Return one row per table with its failed checks and the overall pass/fail status of the run."""
    is_failed = ~col("passed")
    failed_names = sort_array(collect_list(when(is_failed, col("check_name"))))
    return (
        report.groupBy("table_name")
        .agg(
            count("*").alias("checks"),
            count_if(is_failed).alias("failed"),
            array_join(failed_names, ",").alias("failed_checks"),
        )
        .withColumn("run_passed", report.agg(bool_and("passed")).scalar())
    )
