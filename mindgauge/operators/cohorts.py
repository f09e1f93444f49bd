"""Study membership: cohort filters, completion status, school groups and exclusions."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from mindgauge.functions.numeric import finite_or_null, strict_sum
from mindgauge.operators.occasions import SERIES_KEY

_CONDITION_TABLES = ("participants", "projects", "games")
_PROGRESS_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Condition:
    """A filter requiring a table's field to be in `values` or to contain a match of `pattern`."""

    table: str
    field: str
    values: Sequence | None = None
    pattern: str | None = None

    def __post_init__(self):
        if self.table not in _CONDITION_TABLES:
            raise ValueError(
                f"conditions apply to {_CONDITION_TABLES}, not to {self.table!r}"
            )
        if (self.values is None) == (self.pattern is None):
            raise ValueError(
                f"the condition on {self.field} needs either values or a pattern"
            )
        if isinstance(self.values, str):
            raise ValueError(f"the values of {self.field} must be a list, not one text")

    def holds(self) -> Column:
        """Return the condition as a predicate. Null values never match."""
        field = col(self.field)
        return (
            field.rlike(self.pattern)
            if self.values is None
            else field.isin(list(self.values))
        )


@dataclass(frozen=True)
class Cohort:
    """A study's name and the conditions that its records must all meet."""

    name: str
    conditions: Sequence[Condition] = ()


def filter_cohort(df: DataFrame, table: str, cohorts: Sequence[Cohort]) -> DataFrame:
    """Return each row of `table` once per matching cohort, with the cohort name in `study`."""
    conds_by_cohort = {
        c.name: [cond for cond in c.conditions if cond.table == table] for c in cohorts
    }
    # A regex would block pushdown of the whole predicate, so filter on the value lists first.
    pushdown_filters = [
        _combine_conditions([cond for cond in conds if cond.pattern is None])
        for conds in conds_by_cohort.values()
    ]
    studies = array(
        *[
            when(_combine_conditions(conds), name)
            for name, conds in conds_by_cohort.items()
        ]
    )
    return (
        df.where(reduce(operator.or_, pushdown_filters))
        .withColumn("study", explode(studies))
        .where("study IS NOT NULL")
    )


def battery_progress(progress: DataFrame, projects: Sequence[str]) -> DataFrame:
    """Sum each user's progress over the named projects. Supports streaming DataFrames.

    `is_completed` requires a total of exactly 100 percent times the number of projects, so extra
    enrolments, missing enrolments and unknown progress all fail the check.
    """
    deviation = F.abs(col("total_progress") - 100 * len(projects))
    return (
        progress.where(col("project_name").isin(list(projects)))
        .groupBy("user_id")
        .agg(
            count("*").alias("n_enrolments"),
            strict_sum(finite_or_null("project_progress")).alias("total_progress"),
        )
        .withColumn(
            "is_completed", coalesce(deviation <= _PROGRESS_TOLERANCE, lit(False))
        )
    )


def completed_users(progress: DataFrame, projects: Sequence[str]) -> DataFrame:
    """Return the users who completed all the named projects, with their enrolment counts."""
    completed_df = battery_progress(progress, projects).where("is_completed")
    return completed_df.select("user_id", "n_enrolments")


def attach_school_group(
    df: DataFrame, users: DataFrame, main_schools: Sequence[str]
) -> DataFrame:
    """Add `school_group`: 'main', 'other', or null where the user or the school is unknown."""
    is_main = col("school").isin(list(main_schools))
    group = when(is_main, "main").when(col("school").isNotNull(), "other")
    return df.join(
        users.select("user_id", group.alias("school_group")), "user_id", "left"
    )


def attach_cohorts(df: DataFrame) -> DataFrame:
    """Explode each row into one with `cohort` 'whole' and one for its `school_group`, if set."""
    cohorts = array(lit("whole"), "school_group")
    return df.withColumn("cohort", explode(cohorts)).where("cohort IS NOT NULL")


def apply_exclusions(
    df: DataFrame,
    series: DataFrame | None = None,
    users: DataFrame | None = None,
    keep_series: bool = False,
) -> DataFrame:
    """Exclude the given `users` and `series`. With `keep_series`, `series` is an allowlist."""
    if series is not None:
        df = df.join(series, SERIES_KEY, "left_semi" if keep_series else "left_anti")
    if users is not None:
        df = df.join(users, "user_id", "left_anti")
    return df


def _combine_conditions(conditions: Sequence[Condition]) -> Column:
    return reduce(
        operator.and_, [condition.holds() for condition in conditions], lit(True)
    )
