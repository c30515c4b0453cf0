"""Salary summaries: counts, exact totals, means and extremes.

Every aggregate here is algebraic (count, decimal sum, min, max), so Spark computes a
partial result in each map task and shuffles one row per group per task: a roster holding
a large share of all rows costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payframe.functions.numeric import mean_of, sum_parts, total_of

SUMMARY_COLUMNS = ["n_entries", "n_salaries", "total", "mean", "min_salary", "max_salary"]


def summary_aggregates(salary: str = "salary") -> list[Column]:
    """Aggregates of one summary row: entries, salaries, exact total, mean, min, max.

    ``total`` is the exact sum (0 when there are no salaries) and ``mean`` the exact sum
    divided by the salary count (NULL when there are none), each rounded once to double.
    """
    s = F.col(salary)
    parts = sum_parts(s)
    n_salaries = F.count(s)
    return [
        F.count(F.lit(1)).alias("n_entries"),
        n_salaries.alias("n_salaries"),
        total_of(parts).alias("total"),
        mean_of(parts, n_salaries).alias("mean"),
        F.min(s).alias("min_salary"),
        F.max(s).alias("max_salary"),
    ]


def salary_summary(entries: DataFrame, by: Sequence[str] = ("roster_id",)) -> DataFrame:
    """One summary row per group (or exactly one row overall when ``by`` is empty)."""
    by = list(by)
    if by:
        return entries.groupBy(*by).agg(*summary_aggregates())
    return entries.agg(*summary_aggregates())


def group_mean(entries: DataFrame, by: Sequence[str] = ("roster_id",), name: str = "mean") -> DataFrame:
    """Mean salary per group from the exact total, as (by..., name)."""
    s = F.col("salary")
    return entries.groupBy(*by).agg(mean_of(sum_parts(s), F.count(s)).alias(name))


def global_mean(entries: DataFrame, name: str = "mean") -> DataFrame:
    """The overall mean salary as a one-row frame."""
    s = F.col("salary")
    return entries.agg(mean_of(sum_parts(s), F.count(s)).alias(name))


def count_at_most(entries: DataFrame, value: float, by: Sequence[str] = ("roster_id",)) -> DataFrame:
    """Per group, how many salaries are <= value: the 0-based insertion point of value."""
    return entries.groupBy(*by).agg(
        F.count_if(F.col("salary") <= F.lit(value)).cast("bigint").alias("n_at_most")
    )


def count_at_least(entries: DataFrame, threshold: float, by: Sequence[str] = ("roster_id",)) -> DataFrame:
    """Per group, the number of entries and of salaries >= threshold (inclusive)."""
    return entries.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("salary") >= F.lit(threshold)).cast("bigint").alias("n_at_least"),
    )


def extremes(entries: DataFrame, by: Sequence[str] = ("roster_id",)) -> DataFrame:
    """Largest and smallest non-NULL salary per group."""
    return entries.groupBy(*by).agg(
        F.max("salary").alias("max_salary"), F.min("salary").alias("min_salary")
    )
