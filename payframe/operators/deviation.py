"""How far each salary sits from a mean, as a direction and a rounded percentage.

The deviation is asymmetric on purpose: above (or at) the mean the divisor is the mean,
below it the divisor is the salary, so 75 against a mean of 120.83 is 61 % below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payframe.functions.numeric import round_half_up, safe_ratio
from payframe.operators.stats import global_mean, group_mean
from payframe.session import Scratch


def direction(salary: Column, mean: Column) -> Column:
    """'above' when salary >= mean, 'below' when less, NULL when either is NULL."""
    return F.when(salary >= mean, F.lit("above")).when(salary < mean, F.lit("below"))


def deviation_pct(salary: Column, mean: Column) -> Column:
    """Rounded percent distance from the mean; NULL on a zero divisor or a non-finite result."""
    above = (safe_ratio(salary, mean) - F.lit(1.0)) * F.lit(100.0)
    below = (safe_ratio(mean, salary) - F.lit(1.0)) * F.lit(100.0)
    raw = F.when(salary >= mean, above).when(salary < mean, below)
    return round_half_up(raw)


def with_deviation(df: DataFrame, mean_col: str) -> DataFrame:
    s, m = F.col("salary"), F.col(mean_col)
    return df.withColumn("direction", direction(s, m)).withColumn("deviation_pct", deviation_pct(s, m))


def deviation_from_group_mean(
    entries: DataFrame, by: Sequence[str] = ("roster_id",), mean_col: str = "roster_mean"
) -> DataFrame:
    """Attach each group's mean and the deviation of every row from it.

    The per-group means are written first and joined back on the group key.  Spark
    broadcasts them when they are few; otherwise the join shuffles on the key, and as its
    inputs are plain shuffles, adaptive execution splits an oversized group's partition.
    """
    means = Scratch(entries.sparkSession, "group-means").save(group_mean(entries, by, mean_col))
    return with_deviation(entries.join(means, on=list(by), how="left"), mean_col)


def deviation_from_overall_mean(entries: DataFrame, mean_col: str = "mean") -> DataFrame:
    """Attach the overall mean (a one-row frame, broadcast) and each row's deviation."""
    return with_deviation(entries.crossJoin(F.broadcast(global_mean(entries, mean_col))), mean_col)
