"""Approximate salary quantiles per roster.

``percentile_approx`` keeps a mergeable Greenwald-Khanna summary, so each map task
summarises its share of a roster and only the summaries are shuffled; the answer is always
one of the input values.  With ``accuracy`` A the rank error is at most n / A.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payframe.session import Scratch

# Quartiles and the 90th percentile.
DEFAULT_PROBABILITIES = (0.25, 0.5, 0.75, 0.9)
# Rank error of at most n / 10000, well inside a 1 % allowance.
DEFAULT_ACCURACY = 10000


def roster_quantiles(
    entries: DataFrame,
    probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row per (roster_id, p) for rosters with at least one salary."""
    probs = [float(p) for p in probabilities]
    per_roster = (
        entries.where(F.col("salary").isNotNull())
        .groupBy("roster_id")
        .agg(
            F.count("salary").alias("n_salaries"),
            F.percentile_approx("salary", probs, accuracy).alias("_q"),
        )
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("q"))
    return per_roster.select("roster_id", "n_salaries", F.explode(pairs).alias("_pq")).select(
        "roster_id",
        F.col("_pq.p").alias("p"),
        "n_salaries",
        F.col("_pq.q").alias("quantile"),
    )


def median_split(entries: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Label each salary 'upper' (>= the roster's estimated median) or 'lower'.

    The per-roster medians are written first and joined back on roster_id: broadcast when
    they are few, otherwise with an oversized roster's partition split by adaptive execution.
    """
    with_salary = entries.where(F.col("salary").isNotNull())
    medians = with_salary.groupBy("roster_id").agg(
        F.percentile_approx("salary", 0.5, accuracy).alias("_median")
    )
    medians = Scratch(entries.sparkSession, "medians").save(medians)
    side = F.when(F.col("salary") >= F.col("_median"), F.lit("upper")).otherwise(F.lit("lower"))
    return with_salary.join(medians, on="roster_id", how="inner").select(
        "entry_id", "roster_id", "salary", side.alias("side")
    )
