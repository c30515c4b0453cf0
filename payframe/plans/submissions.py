"""Jobs about how pay submissions come in: bursts of corrections, reach, and pay by channel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.functions.numeric import sum_parts, total_of
from payframe.operators.pay import payroll
from payframe.plans.pay import parsed, valid_submissions
from payframe.session import scratch_path
from payframe.sources.tables import read_table, write_and_reload

#: Submissions of an employee more than this far apart belong to different sessions.
SESSION_GAP = dt.timedelta(days=7)
#: Base-2 logarithm of a sketch's registers: a standard error of about 1.6 % in 4 kB or less.
SKETCH_BITS = 12


def submission_sessions(spark: SparkSession, data_dir: str, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Bursts of submissions by one employee, with how many were invalid and how the burst ended.

    Submissions without an employee are left out.
    """
    rows = parsed(spark, data_dir).where("emp_id is not null").select("submission_id", "emp_id", "submitted_at", "is_valid")
    session = F.session_window("submitted_at", f"{int(gap.total_seconds())} seconds")
    last = F.max(F.struct("submitted_at", "submission_id", "is_valid"))
    return rows.dropDuplicates(["submission_id"]).groupBy("emp_id", session.alias("session")).agg(
        F.count(F.lit(1)).alias("n_submissions"), F.count_if(~F.col("is_valid")).alias("n_invalid"), last.alias("last")
    ).select(
        "emp_id",
        F.col("session.start").alias("started_at"),
        F.col("last.submitted_at").alias("ended_at"),
        "n_submissions",
        "n_invalid",
        F.col("last.is_valid").alias("ended_valid"),
    )


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees and their exact total pay by channel and month of the submission in force.

    A NULL channel or month stands for all of them, so the row with both NULL is the whole payroll.
    """
    table = payroll(valid_submissions(spark, data_dir), extra=["channel"])
    month = F.trunc("submitted_at", "month").alias("month")
    sums = table.select("channel", month, "net_monthly_pay").cube("channel", "month").agg(
        F.count(F.lit(1)).alias("n_employees"), *[part.alias(name) for name, part in sum_parts("net_monthly_pay").items()]
    )
    total = total_of({name: F.col(name) for name in sum_parts("net_monthly_pay")})
    return sums.select("channel", "month", "n_employees", total.alias("net_monthly_pay"))


def employees_by_period(spark: SparkSession, data_dir: str, sketches: str | None = None) -> DataFrame:
    """Estimated number of different employees who submitted in each week, month and year.

    One sketch per day is written to ``sketches``; longer periods merge the days' sketches
    and never read the submissions again.
    """
    rows = read_table(spark, data_dir, "pay_submissions").where("emp_id is not null")
    days = rows.groupBy(F.to_date("submitted_at").alias("day")).agg(F.hll_sketch_agg("emp_id", SKETCH_BITS).alias("sketch"))
    days = write_and_reload(days, sketches or scratch_path(spark, "employee-sketches"))
    periods = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("period"), F.trunc("day", kind).alias("starts_on")) for kind in ("week", "month", "year")
    ]))
    merged = days.select("sketch", periods.alias("p")).groupBy("p").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("p.*", F.hll_sketch_estimate("sketch").alias("n_employees"))
