"""Jobs that look back: rosters and payrolls as they stood at given moments.

Salaries of a position are its entry's own and those of its revisions, each in force from
its ``recorded_at`` on.  All jobs pick the latest row with ``max`` over a struct, which
combines map-side and gives the same answer when a row was delivered more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.functions.numeric import sum_parts, total_of
from payframe.operators.cleaning import clean_salary
from payframe.operators.pay import TAX_RATE, gross_monthly_pay, with_net_pay
from payframe.plans.pay import payroll_table, valid_submissions
from payframe.sources.tables import read_table

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
PAYROLL_YEAR = 2026


def positions_at(spark: SparkSession, data_dir: str, moment: dt.datetime | None = None) -> DataFrame:
    """Every position recorded up to ``moment`` with the salary then in force; all of them without one.

    A NULL salary leaves the earlier one in force.  At equal times the newest revision
    counts, and any revision comes before the entry's own salary.
    """
    entries = read_table(spark, data_dir, "roster_entries").select(
        "entry_id",
        F.struct("roster_id", "seq", "emp_id").alias("position"),
        "recorded_at",
        F.lit(None).cast("bigint").alias("revision_id"),
        "salary",
    )
    revisions = read_table(spark, data_dir, "salary_revisions").select(
        "entry_id", "recorded_at", "revision_id", "salary"
    )
    recorded = clean_salary(entries.unionByName(revisions, allowMissingColumns=True))
    if moment is not None:
        recorded = recorded.where(F.col("recorded_at") <= F.lit(moment))
    # In Spark's order of structs a NULL revision_id, the entry's own, comes before any other.
    in_force = F.when(F.col("salary").isNotNull(), F.struct("recorded_at", "revision_id", "salary"))
    latest = recorded.groupBy("entry_id").agg(F.max("position").alias("position"), F.max(in_force).alias("latest"))
    return latest.where(F.col("position").isNotNull()).select(
        "entry_id",
        "position.*",
        F.col("latest.salary").alias("salary"),
        F.col("latest.recorded_at").alias("salary_since"),
    )


def rosters_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime = AS_OF) -> DataFrame:
    """Every roster as it stood at ``moment``: its positions and the salaries then in force."""
    return positions_at(spark, data_dir, moment)


def payroll_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's current roster salaries (in thousands) beside their net monthly pay.

    Employees with pay but no position, and with positions but no pay, have rows too.
    """
    held = positions_at(spark, data_dir).where(F.col("emp_id").isNotNull())
    sums = held.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count("salary").alias("n_salaries"),
        *[part.alias(name) for name, part in sum_parts("salary").items()],
    )
    total = total_of({name: F.col(name) for name in sum_parts("salary")})
    rosters = sums.select("emp_id", "n_positions", F.when(F.col("n_salaries") > 0, total).alias("roster_salary"))
    paid = payroll_table(spark, data_dir).select("emp_id", "net_monthly_pay")
    return rosters.join(paid, on="emp_id", how="full_outer").select(
        "emp_id",
        F.coalesce("n_positions", F.lit(0).cast("bigint")).alias("n_positions"),
        "roster_salary",
        "net_monthly_pay",
        (F.col("net_monthly_pay") / F.lit(1000.0) - F.col("roster_salary")).alias("difference"),
    )


def annual_tax_statement(spark: SparkSession, data_dir: str, year: int = PAYROLL_YEAR) -> DataFrame:
    """Each employee's gross income, tax and net pay over the months of ``year`` in which pay was due.

    A month's amounts come from the submission in force at its end, also if it arrived late.
    """
    valid = with_net_pay(valid_submissions(spark, data_dir))
    gross = gross_monthly_pay(F.col("annual_salary"), F.col("bonus_pct"), F.col("meal_allowance"))
    row = F.struct("submitted_at", "submission_id", gross.alias("gross"), F.col("net_monthly_pay").alias("net"))
    ends = [F.lit(dt.datetime(year + n // 12, n % 12 + 1, 1, tzinfo=dt.timezone.utc)) for n in range(1, 13)]
    due = F.array_compact(F.array(*[F.max(F.when(F.col("submitted_at") < end, row)) for end in ends]))
    months = valid.groupBy("emp_id").agg(due.alias("months")).where(F.size("months") > 0)

    def total(amounts: Column) -> Column:
        return F.aggregate(amounts, F.lit(0.0), lambda sum, amount: sum + amount)

    income = total(F.col("months.gross"))
    return months.select(
        "emp_id",
        F.size("months").cast("bigint").alias("n_months"),
        income.alias("gross_income"),
        (income * F.lit(TAX_RATE)).alias("tax"),
        total(F.col("months.net")).alias("net_pay"),
    )


def monthly_payroll(spark: SparkSession, data_dir: str, year: int = PAYROLL_YEAR) -> DataFrame:
    """Net pay due per employee and month of ``year``, what was payable on time, and the back pay.

    A submission stays in force until a later one replaces it.  It counts as on time for a
    month if it also arrived before the month's end.  Months are those of UTC.
    """
    valid = with_net_pay(valid_submissions(spark, data_dir))
    row = F.struct("submitted_at", "submission_id", "net_monthly_pay")
    months = []
    for number in range(1, 13):
        after = F.lit(dt.datetime(year + number // 12, number % 12 + 1, 1, tzinfo=dt.timezone.utc))
        due = F.col("submitted_at") < after
        months.append(
            F.struct(
                F.lit(dt.date(year, number, 1)).alias("month"),
                F.max(F.when(due, row))["net_monthly_pay"].alias("due_pay"),
                F.max(F.when(due & (F.col("received_at") < after), row))["net_monthly_pay"].alias("on_time"),
            )
        )
    paid = valid.groupBy("emp_id").agg(F.array(*months).alias("months")).select("emp_id", F.inline("months"))
    on_time = F.coalesce("on_time", F.lit(0.0))
    return paid.where(F.col("due_pay").isNotNull()).select(
        "emp_id",
        "month",
        "due_pay",
        on_time.alias("paid_on_time"),
        (F.col("due_pay") - on_time).alias("back_pay"),
    )
