"""Payroll: strict parsing of submissions, quarantine, net monthly pay and merging.

Net monthly pay treats both the salary and the meal allowance as annual amounts and
taxes both at a flat 13 %; the bonus is a percentage of the salary only:

    ((annual_salary * (1 + bonus_pct / 100) + meal_allowance) / 12) * 0.87

evaluated in double in exactly that order, with no rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payframe.functions.parse import parse_decimal_number, parse_int_strict

# Default pay rules: a 13 % flat tax and twelve pay periods per year.
TAX_RATE = 0.13
PERIODS = 12

PARSED_COLUMNS = [
    "submission_id",
    "emp_id",
    "annual_salary",
    "bonus_pct",
    "meal_allowance",
    "submitted_at",
    "received_at",
    "channel",
    "is_valid",
]
PAYROLL_COLUMNS = [
    "emp_id",
    "submission_id",
    "submitted_at",
    "annual_salary",
    "bonus_pct",
    "meal_allowance",
    "net_monthly_pay",
]


def gross_monthly_pay(
    annual_salary: Column, bonus_pct: Column, meal_allowance: Column, periods: int = PERIODS
) -> Column:
    return (annual_salary * (F.lit(1) + bonus_pct / F.lit(100)) + meal_allowance) / F.lit(periods)


def net_monthly_pay(
    annual_salary: Column,
    bonus_pct: Column,
    meal_allowance: Column,
    tax_rate: float = TAX_RATE,
    periods: int = PERIODS,
) -> Column:
    return gross_monthly_pay(annual_salary, bonus_pct, meal_allowance, periods) * F.lit(1.0 - tax_rate)


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """Typed amounts (NULL when malformed) and ``is_valid``, keeping the raw strings as ``raw_*``."""
    parsed = submissions.select(
        "submission_id",
        "emp_id",
        parse_int_strict(F.col("annual_salary")).alias("annual_salary"),
        parse_decimal_number(F.col("bonus_pct")).alias("bonus_pct"),
        parse_int_strict(F.col("meal_allowance")).alias("meal_allowance"),
        "submitted_at",
        "received_at",
        "channel",
        F.col("annual_salary").alias("raw_annual_salary"),
        F.col("bonus_pct").alias("raw_bonus_pct"),
        F.col("meal_allowance").alias("raw_meal_allowance"),
    )
    is_valid = (
        F.col("emp_id").isNotNull()
        & F.col("annual_salary").isNotNull()
        & F.col("bonus_pct").isNotNull()
        & F.col("meal_allowance").isNotNull()
    )
    return parsed.withColumn("is_valid", is_valid)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid submissions with their raw fields and the names of the fields that failed."""
    bad = F.array_compact(
        F.array(
            F.when(F.col("emp_id").isNull(), F.lit("emp_id")),
            F.when(F.col("annual_salary").isNull(), F.lit("annual_salary")),
            F.when(F.col("bonus_pct").isNull(), F.lit("bonus_pct")),
            F.when(F.col("meal_allowance").isNull(), F.lit("meal_allowance")),
        )
    )
    return parsed.where(~F.col("is_valid")).select(
        "submission_id",
        "emp_id",
        F.col("raw_annual_salary").alias("annual_salary"),
        F.col("raw_bonus_pct").alias("bonus_pct"),
        F.col("raw_meal_allowance").alias("meal_allowance"),
        "submitted_at",
        "received_at",
        bad.alias("bad_fields"),
    )


def with_net_pay(valid: DataFrame) -> DataFrame:
    return valid.withColumn(
        "net_monthly_pay",
        net_monthly_pay(F.col("annual_salary"), F.col("bonus_pct"), F.col("meal_allowance")),
    )


def latest_per_employee(valid: DataFrame, keep: list[str]) -> DataFrame:
    """The valid submission with the greatest (submitted_at, submission_id) per employee.

    ``max`` over a struct compares field by field, so the winner is found with a partial
    aggregate: an employee with many submissions never gathers them in one place.
    """
    fields = ["submitted_at", "submission_id"] + [c for c in keep if c not in ("submitted_at", "submission_id", "emp_id")]
    best = valid.groupBy("emp_id").agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select("emp_id", *[F.col(f"_best.{c}").alias(c) for c in fields])


def payroll(valid: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per employee from the latest valid submission, with net monthly pay."""
    keep = ["annual_salary", "bonus_pct", "meal_allowance"] + list(extra or [])
    latest = latest_per_employee(valid, keep)
    return with_net_pay(latest).select(*PAYROLL_COLUMNS, *(extra or []))


def merge_payroll(existing: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert by employee: an update row wins only with a greater (submitted_at, submission_id).

    New employees are inserted and nothing is deleted, so applying the same update twice
    gives the same table.
    """
    columns = existing.columns
    old = existing.select("emp_id", F.struct(*columns).alias("_old"))
    new = update.select("emp_id", F.struct(*columns).alias("_new"))
    both = old.join(new, on="emp_id", how="full_outer")
    newer = F.struct(F.col("_new.submitted_at"), F.col("_new.submission_id")) > F.struct(
        F.col("_old.submitted_at"), F.col("_old.submission_id")
    )
    chosen = F.when(F.col("_old").isNull(), F.col("_new")).when(
        F.col("_new").isNotNull() & newer, F.col("_new")
    ).otherwise(F.col("_old"))
    return both.select(chosen.alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in columns])
