"""Payroll jobs over raw ``pay_submissions``.

Submissions are parsed strictly and split into valid rows and a quarantine that names the
failing fields.  Repeats are exact copies: listings drop them on ``submission_id`` after
filtering, and jobs that keep each employee's latest submission need not drop them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.operators.pay import (
    PARSED_COLUMNS,
    PAYROLL_COLUMNS,
    merge_payroll,
    parse_submissions,
    payroll,
    quarantined,
    with_net_pay,
)
from payframe.session import scratch_path
from payframe.sources.tables import read_table, write_and_reload, write_table

# Submissions received from this instant on form the update batch of the upsert job.
UPSERT_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
UPSERT_COLUMNS = [
    "emp_id",
    "submission_id",
    "submitted_at",
    "received_at",
    "annual_salary",
    "bonus_pct",
    "meal_allowance",
    "net_monthly_pay",
]


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions as delivered, with typed amounts, ``is_valid`` and the raw strings."""
    return parse_submissions(read_table(spark, data_dir, "pay_submissions"))


def valid_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid submissions as delivered; a repeated one changes no latest-wins result."""
    return parsed(spark, data_dir).where(F.col("is_valid"))


def _once(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["submission_id"])


def parse_pay_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _once(parsed(spark, data_dir).select(*PARSED_COLUMNS))


def quarantine_pay_submissions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Invalid submissions, written to their own table, with the names of failing fields."""
    return write_and_reload(
        _once(quarantined(parsed(spark, data_dir))), output or scratch_path(spark, "quarantine")
    )


def net_monthly_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net monthly pay of every valid distinct submission."""
    return with_net_pay(_once(valid_submissions(spark, data_dir))).select(
        "submission_id", "emp_id", "annual_salary", "bonus_pct", "meal_allowance", "net_monthly_pay"
    )


def net_pay_payroll(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarantine_output: str | None = None,
) -> DataFrame:
    """Payroll keyed by employee from each one's latest valid submission.

    Invalid submissions go to the quarantine table; both writes replace their folders.
    """
    rows = parsed(spark, data_dir)
    write_table(_once(quarantined(rows)), quarantine_output or scratch_path(spark, "quarantine"))
    table = payroll(rows.where(F.col("is_valid")))
    return write_and_reload(table, output or scratch_path(spark, "payroll"))


def _payroll_with_receipt(rows: DataFrame) -> DataFrame:
    return payroll(rows.where(F.col("is_valid")), extra=["received_at"]).select(*UPSERT_COLUMNS)


def upsert_pay_records(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = UPSERT_CUTOFF,
    table: str | None = None,
) -> DataFrame:
    """Build the payroll from rows received before ``cutoff``, then merge the later rows.

    ``table`` holds one folder per version.  The merge reads version 0 and writes version 1,
    so a failed write leaves the earlier version whole.
    Merging is idempotent: an update row wins only with a greater (submitted_at, submission_id).
    """
    path = table or scratch_path(spark, "payroll-upsert")
    before, after = f"{path}/version=0", f"{path}/version=1"
    rows = parsed(spark, data_dir)
    cut = F.lit(cutoff)
    write_table(_payroll_with_receipt(rows.where(F.col("received_at") < cut)), before)
    update = _payroll_with_receipt(rows.where(F.col("received_at") >= cut))
    merged = merge_payroll(spark.read.parquet(before), update)
    return write_and_reload(merged, after).select(*UPSERT_COLUMNS)


def payroll_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payroll as a frame, without writing it (used by report lines)."""
    return payroll(valid_submissions(spark, data_dir)).select(*PAYROLL_COLUMNS)
