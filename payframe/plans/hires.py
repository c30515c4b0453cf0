"""Hire jobs: putting hire batches into roster lists.

Each job returns every element of every resulting list as (roster_id, pos, source,
item_id, salary), where source is 'entry' or 'hire' and item_id the entry or hire id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payframe.operators.lists import (
    append_batches,
    apply_batches,
    insert_sorted_batches,
    invalid_hires,
    prepend_batches,
)
from payframe.plans.roster import entries
from payframe.session import scratch_path
from payframe.sources.schemas import HIRE_BATCHES
from payframe.sources.tables import read_table, write_and_reload


def hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hire_batches")


def prepend_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Front batches before each roster's list, latest batch first."""
    return prepend_batches(entries(spark, data_dir), hires(spark, data_dir))


def append_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back batches after each roster's list, in request order."""
    return append_batches(entries(spark, data_dir), hires(spark, data_dir))


def insert_hires_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-placed hires merged into each roster's ascending salary order."""
    return insert_sorted_batches(entries(spark, data_dir), hires(spark, data_dir))


def invalid_hire_batches(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Hires whose batch placement is not exactly 'front', 'back' or 'sorted', set aside."""
    rejected = invalid_hires(hires(spark, data_dir)).select(*HIRE_BATCHES.fieldNames())
    return write_and_reload(rejected, output or scratch_path(spark, "rejected-hires"))


def roster_maintenance(
    spark: SparkSession, data_dir: str, output: str | None = None, rejected_output: str | None = None
) -> DataFrame:
    """All valid batches applied in (requested_at, batch_id) order; rejected hires set aside."""
    all_hires = hires(spark, data_dir)
    write_and_reload(
        invalid_hires(all_hires).select(*HIRE_BATCHES.fieldNames()),
        rejected_output or scratch_path(spark, "rejected-hires"),
    )
    updated = apply_batches(entries(spark, data_dir), all_hires)
    return write_and_reload(updated, output or scratch_path(spark, "rosters"))
