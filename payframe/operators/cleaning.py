"""Turning raw deliveries into clean, distinct rows.

Raw tables carry exact repeated deliveries of a row, and repeated rows always share their
identifier, so deduplicating on the identifier alone is enough.  ``dropDuplicates`` on one
key has a map-side partial step: each key is shuffled once per task, and only the columns
the caller keeps travel through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payframe.functions.numeric import finite_or_null

ENTRY_COLUMNS = ["entry_id", "roster_id", "seq", "emp_id", "salary", "recorded_at", "loaded_at"]


def clean_salary(df: DataFrame, column: str = "salary") -> DataFrame:
    """NaN and infinite amounts become NULL; everything else, zero and negatives included, stays."""
    return df.withColumn(column, finite_or_null(F.col(column)))


def distinct_entries(raw_entries: DataFrame) -> DataFrame:
    """One row per entry_id with non-finite salaries turned into NULL."""
    return clean_salary(raw_entries.dropDuplicates(["entry_id"])).select(*ENTRY_COLUMNS)
