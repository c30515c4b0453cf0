"""Build small raw tables for tests with the library's declared schemas."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from payframe.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def write_tables(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    """Write each named table's rows as ``<folder>/<name>.parquet``; return the folder."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def entry_rows(salaries: list[float | None], roster_id: int = 1, first_id: int = 1) -> list[tuple]:
    """Entries of one roster in list order: seq 1..n, made-up ids and times."""
    return [
        (first_id + i, roster_id, i + 1, 100 + i, None if s is None else float(s), ts(i), ts(i + 1))
        for i, s in enumerate(salaries)
    ]


def split_table(source_dir: str, name: str, target_dir: str, parts: int) -> list[str]:
    """Copy one table into ``parts`` files in file order; returns the file paths in order."""
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    os.makedirs(f"{target_dir}/{name}.parquet", exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{target_dir}/{name}.parquet/part-{i:04d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths
