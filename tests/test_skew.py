"""A roster holding most of the rows, with heavy salary ties, is split across blocks and
still numbered exactly."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from payframe.operators.numbering import number_rows
from payframe.session import scratch_path


def _skewed(spark, n=20000):
    # Made-up roster data: roster 1 holds 80 % of the rows, most at 120.0 or NULL.
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        roster = 1 if i < n * 0.8 else 2 + i % 50
        salary = rnd.choice([120.0, 120.0, 120.0, 130.0, None, rnd.randint(1, 500) / 2])
        rows.append((i + 1, roster, rnd.randint(1, 10**9) * 1000 + i, salary))
    return spark.createDataFrame(rows, "entry_id long, roster_id long, seq long, salary double"), rows


def test_hot_roster_is_numbered_exactly(spark):
    df, rows = _skewed(spark)
    got = number_rows(
        df, order_by=[F.col("salary").asc_nulls_last(), F.col("seq").asc()],
        partition_by=["roster_id"], name="rank", blocks=16,
    )
    result = {r.entry_id: r.rank for r in got.select("entry_id", "rank").collect()}
    expected = {}
    by_roster: dict[int, list[tuple]] = {}
    for entry_id, roster, seq, salary in rows:
        by_roster.setdefault(roster, []).append((salary is None, salary or 0.0, seq, entry_id))
    for items in by_roster.values():
        for rank, item in enumerate(sorted(items), start=1):
            expected[item[3]] = rank
    assert result == expected


def test_hot_roster_spreads_over_blocks(spark):
    df, _ = _skewed(spark)
    keys = [F.col("roster_id").asc(), F.col("salary").asc_nulls_last(), F.col("seq").asc()]
    path = scratch_path(spark, "skew-blocks")
    df.repartitionByRange(16, *keys).withColumn("block", F.spark_partition_id()).write.parquet(path)
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy("block").count().collect()]
    assert len(sizes) >= 12
    assert max(sizes) <= 3 * (sum(sizes) / 16)


def test_blocks_sized_by_adaptive_execution_number_exactly(spark):
    df, rows = _skewed(spark, n=6000)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set(key, "4k")
    try:
        got = number_rows(df, order_by=["roster_id", "seq"], name="position")
        result = {r.entry_id: r.position for r in got.select("entry_id", "position").collect()}
    finally:
        spark.conf.set(key, before)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ordered = sorted(rows, key=lambda r: (r[1], r[2]))
    assert result == {r[0]: i for i, r in enumerate(ordered, start=1)}
