"""Exact totals and means, late reports and salary changes against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest

from payframe import plans, streaming
from payframe.operators.deviation import deviation_from_group_mean
from payframe.operators.stats import salary_summary
from payframe.sources.schemas import SCHEMAS


def _summary(spark, salaries):
    rows = [(1, float(x) if x is not None else None) for x in salaries]
    return salary_summary(spark.createDataFrame(rows, "roster_id bigint, salary double")).first()


@pytest.mark.parametrize(
    "salaries",
    [
        [100.1, 100.1, 100.1],
        [1e30, 0.1, 0.2, -1e30],
        [1e-11, 2e-11],
        [0.1] * 7 + [1e9, 120.55],
        [1 / 3, 2 / 3, 1e5 / 7],
        [1.5e12, 0.25, None],
        [-120.5, -0.1, 7.0],
        [None],
    ],
)
def test_total_and_mean_are_the_nearest_doubles(spark, salaries):
    row = _summary(spark, salaries)
    known = [Fraction(repr(float(x))) for x in salaries if x is not None]
    assert row.total == float(sum(known, Fraction(0)))
    assert row["mean"] == (float(sum(known) / len(known)) if known else None)


def test_salary_equal_to_the_mean_is_above(spark):
    entries = spark.createDataFrame([(1, 100.1)] * 3, "roster_id bigint, salary double")
    rows = deviation_from_group_mean(entries).collect()
    assert {(r.direction, r.deviation_pct) for r in rows} == {("above", 0)}


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_late_entries_by_week(spark, scratch):
    day = dt.datetime(2026, 3, 4, 12)  # a Wednesday
    fortnight = dt.timedelta(days=14)
    late = (1, 1, 1, 1, 5.0, day - fortnight, day)
    rows = [late, late, (2, 1, 2, 1, None, day, day), (3, 1, 3, 1, 5.0, day - fortnight + dt.timedelta(seconds=1), day)]
    rows.append((4, 2, 1, 1, 5.0, day, day))
    _write(spark, scratch, "roster_entries", rows)
    found = plans.late_entries_report(spark, scratch).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2026, 3, 2), 1, 3)]


def test_salary_changes_of_a_position(spark, scratch):
    t = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    _write(spark, scratch, "roster_entries", [(1, 7, 1, 9, 100.0, t[0], t[0]), (2, 7, 2, None, 50.0, t[0], t[0])])
    revisions = [
        (1, 1, None, t[1], t[1]),
        (2, 1, 107.0, t[2], t[2]),
        (2, 1, 107.0, t[2], t[2]),
        (3, 1, 90.0, t[3], t[4]),
        (4, 1, 95.0, t[3], t[3]),
        (5, 2, 60.0, t[1], t[1]),
        (6, 99, 60.0, t[1], t[1]),
    ]
    _write(spark, scratch, "salary_revisions", revisions)
    found = plans.roster_salary_changes(spark, scratch).orderBy("recorded_at").collect()
    assert [tuple(r) for r in found] == [(9, 7, 1, t[2], 100.0, 107.0, 7.0), (9, 7, 1, t[3], 107.0, 95.0, -12.0)]


@pytest.mark.parametrize("job", ["stream_roster_load", "stream_roster_summary"])
def test_streams_keep_entries_that_arrive_months_late(spark, scratch, job):
    days = [dt.datetime(2026, 6, 1), dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1)]
    batches = [[(i, 1, i, 1, float(i), day, day)] for i, day in enumerate(days, 1)]
    batches.append([batches[0][0], batches[1][0]])  # copies of the first two entries
    for rows in batches:
        frame = spark.createDataFrame(rows, SCHEMAS["roster_entries"]).coalesce(1)
        frame.write.mode("append").parquet(f"{scratch}/roster_entries.parquet")
    found = getattr(streaming, job)(spark, scratch, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    if job == "stream_roster_load":
        assert sorted(r.entry_id for r in found.collect()) == [1, 2, 3]
    else:
        assert [tuple(r) for r in found.collect()] == [(1, 3, 3, 6.0, 2.0, 1.0, 3.0)]
