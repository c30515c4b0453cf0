"""Jobs that follow salaries through time, against plain Python on small made-up rosters."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from payframe import plans
from payframe.operators.running import exact_medians, running_minimum, running_sums
from payframe.plans.costs import salary_steps
from payframe.session import Scratch
from tables import ts, write_tables


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Entries, revisions and submissions with many ties in time, NULLs, copies and orphans."""
    draw = random.Random(11)
    salaries = [100.0, 107.0, 0.1, 0.2, 50.0, None, float("nan"), 1e12, -3.0]
    entries = [
        (i, i % 3, i, draw.choice([1, 2, 3, None]), draw.choice(salaries), ts(draw.randint(0, 9)), ts(50)) for i in range(40)
    ]
    revisions = [(i, draw.randint(0, 45), draw.choice(salaries), ts(draw.randint(0, 12)), ts(60)) for i in range(90)]
    asked = [(i, draw.choice([1, 2, 3, 4, None]), "1200", "0", "0", ts(draw.randint(0, 13)), ts(99), "api") for i in range(60)]
    folder = write_tables(
        spark, str(tmp_path_factory.mktemp("history")),
        roster_entries=entries + entries[:5], salary_revisions=revisions + revisions[:9], pay_submissions=asked + asked[:4],
    )
    return folder, entries, revisions, asked


def _in_force(entry, revisions, moment):
    """The salary of a position at a moment; None if it has none."""
    own = [(entry[5], -1, entry[4])] + [(r[3], r[0], r[2]) for r in revisions if r[1] == entry[0]]
    known = [s for s in own if s[0] <= moment and s[2] is not None and math.isfinite(s[2])]
    return max(known)[2] if known and entry[5] <= moment else None


def _utc(moment):
    return moment.replace(tzinfo=None)


def test_salary_at_submission(spark, history):
    folder, entries, revisions, asked = history
    found = {r.submission_id: r for r in plans.salary_at_submission(spark, folder).collect()}
    assert len(found) == len(asked)
    for submission in asked:
        held = [e for e in entries if e[3] == submission[1] is not None and e[5] <= submission[5]]
        salaries = [s for e in held if (s := _in_force(e, revisions, submission[5])) is not None]
        row = found[submission[0]]
        assert row.n_positions == len(held)
        assert row.roster_salary == (float(sum(Fraction(repr(s)) for s in salaries)) if salaries else None)


def test_submissions_and_salaries_of_many_employees_are_stored_once(spark, scratch, monkeypatch):
    saved, save = [], Scratch.save
    monkeypatch.setattr(Scratch, "save", lambda self, df: saved.append(save(self, df)) or saved[-1])
    entries = [(i, 1, i, i, 100.0 + i, ts(i), ts(i)) for i in range(100)]
    asked = [(i, i, "1200", "0", "0", ts(i), ts(i), "api") for i in range(100)]
    folder = write_tables(spark, scratch, roster_entries=entries, salary_revisions=[], pay_submissions=asked)
    found = plans.salary_at_submission(spark, folder)
    assert [table.count() for table in saved] == [200, 0] and _plan(found).count("Exchange") == 1
    assert {(r.submission_id, r.n_positions, r.roster_salary) for r in found.collect()} == {(i, 1, 100.0 + i) for i in range(100)}


def test_cost_over_time(spark, history):
    folder, entries, revisions, _ = history
    want = set()
    for roster in range(3):
        own, before = [e for e in entries if e[1] == roster], {}
        for minute in range(14):
            now = {e[0]: s for e in own if (s := _in_force(e, revisions, ts(minute))) is not None}
            changed = sum(now[i] != before.get(i) for i in now)
            if changed:
                want.add((roster, _utc(ts(minute)), changed, len(now), float(sum(Fraction(repr(s)) for s in now.values()))))
            before = now
    found = plans.payroll_cost_over_time(spark, folder)
    assert {(r[0], _utc(r[1]), *r[2:]) for r in found.collect()} == want


def test_cost_bridge_adds_up(spark, sf0001):
    bridge = plans.payroll_cost_bridge(spark, sf0001).cache()
    parts = F.col("opening_total") + F.col("new_positions") + F.col("raises") + F.col("cuts")
    scale = F.abs("opening_total") + F.abs("closing_total") + F.col("raises") - F.col("cuts") + 1
    assert bridge.where(F.abs(parts - F.col("closing_total")) > 1e-9 * scale).count() == 0
    assert bridge.where("roster_id is null").count() == 12


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_salary_steps_sort_their_rows_once(spark, history):
    """Every further sort would hold all rows of a task in memory once more."""
    plan = _plan(salary_steps(spark, history[0]))
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan


def test_running_sums_spread_over_tasks_by_their_number_of_rows(spark, monkeypatch):
    """A fixed number of tasks would hold more and more rows in memory."""
    monkeypatch.setattr("payframe.operators.running._TASK_ROWS", 100)
    table = spark.range(3000).select((F.col("id") % 3).alias("g"), "id", F.lit(1).alias("n"))
    found = running_sums(table, ["n"], ["id"], ["g"])
    plan = _plan(found)
    assert "_rs_range" in plan and ", 31), REPARTITION_BY_NUM" in plan
    assert plan.index("Join") < plan.index("Window")
    assert found.where(F.col("n") != F.expr("id div 3 + 1")).count() == 0 and found.count() == 3000


def test_running_sums_join_only_groups_that_began_in_an_earlier_range(spark, monkeypatch):
    """Totals of all groups would take memory in every task."""
    saved, save = [], Scratch.save
    monkeypatch.setattr(Scratch, "save", lambda self, df: saved.append(save(self, df)) or saved[-1])
    table = spark.range(4000).select(F.struct(F.expr("id div 2").alias("k")).alias("g"), "id", F.lit(1).alias("n"))
    found = running_sums(table, ["n"], ["id"], ["g"])
    assert saved[-1].count() < saved[-2].select("_rs_range").distinct().count()
    assert found.where(F.col("n") != F.expr("id % 2 + 1")).count() == 0 and found.count() == 4000


def test_running_sums_sort_only_large_groups_by_range(spark, monkeypatch):
    """Rows of all others are stored once and shuffled once."""
    rows, save = [], Scratch.save

    def counted(self, df):
        table = save(self, df)
        rows.append(table.count())
        return table

    monkeypatch.setattr(Scratch, "save", counted)
    group = F.when(F.col("id") < 1000, F.lit(-1)).otherwise(F.expr("id div 10"))
    table = spark.range(4000).select(F.struct(F.nullif(group, F.lit(100)).alias("k")).alias("g"), "id", F.lit(1).alias("n"))
    small = table.where("id >= 1000")
    found = running_sums(small, ["n"], ["id"], ["g"])
    assert _plan(found).count("Exchange") == 1 and "Join" not in _plan(found)
    assert rows == [3000, 0]
    assert found.where(F.col("n") != F.expr("id % 10 + 1")).count() == 0 and found.count() == 3000
    rows.clear()
    found = running_sums(table, ["n"], ["id"], ["g"])
    assert rows[:4] == [4000, 1, 1000, 1000]
    assert found.where(F.col("n") != F.expr("if(id < 1000, id, id % 10) + 1")).count() == 0 and found.count() == 4000


def test_running_sums_and_medians_of_a_group_over_many_ranges(spark):
    draw = random.Random(2)
    values = [(1, i, draw.randint(1, 60) / 4) for i in range(5000)] + [(2, i, float(i)) for i in range(4)] + [(3, 0, None)]
    table = spark.createDataFrame(values, "g int, i int, v double").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocks = table.repartitionByRange("g", "i").where("g = 1").select(F.spark_partition_id()).distinct()
        assert blocks.count() > 1
        running = running_sums(table, ["v"], ["i"], ["g"]).where("g = 1").orderBy("i").collect()
        lowest = running_minimum(table, "v", [F.desc("i")], ["g"]).where("g = 1").orderBy("i").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total = 0.0
    for row, (_, _, value) in zip(running, values):
        total += value
        assert row.v == total
    assert [row.v for row in lowest] == [min(v for _, _, v in values[i:5000]) for i in range(5000)]
    medians = {r.g: r.median for r in exact_medians(table, "v", "g").collect()}
    assert medians == {1: statistics.median_low(v for g, _, v in values if g == 1), 2: 1.0}


def test_tax_statement_of_one_late_submission(spark, scratch):
    submitted = ts(0) + dt.timedelta(days=318)
    folder = write_tables(spark, scratch, pay_submissions=[(1, 5, "1200000", "10", "60000", submitted, submitted, "api")])
    (row,) = plans.annual_tax_statement(spark, folder).collect()
    assert (row.emp_id, row.n_months) == (5, 2)
    assert row.gross_income == pytest.approx(230000) and row.tax == pytest.approx(29900) and row.net_pay == pytest.approx(200100)
