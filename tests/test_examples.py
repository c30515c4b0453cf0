"""Worked examples and edge cases of the salary rules, on small tables built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payframe import plans
from payframe.functions.numeric import round_half_up, truncate_to_int
from payframe.functions.parse import parse_decimal_number, parse_int_strict
from tables import entry_rows, ts, write_tables


def _collect(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_deviation_example(spark, scratch):
    d = write_tables(spark, scratch, roster_entries=entry_rows([100, 150, 200, 80, 120, 75]))
    got = sorted(_collect(plans.deviation_report(spark, d), "seq", "direction", "deviation_pct"))
    assert got == [
        (1, "below", 21), (2, "above", 24), (3, "above", 66),
        (4, "below", 51), (5, "below", 1), (6, "below", 61),
    ]


def test_deviation_equal_and_zero(spark, scratch):
    rows = entry_rows([100, 100], roster_id=1) + entry_rows([0, 100], roster_id=2, first_id=10)
    d = write_tables(spark, scratch, roster_entries=rows)
    got = sorted(_collect(plans.deviation_report(spark, d), "roster_id", "seq", "direction", "deviation_pct"))
    assert got == [(1, 1, "above", 0), (1, 2, "above", 0), (2, 1, "below", None), (2, 2, "above", 100)]


def test_repeated_rows_and_non_finite_salaries(spark, scratch):
    rows = entry_rows([100.0, float("nan"), float("inf"), None, 200.0])
    d = write_tables(spark, scratch, roster_entries=rows + rows[:2])
    clean = plans.load_roster_entries(spark, d, output=f"{scratch}/out")
    assert clean.count() == 5
    assert sorted(_collect(clean, "entry_id", "salary"), key=lambda r: r[0]) == [
        (1, 100.0), (2, None), (3, None), (4, None), (5, 200.0)
    ]
    again = plans.load_roster_entries(spark, d, output=f"{scratch}/out")
    assert again.count() == 5
    summary = plans.global_salary_summary(spark, d).collect()[0].asDict()
    assert summary == {
        "n_entries": 5, "n_salaries": 2, "total": 300.0, "mean": 150.0,
        "min_salary": 100.0, "max_salary": 200.0,
    }


def test_empty_summary_has_one_row(spark, scratch):
    d = write_tables(spark, scratch, roster_entries=[])
    rows = plans.global_salary_summary(spark, d).collect()
    assert [r.asDict() for r in rows] == [
        {"n_entries": 0, "n_salaries": 0, "total": 0.0, "mean": None, "min_salary": None, "max_salary": None}
    ]


LIST17 = [100, 150, 200, 80, 120, 75, 30, 145, 45, 55, 95, 187, 354, 15, 180, 250, 210]


def test_threshold_positions_and_indexation(spark, scratch):
    d = write_tables(spark, scratch, roster_entries=entry_rows(LIST17))
    positions = sorted(_collect(plans.threshold_positions_report(spark, d), "position", "salary_int"))
    assert positions == [(2, 150), (3, 200), (5, 120), (8, 145), (12, 187), (13, 354), (15, 180), (16, 250), (17, 210)]
    indexed = sorted(_collect(plans.indexation_report(spark, d), "rank", "salary", "raised"))
    assert [r[1] for r in indexed] == sorted(LIST17)
    assert [r[2] for r in indexed] == [16, 32, 48, 59, 80, 86, 102, 107, 128, 155, 161, 193, 200, 214, 225, 268, 379]
    counts = _collect(plans.count_at_least_by_roster(spark, d), "n_entries", "n_at_least")
    assert counts == [(17, 9)]


def test_compound_indexation_example(spark, scratch):
    d = write_tables(spark, scratch, roster_entries=entry_rows([150.0]))
    got = sorted(_collect(plans.compound_indexation(spark, d), "year", "amount"))
    assert got == [(1, 161), (2, 172), (3, 184), (4, 197), (5, 211)]


def test_sort_slice_split_and_insert(spark, scratch):
    d = write_tables(spark, scratch, roster_entries=entry_rows([350, 90, 175, 100, 150, 200, 80, 120, 75]))
    ranked = [r[1] for r in sorted(_collect(plans.sort_roster_ascending(spark, d), "rank", "salary"))]
    assert ranked == [75, 80, 90, 100, 120, 150, 175, 200, 350]
    head = [r[1] for r in sorted(_collect(plans.slice_sorted_roster(spark, d, 0, 5), "rank", "salary"))]
    tail = [r[1] for r in sorted(_collect(plans.slice_sorted_roster(spark, d, 5, 9), "rank", "salary"))]
    assert head == [75, 80, 90, 100, 120] and tail == [150, 175, 200, 350]
    sides = sorted(_collect(plans.split_sorted_at_value(spark, d, 130.0), "rank", "side"))
    assert [s for _, s in sides] == ["head"] * 5 + ["tail"] * 4
    assert _collect(plans.count_at_most_by_roster(spark, d), "n_at_most") == [(5,)]
    inserted = sorted(_collect(plans.insert_value_sorted(spark, d, 130.0), "pos", "salary", "is_new"))
    assert [r[1] for r in inserted] == [75, 80, 90, 100, 120, 130, 150, 175, 200, 350]
    assert inserted[5][2] is True


def test_insert_after_equal_values_and_into_empty(spark, scratch):
    d = write_tables(spark, scratch, roster_entries=entry_rows([130, 130, 150, None]))
    got = sorted(_collect(plans.insert_value_sorted(spark, d, 130.0), "pos", "is_new"))
    assert [p for p, new in got if new] == [3]
    assert len(got) == 5


def test_prepend_and_append_examples(spark, scratch):
    entries = entry_rows([100, 150, 200, 80, 120, 75])
    hires = [
        (201, 20, 1, 1, 175.0, "front", ts(10)),
        (202, 21, 1, 1, 350.0, "front", ts(20)),
        (203, 21, 1, 2, 90.0, "front", ts(20)),
        (204, 22, 1, 1, 130.0, "back", ts(30)),
    ]
    d = write_tables(spark, scratch, roster_entries=entries, hire_batches=hires)
    front = [r[1] for r in sorted(_collect(plans.prepend_hires(spark, d), "pos", "salary"))]
    assert front == [350, 90, 175, 100, 150, 200, 80, 120, 75]
    back = [r[1] for r in sorted(_collect(plans.append_hires(spark, d), "pos", "salary"))]
    assert back == [100, 150, 200, 80, 120, 75, 130]


@pytest.mark.parametrize(
    "value, expected",
    [(160.5, 161), (-160.5, -160), (0.49999999999999994, 0), (float("nan"), None),
     (float("inf"), None), (1e300, None), (2.5, 3), (-2.5, -2), (None, None)],
)
def test_round_half_up(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(round_half_up(F.col("x"))).collect()[0][0] == expected


@pytest.mark.parametrize("value, expected", [(99.9, 99), (-99.9, -99), (3e9, None), (float("nan"), None)])
def test_truncate_to_int(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(truncate_to_int(F.col("x"))).collect()[0][0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("+12", 12), ("-7", -7), (" 12 ", None), ("12.5", None), ("1e3", None), ("", None),
     ("2147483648", None), ("2147483647", 2147483647), ("١٢٠", None), ("12\n", None), (None, None)],
)
def test_parse_int_strict(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_int_strict(F.col("s"))).collect()[0][0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [(" 10 ", 10.0), ("1e1", 10.0), ("+7.5", 7.5), ("5.", 5.0), (".5", 0.5), ("12,5", None),
     ("NaN", None), ("Infinity", None), ("10%", None), ("", None), ("0x10", None), ("1e400", None),
     ("12.5f", None), (".", None), ("\t3\n", 3.0)],
)
def test_parse_decimal_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_decimal_number(F.col("s"))).collect()[0][0] == expected


def test_net_pay_examples(spark, scratch):
    # Made-up submissions for the test.
    rows = [
        (1, 11, "1200000", "10", "60000", ts(1), ts(2), "portal"),
        (2, 12, "2000000", "20", "14000", ts(1), ts(2), "portal"),
        (3, 13, "1000000", "12.5", "0", ts(1), ts(2), "api"),
        (4, 14, "100", "0", "0", ts(1), ts(2), "api"),
        (5, 15, "0", "0", "0", ts(1), ts(2), "import"),
        (6, 16, " 12 ", "10", "0", ts(1), ts(2), "import"),
        (7, None, "100", "12,5", "", ts(1), ts(2), "import"),
    ]
    d = write_tables(spark, scratch, pay_submissions=rows + rows[:1])
    pay = dict(_collect(plans.net_monthly_pay(spark, d), "submission_id", "net_monthly_pay"))
    assert pay == {1: 100050.0, 2: 175015.0, 3: 81562.5, 4: 7.250000000000001, 5: 0.0}
    bad = dict(_collect(plans.quarantine_pay_submissions(spark, d, output=f"{scratch}/q"), "submission_id", "bad_fields"))
    assert bad == {6: ["annual_salary"], 7: ["emp_id", "bonus_pct", "meal_allowance"]}


def test_latest_submission_wins_and_upsert_is_idempotent(spark, scratch):
    july = 60 * 24 * 181  # minutes from 2026-01-01 to 2026-07-01
    rows = [
        (1, 50, "1000", "0", "0", ts(10), ts(11), "portal"),
        (2, 50, "2000", "0", "0", ts(20), ts(july + 5), "portal"),   # newer, received after the cutoff
        (3, 50, "3000", "0", "0", ts(5), ts(july + 6), "portal"),    # older, arrives late: never wins
        (4, 51, "4000", "0", "0", ts(30), ts(31), "api"),
        (5, 51, "5000", "0", "0", ts(30), ts(july + 1), "api"),      # same time, larger id wins
        (6, 52, "6000", "0", "0", ts(40), ts(july + 2), "api"),      # new employee
    ]
    d = write_tables(spark, scratch, pay_submissions=rows)
    table = f"{scratch}/payroll"
    merged = dict(_collect(plans.upsert_pay_records(spark, d, table=table), "emp_id", "submission_id"))
    assert merged == {50: 2, 51: 5, 52: 6}
    full = dict(_collect(plans.net_pay_payroll(spark, d, output=f"{scratch}/p", quarantine_output=f"{scratch}/q"), "emp_id", "submission_id"))
    assert full == merged


def test_concat_lists_keeps_order_and_duplicates(spark):
    from payframe.operators.lists import concat_lists

    schema = "roster_id long, seq long, salary double"
    new = spark.createDataFrame([(1, 1, 350.0), (1, 2, 90.0)], schema)
    old = spark.createDataFrame([(1, 5, 175.0), (1, 9, 100.0), (1, 12, 90.0)], schema)
    got = [r.salary for r in sorted(concat_lists([new, old]).collect(), key=lambda r: r.pos)]
    assert got == [350.0, 90.0, 175.0, 100.0, 90.0]
