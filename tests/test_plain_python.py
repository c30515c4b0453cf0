"""Roster and pay jobs against the same rules in plain Python, over whole tables with odd rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from payframe import plans
from conftest import data_root
from tables import ts, write_tables

LOW, HIGH = -(2**31), 2**31 - 1


def _read(name):
    return pq.read_table(os.path.join(data_root(), "odd", f"{name}.parquet")).to_pylist()


def _clean(x):
    return x if x is not None and math.isfinite(x) else None


@pytest.fixture(scope="module")
def entries():
    """Distinct entries in roster and list order, with positions."""
    rows = {e["entry_id"]: e | {"salary": _clean(e["salary"])} for e in _read("roster_entries")}
    ordered, places = sorted(rows.values(), key=lambda e: (e["roster_id"], e["seq"])), defaultdict(int)
    for e in ordered:
        places[e["roster_id"]] += 1
        e["position"] = places[e["roster_id"]]
    return ordered


def _half_up(x):
    if x is None or not math.isfinite(x):
        return None
    whole = math.floor(x) + (x - math.floor(x) >= 0.5)
    return whole if -(2**63) <= x < 2**63 else None


def _int(x):
    return int(x) if x is not None and LOW <= int(x) <= HIGH else None


def _deviation(salary, mean):
    if salary is None or mean is None:
        return None, None
    above = salary >= mean
    top, bottom = (salary, mean) if above else (mean, salary)
    return ("above" if above else "below"), _half_up((top / bottom - 1) * 100) if bottom else None


def _mean(salaries):
    return float(sum(map(Fraction, map(repr, salaries))) / len(salaries)) if salaries else None


def _ascending(rows):
    return sorted(rows, key=lambda e: (e["salary"] is None, e["salary"] or 0))


def _templates():
    return {t["kind"]: t["template"] for t in _read("message_templates") if t["active"] and t["lang"] == "ru"}


def _line(template, *values):
    return None if None in values else template % values


def _check(spark, job, expected):
    found = getattr(plans, job)(spark, os.path.join(data_root(), "odd")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected)), job


def test_numbering_and_sorting(spark, entries):
    numbered = [(i, e["entry_id"], e["roster_id"], e["seq"], e["salary"]) for i, e in enumerate(entries, 1)]
    _check(spark, "number_rows_global", numbered)
    _check(spark, "number_roster_rows", [(e["roster_id"], e["position"], e["entry_id"], e["seq"], e["salary"]) for e in entries])
    hits = [(i, e["entry_id"], e["roster_id"], e["salary"], _int(e["salary"])) for i, e in enumerate(entries, 1) if (e["salary"] or 0) >= 120]
    _check(spark, "positions_at_least_global", hits)
    ranked = [(i, e["entry_id"], e["roster_id"], e["seq"], e["salary"]) for i, e in enumerate(_ascending(entries), 1)]
    _check(spark, "sort_all_ascending", ranked)
    raised = [(e, _half_up(e["salary"] * 1.07)) for e in entries if e["salary"] is not None]
    _check(spark, "indexed_threshold_positions", [
        (e["roster_id"], e["position"], e["entry_id"], e["salary"], up) for e, up in raised if up is not None and up >= 120
    ])


def test_sorted_hires(spark, entries):
    lists = defaultdict(list)
    for e in entries:
        lists[e["roster_id"]].append(("entry", e["entry_id"], e["salary"]))
    hires = [h for h in _read("hire_batches") if h["placement"] == "sorted"]
    for h in sorted(hires, key=lambda h: (h["requested_at"], h["batch_id"], h["batch_pos"])):
        lists[h["roster_id"]].append(("hire", h["hire_id"], _clean(h["salary"])))
    _check(spark, "insert_hires_sorted", [
        (roster, i, *item)
        for roster, items in lists.items()
        for i, item in enumerate(sorted(items, key=lambda x: (x[2] is None, x[2] or 0)), 1)
    ])


def test_deviations_and_sentences(spark, entries):
    overall = _mean([e["salary"] for e in entries if e["salary"] is not None])
    _check(spark, "global_deviation_from_mean", [
        (e["entry_id"], e["salary"], _int(e["salary"]), overall, *_deviation(e["salary"], overall)) for e in entries
    ])
    rosters, templates = defaultdict(list), _templates()
    for e in entries:
        rosters[e["roster_id"]].append(e)
    deviations, indexed, extremes = [], [], []
    for roster, own in rosters.items():
        salaries = [e["salary"] for e in own if e["salary"] is not None]
        mean = _mean(salaries)
        for e in own:
            direction, percent = _deviation(e["salary"], mean)
            line = direction and _line(templates[f"deviation_{direction}"], _int(e["salary"]), percent)
            deviations.append((e["entry_id"], roster, line))
        for rank, e in enumerate(_ascending(own)[: len(salaries)], 1):
            indexed.append((roster, rank, _line(templates["indexed"], _int(e["salary"]), _half_up(e["salary"] * 1.07))))
        high, low = max(salaries, default=None), min(salaries, default=None)
        extremes.append((roster, high, low, _line(templates["highest"], _int(high)), _line(templates["lowest"], _int(low))))
    _check(spark, "deviation_lines", deviations)
    _check(spark, "write_report_lines", [(line,) for _, _, line in deviations if line is not None])
    _check(spark, "indexation_lines", indexed)
    _check(spark, "extremes_lines", extremes)
    _check(spark, "threshold_lines", [
        (e["roster_id"], e["position"], _line(templates["at_threshold"], _int(e["salary"]), e["position"]))
        for e in entries if (e["salary"] or 0) >= 120
    ])


def test_rosters_and_payrolls_looking_back(spark, entries):
    moment = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    own = {e["entry_id"]: [(e["recorded_at"], -1, e["salary"])] for e in entries}
    for r in _read("salary_revisions"):
        own.get(r["entry_id"], []).append((r["recorded_at"], r["revision_id"], _clean(r["salary"])))

    def in_force(entry, until):
        return max((s for s in own[entry["entry_id"]] if s[2] is not None and s[0] <= until), default=(None, None, None))

    found = plans.rosters_as_of(spark, os.path.join(data_root(), "odd")).collect()
    assert {(r.entry_id, r.roster_id, r.seq, r.emp_id, r.salary) for r in found} == {
        (e["entry_id"], e["roster_id"], e["seq"], e["emp_id"], in_force(e, moment)[2]) for e in entries if e["recorded_at"] <= moment
    }

    folder, end = os.path.join(data_root(), "odd"), dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    pays = {r.submission_id: r.net_monthly_pay for r in plans.net_monthly_pay(spark, folder).collect()}
    valid = {s["submission_id"]: s for s in _read("pay_submissions") if s["submission_id"] in pays}

    def latest(**before):
        chosen = {}
        for s in sorted(valid.values(), key=lambda s: (s["submitted_at"], s["submission_id"])):
            if all(s[column] < limit for column, limit in before.items()):
                chosen[s["emp_id"]] = pays[s["submission_id"]]
        return chosen

    months = []
    for month in range(1, 13):
        after = dt.datetime(2026 + month // 12, month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        due, on_time = latest(submitted_at=after), latest(submitted_at=after, received_at=after)
        months += [(emp, dt.date(2026, month, 1), pay, on_time.get(emp, 0.0), pay - on_time.get(emp, 0.0)) for emp, pay in due.items()]
    _check(spark, "monthly_payroll", months)

    held = defaultdict(list)
    for e in entries:
        if e["emp_id"] is not None:
            held[e["emp_id"]].append(in_force(e, end)[2])
    paid, rows = latest(), []
    for emp in held.keys() | paid.keys():
        salaries = [s for s in held[emp] if s is not None]
        total, pay = (float(sum(map(Fraction, map(repr, salaries)))) if salaries else None), paid.get(emp)
        rows.append((emp, len(held[emp]), total, pay, None if None in (total, pay) else pay / 1000 - total))
    _check(spark, "payroll_reconciliation", rows)


def test_employees_by_period_within_three_standard_errors(spark):
    folder, exact = os.path.join(data_root(), "sf0.01"), defaultdict(set)
    for s in pq.read_table(os.path.join(folder, "pay_submissions.parquet")).to_pylist():
        day = s["submitted_at"].date()
        if s["emp_id"] is not None:
            exact["week", day - dt.timedelta(days=day.weekday())].add(s["emp_id"])
            exact["month", day.replace(day=1)].add(s["emp_id"])
            exact["year", day.replace(month=1, day=1)].add(s["emp_id"])
    found = {(r.period, r.starts_on): r.n_employees for r in plans.employees_by_period(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(ids)) <= max(1, 0.05 * len(ids)) for k, ids in exact.items())


def test_submissions_more_than_the_gap_apart_open_a_new_session(spark, scratch):
    minutes = [0, 7 * 1440, 14 * 1440 + 1]
    rows = [(i, 1, "1", "0", "0", ts(m), ts(m), "api") for i, m in enumerate(minutes)]
    folder = write_tables(spark, scratch, pay_submissions=rows)
    assert sorted(r.n_submissions for r in plans.submission_sessions(spark, folder).collect()) == [1, 2]
