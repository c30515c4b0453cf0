"""Jobs without reference SQL, checked against plain-Python versions over whole tables."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payframe import plans
from payframe.operators.numbering import number_rows
from payframe.operators.pay import merge_payroll
from tables import entry_rows, ts, write_tables


def _clean(x):
    return None if x is None or (isinstance(x, float) and not math.isfinite(x)) else x


def simulate_batches(entries: list[dict], hires: list[dict]) -> dict[int, list[tuple]]:
    """Apply hire batches one at a time to Python lists, exactly as described."""
    lists: dict[int, list[tuple]] = {}
    for e in sorted(entries, key=lambda e: (e["roster_id"], e["seq"])):
        lists.setdefault(e["roster_id"], []).append(("entry", e["entry_id"], _clean(e["salary"])))
    batches: dict[int, list[dict]] = {}
    for h in hires:
        if h["placement"] in ("front", "back", "sorted"):
            batches.setdefault(h["batch_id"], []).append(h)
    order = sorted(batches, key=lambda b: (batches[b][0]["requested_at"], b))
    for b in order:
        rows = sorted(batches[b], key=lambda h: h["batch_pos"])
        current = lists.setdefault(rows[0]["roster_id"], [])
        items = [("hire", h["hire_id"], _clean(h["salary"])) for h in rows]
        placement = rows[0]["placement"]
        if placement == "front":
            current[:0] = items
        elif placement == "back":
            current.extend(items)
        else:
            current.sort(key=lambda it: (it[2] is None, it[2] if it[2] is not None else 0.0))
            for it in items:
                if it[2] is None:
                    current.append(it)
                    continue
                at = 0
                for i, other in enumerate(current):
                    if other[2] is not None and other[2] <= it[2]:
                        at = i + 1
                current.insert(at, it)
    return lists


def _distinct_entries(data_dir):
    rows = pq.read_table(f"{data_dir}/roster_entries.parquet").to_pylist()
    return list({r["entry_id"]: r for r in rows}.values())


def _lists_from(df):
    out: dict[int, list[tuple]] = {}
    for r in sorted(df.collect(), key=lambda r: (r.roster_id, r.pos)):
        out.setdefault(r.roster_id, []).append((r.source, r.item_id, r.salary))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roster_maintenance_matches_step_by_step(spark, folder, scratch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    entries = _distinct_entries(data_dir)
    hires = pq.read_table(f"{data_dir}/hire_batches.parquet").to_pylist()
    expected = {r: l for r, l in simulate_batches(entries, hires).items() if l}
    got = _lists_from(plans.roster_maintenance(spark, data_dir, output=f"{scratch}/r", rejected_output=f"{scratch}/x"))
    assert got == expected


def test_roster_maintenance_mixed_history(spark, scratch):
    # Made-up roster with ties, NULLs and sorted batches between fronts and backs.
    entries = entry_rows([120.0, None, 90.0, 120.0, 130.0])
    hires = [
        (101, 1, 1, 1, 120.0, "front", ts(10)),
        (102, 2, 1, 1, 130.0, "back", ts(11)),
        (103, 2, 1, 2, None, "back", ts(11)),
        (104, 3, 1, 1, 120.0, "sorted", ts(12)),
        (105, 3, 1, 2, None, "sorted", ts(12)),
        (106, 3, 1, 3, 50.0, "sorted", ts(12)),
        (107, 4, 1, 1, 120.0, "front", ts(13)),
        (108, 5, 1, 1, 90.0, "back", ts(14)),
        (109, 6, 1, 1, 120.0, "sorted", ts(15)),
        (110, 7, 1, 1, 1.0, "front", ts(16)),
        (111, 8, 1, 1, 2.0, "Front", ts(17)),
        (112, 9, 1, 1, 3.0, "back", ts(18)),
        (113, 10, 2, 1, 7.0, "sorted", ts(19)),
    ]
    d = write_tables(spark, scratch, roster_entries=entries, hire_batches=hires)
    names = ["hire_id", "batch_id", "roster_id", "batch_pos", "salary", "placement", "requested_at"]
    as_dicts = [dict(zip(names, h)) for h in hires]
    entry_names = ["entry_id", "roster_id", "seq", "emp_id", "salary", "recorded_at", "loaded_at"]
    expected = simulate_batches([dict(zip(entry_names, e)) for e in entries], as_dicts)
    got = _lists_from(plans.roster_maintenance(spark, d, output=f"{scratch}/r", rejected_output=f"{scratch}/x"))
    assert got == expected
    rejected = plans.invalid_hire_batches(spark, d, output=f"{scratch}/rej")
    assert [r.hire_id for r in rejected.collect()] == [111]


def test_text_edits_match_python(spark):
    for folder in ["sf0.01", "odd"]:
        data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        notes = pq.read_table(f"{data_dir}/staff_notes.parquet").to_pylist()
        suffix = " and goodbye python!"
        expected = {}
        for n in notes:
            b = n["body"]
            expected[n["note_id"]] = (
                None if b is None else b[::-1],
                None if b is None else b.lower(),
                None if b is None else b.replace("!", ""),
                None if b is None else b.replace("!", "") + suffix,
            )
        got = {r.note_id: (r.reversed, r.lowered, r.no_bang, r.with_suffix) for r in plans.text_edits_report(spark, data_dir).collect()}
        assert got == expected


def test_text_edit_example(spark, scratch):
    d = write_tables(spark, scratch, staff_notes=[(1, 1, "en", "Hi, Team!", ts(0)), (2, 2, "en", "", ts(1)), (3, 3, "en", None, ts(2))])
    got = {r.note_id: tuple(r)[1:] for r in plans.text_edits_report(spark, d).collect()}
    assert got[1] == ("!maeT ,iH", "hi, team!", "Hi, Team", "Hi, Team and goodbye python!")
    assert got[2] == ("", "", "", " and goodbye python!")
    assert got[3] == (None, None, None, None)


def _cents(x: float) -> str:
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_net_pay_lines_match_python(spark, sf001):
    templates = pq.read_table(f"{sf001}/message_templates.parquet").to_pylist()
    template = next(t["template"] for t in templates if t["active"] and t["kind"] == "net_pay" and t["lang"] == "ru")
    pay = {r.emp_id: r.net_monthly_pay for r in plans.net_pay_payroll(spark, sf001).collect()}
    got = {r.emp_id: r.line for r in plans.net_pay_lines(spark, sf001).collect()}
    assert got.keys() == pay.keys()
    for emp, amount in pay.items():
        assert got[emp] == template.replace("%.2f", _cents(amount)).replace("%%", "%")


def test_cents_rounding_rule(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (7.250000000000001,), (100050.0,), (-2.675,)], "x double")
    got = [r[0] for r in df.select(F.printf(F.lit("%.2f"), F.col("x"))).collect()]
    assert got == [_cents(x) for x in (1.005, 0.125, 7.250000000000001, 100050.0, -2.675)]


def _salaries_by_roster(data_dir):
    out: dict[int, list[float]] = {}
    for r in _distinct_entries(data_dir):
        s = _clean(r["salary"])
        if s is not None:
            out.setdefault(r["roster_id"], []).append(s)
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    values = _salaries_by_roster(data_dir)
    rows = plans.approx_salary_quantiles(spark, data_dir).collect()
    assert {(r.roster_id, r.p) for r in rows} == {(k, p) for k in values for p in (0.25, 0.5, 0.75, 0.9)}
    for r in rows:
        v = values[r.roster_id]
        n = len(v)
        assert r.n_salaries == n
        rank = max(1, math.ceil(r.p * n))
        allowed = {v[j - 1] for j in range(1, n + 1) if abs(j - rank) <= 0.01 * n}
        assert r.quantile in allowed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_split_within_rank_error(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    values = _salaries_by_roster(data_dir)
    by_roster: dict[int, list[tuple]] = {}
    for r in plans.approx_median_split(spark, data_dir).collect():
        by_roster.setdefault(r.roster_id, []).append((r.salary, r.side))
    assert by_roster.keys() == values.keys()
    for roster, rows in by_roster.items():
        v = values[roster]
        n = len(v)
        r, e = math.ceil(n / 2), math.floor(0.01 * n)
        lo, hi = v[max(1, r - e) - 1], v[min(n, r + e) - 1]
        assert len(rows) == n
        for salary, side in rows:
            if salary > hi:
                assert side == "upper"
            elif salary < lo:
                assert side == "lower"
        uppers = [s for s, side in rows if side == "upper"]
        lowers = [s for s, side in rows if side == "lower"]
        assert not uppers or not lowers or max(lowers) < min(uppers)


def test_numbering_does_not_depend_on_partitioning(spark, sf001):
    from payframe.plans.roster import entries

    df = entries(spark, sf001)
    results = []
    for blocks, parts in [(1, 1), (3, 5), (16, 2)]:
        numbered = number_rows(df.repartition(parts), order_by=["seq"], partition_by=["roster_id"], blocks=blocks)
        results.append(sorted((r.entry_id, r.position) for r in numbered.select("entry_id", "position").collect()))
    assert results[0] == results[1] == results[2]
    by_roster: dict[int, list[int]] = {}
    for r in number_rows(df, order_by=["seq"], partition_by=["roster_id"], blocks=7).collect():
        by_roster.setdefault(r.roster_id, []).append(r.position)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in by_roster.values())


def test_merge_is_idempotent(spark, sf001):
    table = plans.upsert_pay_records(spark, sf001)
    from payframe.plans.pay import UPSERT_CUTOFF, _payroll_with_receipt, parsed

    update = _payroll_with_receipt(parsed(spark, sf001).where(F.col("received_at") >= F.lit(UPSERT_CUTOFF)))
    again = merge_payroll(table, update)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))
