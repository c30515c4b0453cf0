"""Streaming jobs: a stop and restart loses and doubles nothing, and the final tables equal
the batch jobs over the whole input."""

from __future__ import annotations

import os
import shutil

import pytest

from payframe import plans, streaming
from compare import rows
from tables import split_table, ts, write_tables


def _same(a, b):
    cols = a.columns
    assert sorted(rows(a.toPandas(), cols), key=repr) == sorted(rows(b.select(*cols).toPandas(), cols), key=repr)


def _stage(source, target, name, parts, first):
    """Split a table into parts and hide all but the first ``first`` files for now."""
    paths = split_table(source, name, target, parts)
    held = f"{target}/held-{name}"
    os.makedirs(held)
    for p in paths[first:]:
        shutil.move(p, held)
    return held, f"{target}/{name}.parquet"


def _release(held, folder):
    for f in sorted(os.listdir(held)):
        shutil.move(os.path.join(held, f), folder)


@pytest.mark.parametrize(
    "job, table, batch_job",
    [
        ("stream_roster_load", "roster_entries", "load_roster_entries"),
        ("stream_roster_summary", "roster_entries", "roster_salary_summary"),
        ("stream_threshold_hits", "roster_entries", "threshold_positions_report"),
        ("stream_note_edits", "staff_notes", "text_edits_report"),
        ("stream_pay_ingest", "pay_submissions", "net_pay_payroll"),
    ],
)
def test_restart_resumes_without_loss_or_doubles(spark, sf0001, scratch, job, table, batch_job):
    data = f"{scratch}/data"
    held, folder = _stage(sf0001, data, table, parts=4, first=2)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    run = getattr(streaming, job)
    run(spark, data, output=out, checkpoint=ckpt, max_files_per_trigger=1)
    _release(held, folder)
    final = run(spark, data, output=out, checkpoint=ckpt, max_files_per_trigger=1)
    # a third run with nothing new changes nothing
    again = run(spark, data, output=out, checkpoint=ckpt, max_files_per_trigger=1)
    expected = getattr(plans, batch_job)(spark, sf0001)
    _same(final, expected)
    _same(again, expected)


def test_pay_quarantine_holds_each_invalid_submission_once(spark, sf0001, scratch):
    data = f"{scratch}/data"
    held, folder = _stage(sf0001, data, "pay_submissions", parts=3, first=1)
    q = f"{scratch}/q"
    streaming.stream_pay_ingest(spark, data, output=f"{scratch}/p", quarantine_output=q, checkpoint=f"{scratch}/c", max_files_per_trigger=1)
    _release(held, folder)
    streaming.stream_pay_ingest(spark, data, output=f"{scratch}/p", quarantine_output=q, checkpoint=f"{scratch}/c", max_files_per_trigger=1)
    _same(streaming.read_snapshot(spark, q), plans.quarantine_pay_submissions(spark, sf0001, output=f"{scratch}/qb"))


def test_threshold_hits_move_up_while_entries_arrive(spark, sf0001, scratch):
    """Between runs, the hits are those of all entries so far; the table's end arrives first."""
    data, out, ckpt = f"{scratch}/data", f"{scratch}/out", f"{scratch}/ckpt"
    held, folder = _stage(sf0001, data, "roster_entries", parts=3, first=0)
    seen = []
    for part in sorted(os.listdir(held), reverse=True):
        shutil.move(os.path.join(held, part), folder)
        streaming.stream_threshold_hits(spark, data, output=out, checkpoint=ckpt)
        so_far = f"{scratch}/so-far-{len(seen)}"
        os.makedirs(so_far)
        os.symlink(folder, f"{so_far}/roster_entries.parquet")
        _same(streaming.current_threshold_hits(spark, out), plans.threshold_positions_report(spark, so_far))
        seen.append({r.entry_id: r.position for r in streaming.current_threshold_hits(spark, out).collect()})
    assert len(seen) == 3
    assert any(seen[-1][entry] > position for entry, position in seen[0].items())


def _submission(number, emp, salary, submitted, received):
    """A made-up submission; times are minutes."""
    return (number, emp, salary, "0", "0", ts(submitted), ts(received), "api")


def test_alerts_follow_corrections_at_the_limit(spark, scratch):
    limit = 14 * 24 * 60
    rows = [
        _submission(1, 1, "x", 0, 10), _submission(2, 1, "100", 5, 10 + limit),  # corrected at the limit: too late
        _submission(3, 2, "x", 0, 10), _submission(4, 2, "100", 5, 9 + limit),  # just in time
        _submission(5, 3, "100", 0, 5), _submission(6, 3, "x", 1, 6),  # the valid one is older
        _submission(7, 4, "x", 3, 9), _submission(8, 4, "100", 3, 2),  # same moment, larger id, received before
        _submission(9, None, "100", 0, 1), _submission(9, None, "100", 0, 1),  # nobody can correct it
        _submission(10, 5, "x", 0, 11),  # not due yet
    ]
    for i, order in enumerate([rows, rows[::-1]]):
        data, out, ckpt = (f"{scratch}/{name}{i}" for name in ("data", "out", "ckpt"))
        held, folder = _stage(write_tables(spark, f"{scratch}/all{i}", pay_submissions=order), data, "pay_submissions", 4, 2)
        streaming.uncorrected_pay_alerts(spark, data, output=out, checkpoint=ckpt, max_files_per_trigger=1)
        _release(held, folder)
        streaming.uncorrected_pay_alerts(spark, data, output=out, checkpoint=ckpt, max_files_per_trigger=1)
        found = streaming.current_pay_alerts(spark, out).collect()
        assert sorted(r.submission_id for r in found) == [1, 6, 9]
