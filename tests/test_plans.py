"""Physical plans: no Python evaluation, no cartesian product, and a single-partition
exchange only over aggregated rows (never over the data rows themselves)."""

from __future__ import annotations

import pytest

from payframe import plans

JOBS = [
    "deviation_lines", "threshold_positions_report", "indexation_report", "text_edits_report",
    "prepend_hires", "append_hires", "insert_hires_sorted", "positions_at_least_global",
    "global_deviation_from_mean", "indexed_threshold_positions", "compound_indexation",
    "number_roster_rows", "number_rows_global", "sort_roster_ascending", "sort_all_ascending",
    "slice_sorted_roster", "split_sorted_at_value", "count_at_most_by_roster",
    "count_at_least_by_roster", "insert_value_sorted", "threshold_lines", "indexation_lines",
    "extremes_lines", "net_pay_lines", "roster_salary_summary", "global_salary_summary",
    "net_monthly_pay", "parse_pay_submissions", "approx_salary_quantiles", "approx_median_split",
    "late_entries_report", "roster_salary_changes", "rosters_as_of", "payroll_reconciliation", "monthly_payroll",
    "annual_tax_statement", "payroll_cost_bridge", "payroll_cost_over_time", "salary_at_submission", "suspicious_salaries",
    "submission_sessions", "payroll_rollup",
]


def _plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_distributed(spark, sf0001, name):
    lines = _plan_lines(getattr(plans, name)(spark, sf0001))
    text = "\n".join(lines)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert banned not in text, f"{name} plans {banned}"
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1], f"{name}: single partition over {lines[i + 1].strip()}"
