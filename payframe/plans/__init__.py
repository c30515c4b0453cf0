"""Batch jobs.  Every public job takes ``(spark, data_dir)`` plus keyword parameters."""

from payframe.plans.costs import (
    payroll_cost_bridge,
    payroll_cost_over_time,
    salary_at_submission,
    suspicious_salaries,
)
from payframe.plans.hires import (
    append_hires,
    insert_hires_sorted,
    invalid_hire_batches,
    prepend_hires,
    roster_maintenance,
)
from payframe.plans.history import annual_tax_statement, monthly_payroll, payroll_reconciliation, rosters_as_of
from payframe.plans.notes import index_notes, note_search, search_notes, text_edits_report
from payframe.plans.pay import (
    net_monthly_pay,
    net_pay_payroll,
    parse_pay_submissions,
    quarantine_pay_submissions,
    upsert_pay_records,
)
from payframe.plans.reports import (
    deviation_lines,
    extremes_lines,
    indexation_lines,
    net_pay_lines,
    threshold_lines,
    write_report_lines,
)
from payframe.plans.roster import (
    approx_median_split,
    approx_salary_quantiles,
    compound_indexation,
    count_at_least_by_roster,
    count_at_most_by_roster,
    deviation_report,
    global_deviation_from_mean,
    global_salary_summary,
    indexation_report,
    indexed_threshold_positions,
    insert_value_sorted,
    load_roster_entries,
    late_entries_report,
    number_roster_rows,
    number_rows_global,
    positions_at_least_global,
    roster_salary_changes,
    roster_salary_summary,
    slice_sorted_roster,
    sort_all_ascending,
    sort_roster_ascending,
    split_sorted_at_value,
    threshold_positions_report,
)
from payframe.plans.submissions import employees_by_period, payroll_rollup, submission_sessions

__all__ = [
    "annual_tax_statement",
    "append_hires",
    "approx_median_split",
    "approx_salary_quantiles",
    "compound_indexation",
    "count_at_least_by_roster",
    "count_at_most_by_roster",
    "deviation_lines",
    "deviation_report",
    "employees_by_period",
    "extremes_lines",
    "global_deviation_from_mean",
    "global_salary_summary",
    "indexation_lines",
    "indexation_report",
    "indexed_threshold_positions",
    "index_notes",
    "insert_hires_sorted",
    "insert_value_sorted",
    "invalid_hire_batches",
    "late_entries_report",
    "load_roster_entries",
    "monthly_payroll",
    "net_monthly_pay",
    "net_pay_lines",
    "net_pay_payroll",
    "note_search",
    "number_roster_rows",
    "number_rows_global",
    "parse_pay_submissions",
    "payroll_cost_bridge",
    "payroll_cost_over_time",
    "payroll_reconciliation",
    "payroll_rollup",
    "positions_at_least_global",
    "prepend_hires",
    "quarantine_pay_submissions",
    "roster_maintenance",
    "roster_salary_changes",
    "roster_salary_summary",
    "rosters_as_of",
    "salary_at_submission",
    "search_notes",
    "slice_sorted_roster",
    "sort_all_ascending",
    "sort_roster_ascending",
    "split_sorted_at_value",
    "submission_sessions",
    "suspicious_salaries",
    "text_edits_report",
    "threshold_lines",
    "threshold_positions_report",
    "upsert_pay_records",
    "write_report_lines",
]
