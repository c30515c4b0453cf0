"""DataFrame-level building blocks shared by the jobs."""

from payframe.operators.cleaning import (
    clean_salary,
    distinct_entries,
)
from payframe.operators.deviation import (
    deviation_from_group_mean,
    deviation_from_overall_mean,
    deviation_pct,
    direction,
)
from payframe.operators.lists import (
    append_batches,
    apply_batches,
    concat_lists,
    insert_sorted_batches,
    insert_value,
    invalid_hires,
    prepend_batches,
    valid_hires,
)
from payframe.operators.numbering import number_rows
from payframe.operators.pay import (
    merge_payroll,
    net_monthly_pay,
    parse_submissions,
    payroll,
    quarantined,
    with_net_pay,
)
from payframe.operators.quantiles import median_split, roster_quantiles
from payframe.operators.stats import (
    count_at_least,
    count_at_most,
    extremes,
    global_mean,
    group_mean,
    salary_summary,
)

__all__ = [
    "append_batches",
    "apply_batches",
    "clean_salary",
    "concat_lists",
    "count_at_least",
    "count_at_most",
    "deviation_from_group_mean",
    "deviation_from_overall_mean",
    "deviation_pct",
    "direction",
    "distinct_entries",
    "extremes",
    "global_mean",
    "group_mean",
    "insert_sorted_batches",
    "insert_value",
    "invalid_hires",
    "median_split",
    "merge_payroll",
    "net_monthly_pay",
    "number_rows",
    "parse_submissions",
    "payroll",
    "prepend_batches",
    "quarantined",
    "roster_quantiles",
    "salary_summary",
    "valid_hires",
    "with_net_pay",
]
