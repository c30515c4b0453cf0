"""Column-level helpers: numeric rules, strict parsing, text edits and templates."""

from payframe.functions.numeric import (
    finite_or_null,
    mean_of,
    merged_parts,
    round_half_up,
    safe_ratio,
    sum_parts,
    total_of,
    truncate_to_int,
)
from payframe.functions.parse import parse_decimal_number, parse_int_strict
from payframe.functions.templates import active_templates, fill_template, template_for
from payframe.functions.text import (
    DEFAULT_SUFFIX,
    append_text,
    lower_text,
    replace_literal,
    reverse_text,
)

__all__ = [
    "DEFAULT_SUFFIX",
    "active_templates",
    "append_text",
    "fill_template",
    "finite_or_null",
    "lower_text",
    "mean_of",
    "merged_parts",
    "parse_decimal_number",
    "parse_int_strict",
    "replace_literal",
    "reverse_text",
    "round_half_up",
    "safe_ratio",
    "sum_parts",
    "template_for",
    "total_of",
    "truncate_to_int",
]
