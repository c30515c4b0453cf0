"""Report sentences filled from stored printf-style templates.

Templates use ``%d`` for a whole number, ``%.2f`` for an amount and ``%%`` for a percent
sign.  ``format_string`` runs Java's formatter with ``Locale.US``: ``%d`` prints plain
digits with a leading '-', and ``%.2f`` rounds the shortest decimal form of the double to
cents, halves away from zero, without grouping.  ``printf`` is the same formatter with a
per-row format column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_template(template: Column, *args: Column) -> Column:
    """The template filled with the arguments in order; NULL when any input is NULL.

    ``format_string`` would print a NULL argument as the word ``null``, so the line is
    guarded instead.
    """
    present = template.isNotNull()
    for a in args:
        present = present & a.isNotNull()
    return F.when(present, F.printf(template, *args))


def active_templates(templates: DataFrame, lang: str, kinds: list[str] | None = None) -> DataFrame:
    """The active template of each kind for one language: (kind, template).

    The template table is tiny and does not grow, and there is exactly one active row per
    (kind, lang), so the result can always be broadcast.
    """
    out = templates.where(F.col("active") & (F.col("lang") == F.lit(lang)))
    if kinds is not None:
        out = out.where(F.col("kind").isin(kinds))
    return out.select("kind", "template")


def template_for(templates: DataFrame, lang: str, kind: str) -> DataFrame:
    """One-row frame holding the active template of one kind, as column ``template_<kind>``."""
    return active_templates(templates, lang, [kind]).select(
        F.col("template").alias(f"template_{kind}")
    )
