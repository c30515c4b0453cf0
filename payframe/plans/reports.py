"""Report sentences: typed report rows filled into the stored templates of one language.

The active templates are a handful of rows, so they are broadcast to the report rows.
A left join keeps every report row: a row whose template or argument is missing gets a
NULL line, never the word 'null'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.functions.numeric import truncate_to_int
from payframe.functions.templates import active_templates, fill_template, template_for
from payframe.operators.cleaning import clean_salary
from payframe.operators.stats import extremes
from payframe.plans.pay import payroll_table
from payframe.plans.roster import (
    RAISE_FACTOR,
    THRESHOLD,
    deviation_report,
    indexation_report,
    threshold_positions_report,
)
from payframe.session import scratch_path
from payframe.sources.tables import read_table, read_text_lines, write_text_lines

DEFAULT_LANG = "ru"


def templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_templates")


def _attach(report: DataFrame, spark: SparkSession, data_dir: str, lang: str, kind: str) -> DataFrame:
    """Add column ``template_<kind>`` (NULL when the language has no active template)."""
    tpl = F.broadcast(template_for(templates(spark, data_dir), lang, kind))
    return report.join(tpl, how="left")


def deviation_lines(spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG) -> DataFrame:
    """One sentence per entry: salary and percent above or below the roster mean."""
    report = deviation_report(spark, data_dir)
    kind = F.when(F.col("direction") == F.lit("above"), F.lit("deviation_above")).when(
        F.col("direction") == F.lit("below"), F.lit("deviation_below")
    )
    tpl = F.broadcast(
        active_templates(templates(spark, data_dir), lang, ["deviation_above", "deviation_below"])
    )
    joined = report.withColumn("kind", kind).join(tpl, on="kind", how="left")
    line = fill_template(F.col("template"), F.col("salary_int"), F.col("deviation_pct"))
    return joined.select("entry_id", "roster_id", line.alias("line"))


def threshold_lines(
    spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG, threshold: float = THRESHOLD
) -> DataFrame:
    report = _attach(threshold_positions_report(spark, data_dir, threshold), spark, data_dir, lang, "at_threshold")
    line = fill_template(F.col("template_at_threshold"), F.col("salary_int"), F.col("position"))
    return report.select("roster_id", "position", line.alias("line"))


def indexation_lines(
    spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG, factor: float = RAISE_FACTOR
) -> DataFrame:
    report = _attach(indexation_report(spark, data_dir, factor), spark, data_dir, lang, "indexed")
    line = fill_template(F.col("template_indexed"), truncate_to_int(F.col("salary")), F.col("raised"))
    return report.select("roster_id", "rank", line.alias("line"))


def extremes_lines(spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG) -> DataFrame:
    """Highest and lowest salary per roster, as numbers and as sentences."""
    ext = extremes(clean_salary(read_table(spark, data_dir, "roster_entries")))
    ext = _attach(_attach(ext, spark, data_dir, lang, "highest"), spark, data_dir, lang, "lowest")
    return ext.select(
        "roster_id",
        "max_salary",
        "min_salary",
        fill_template(F.col("template_highest"), truncate_to_int(F.col("max_salary"))).alias("highest_line"),
        fill_template(F.col("template_lowest"), truncate_to_int(F.col("min_salary"))).alias("lowest_line"),
    )


def net_pay_lines(spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG) -> DataFrame:
    table = _attach(payroll_table(spark, data_dir), spark, data_dir, lang, "net_pay")
    line = fill_template(F.col("template_net_pay"), F.col("net_monthly_pay"))
    return table.select("emp_id", line.alias("line"))


def write_report_lines(
    spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG, output: str | None = None
) -> DataFrame:
    """Write the non-NULL deviation sentences as UTF-8 text and return the lines read back.

    The write replaces the folder's content, so a rerun never appends.
    """
    path = output or scratch_path(spark, "deviation-lines")
    lines = deviation_lines(spark, data_dir, lang).where(F.col("line").isNotNull())
    write_text_lines(lines, path)
    return read_text_lines(spark, path)
