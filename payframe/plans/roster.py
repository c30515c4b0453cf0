"""Roster jobs: clean entries, summaries, deviations, positions, sorting and indexation.

Each job reads the raw ``roster_entries`` table from ``data_dir``, collapses repeated
deliveries and blanks non-finite salaries (``distinct_entries``), then runs one report.
Reports that promise a position or rank use ``number_rows``, which numbers rows without
gathering a roster, or the whole table, in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payframe.functions.numeric import round_half_up, truncate_to_int
from payframe.operators.cleaning import ENTRY_COLUMNS, clean_salary, distinct_entries
from payframe.operators.deviation import deviation_from_group_mean, deviation_from_overall_mean
from payframe.operators.lists import insert_value
from payframe.operators.numbering import number_rows
from payframe.operators.quantiles import (
    DEFAULT_ACCURACY,
    DEFAULT_PROBABILITIES,
    median_split,
    roster_quantiles,
)
from payframe.operators.stats import (
    SUMMARY_COLUMNS,
    count_at_least,
    count_at_most,
    salary_summary,
)
from payframe.session import scratch_path
from payframe.sources.tables import read_table, write_and_reload

# The report constants: the salary threshold, the yearly raise factor and the value
# inserted into sorted lists.
THRESHOLD = 120.0
RAISE_FACTOR = 1.07
INSERT_VALUE = 130.0
RAISE_YEARS = 5

# The first Monday after 1970-01-01, in days.
FIRST_MONDAY = 4


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct roster entries with non-finite salaries as NULL."""
    return distinct_entries(read_table(spark, data_dir, "roster_entries"))


def _sorted_by_salary(df: DataFrame, name: str = "rank") -> DataFrame:
    """Per-roster place in ascending salary order, NULLs last, ties by seq."""
    return number_rows(
        df,
        order_by=[F.col("salary").asc_nulls_last(), F.col("seq").asc()],
        partition_by=["roster_id"],
        name=name,
    )


def _by_list_order(df: DataFrame) -> DataFrame:
    """Per-roster 1-based position in seq order."""
    return number_rows(df, order_by=["seq"], partition_by=["roster_id"], name="position")


def load_roster_entries(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the clean entries table (one row per entry_id) and return it read back.

    The write replaces the folder, so a rerun gives the same table, never a doubled one.
    """
    clean = entries(spark, data_dir).select(*ENTRY_COLUMNS)
    return write_and_reload(clean, output or scratch_path(spark, "roster-entries"))


def deviation_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each entry's direction and rounded percent deviation from its roster's mean."""
    report = deviation_from_group_mean(entries(spark, data_dir), ["roster_id"], "roster_mean")
    report = report.select(
        "entry_id",
        "roster_id",
        "seq",
        "salary",
        truncate_to_int(F.col("salary")).alias("salary_int"),
        "roster_mean",
        "direction",
        "deviation_pct",
    )
    return write_and_reload(report, output or scratch_path(spark, "deviation-report"))


def global_deviation_from_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's direction and rounded percent deviation from the overall mean."""
    report = deviation_from_overall_mean(entries(spark, data_dir), "mean")
    return report.select(
        "entry_id",
        "salary",
        truncate_to_int(F.col("salary")).alias("salary_int"),
        "mean",
        "direction",
        "deviation_pct",
    )


def roster_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_summary(entries(spark, data_dir), ["roster_id"]).select("roster_id", *SUMMARY_COLUMNS)


def global_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one row, even for an empty table."""
    return salary_summary(entries(spark, data_dir), []).select(*SUMMARY_COLUMNS)


def count_at_most_by_roster(spark: SparkSession, data_dir: str, value: float = INSERT_VALUE) -> DataFrame:
    return count_at_most(entries(spark, data_dir), value)


def count_at_least_by_roster(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    return count_at_least(entries(spark, data_dir), threshold)


def number_roster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of every entry in its roster's seq order, without gaps."""
    return _by_list_order(entries(spark, data_dir)).select(
        "roster_id", "position", "entry_id", "seq", "salary"
    )


def number_rows_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of every entry over the whole table in (roster_id, seq) order."""
    numbered = number_rows(entries(spark, data_dir), order_by=["roster_id", "seq"], name="position")
    return numbered.select("position", "entry_id", "roster_id", "seq", "salary")


def threshold_positions_report(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Entries with salary >= threshold and their original position."""
    return positions_at_least(entries(spark, data_dir), threshold)


def positions_at_least(clean_entries: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Entries with salary >= threshold and their place among all entries of their roster."""
    numbered = _by_list_order(clean_entries)
    return numbered.where(F.col("salary") >= F.lit(threshold)).select(
        "roster_id",
        "position",
        "entry_id",
        "salary",
        truncate_to_int(F.col("salary")).alias("salary_int"),
    )


def positions_at_least_global(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """The whole table as one list in (roster_id, seq) order, filtered after numbering."""
    numbered = number_rows(entries(spark, data_dir), order_by=["roster_id", "seq"], name="position")
    return numbered.where(F.col("salary") >= F.lit(threshold)).select(
        "position",
        "entry_id",
        "roster_id",
        "salary",
        truncate_to_int(F.col("salary")).alias("salary_int"),
    )


def raised(salary: Column, factor: float = RAISE_FACTOR) -> Column:
    """salary * factor in double, rounded half up to BIGINT."""
    return round_half_up(salary * F.lit(factor))


def indexed_threshold_positions(
    spark: SparkSession, data_dir: str, factor: float = RAISE_FACTOR, threshold: float = THRESHOLD
) -> DataFrame:
    """Entries whose raised salary reaches the threshold, with their original positions."""
    numbered = _by_list_order(entries(spark, data_dir)).withColumn("raised", raised(F.col("salary"), factor))
    return numbered.where(F.col("raised") >= F.lit(threshold)).select(
        "roster_id", "position", "entry_id", "salary", "raised"
    )


def indexation_report(spark: SparkSession, data_dir: str, factor: float = RAISE_FACTOR) -> DataFrame:
    """Salaries in ascending order with their raised amounts; one sort serves both columns."""
    with_salary = entries(spark, data_dir).where(F.col("salary").isNotNull())
    ranked = _sorted_by_salary(with_salary)
    return ranked.select("roster_id", "rank", "entry_id", "salary", raised(F.col("salary"), factor).alias("raised"))


def compound_indexation(
    spark: SparkSession, data_dir: str, factor: float = RAISE_FACTOR, years: int = RAISE_YEARS
) -> DataFrame:
    """Year-by-year raised amounts, each year rounded before the next raise."""
    df = entries(spark, data_dir).where(F.col("salary").isNotNull()).select("entry_id", "roster_id", "salary")
    previous = F.col("salary")
    for year in range(1, years + 1):
        df = df.withColumn(f"_y{year}", round_half_up(previous * F.lit(factor)))
        previous = F.col(f"_y{year}").cast("double")
    amounts = F.array(*[F.col(f"_y{y}") for y in range(1, years + 1)])
    return df.select("entry_id", "roster_id", F.posexplode(amounts).alias("_i", "amount")).select(
        "entry_id", "roster_id", (F.col("_i") + F.lit(1)).cast("int").alias("year"), "amount"
    )


def sort_roster_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sorted_by_salary(entries(spark, data_dir)).select("roster_id", "rank", "entry_id", "seq", "salary")


def sort_all_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stable ascending order over the whole table; equal salaries by (roster_id, seq)."""
    ranked = number_rows(
        entries(spark, data_dir),
        order_by=[F.col("salary").asc_nulls_last(), F.col("roster_id").asc(), F.col("seq").asc()],
        name="rank",
    )
    return ranked.select("rank", "entry_id", "roster_id", "seq", "salary")


#: Slices that end here or earlier need no numbering of whole rosters.
SHORT_SLICE = 10_000


def slice_sorted_roster(spark: SparkSession, data_dir: str, start: int = 0, stop: int = 5) -> DataFrame:
    """Places [start, stop) (0-based, half-open, clamped) of each roster's ascending order."""
    if stop <= SHORT_SLICE:
        # Each task drops what lies past ``stop`` before the shuffle, however large the roster.
        order = Window.partitionBy("roster_id").orderBy(F.col("salary").asc_nulls_last(), "seq")
        ranked = entries(spark, data_dir).withColumn("rank", F.row_number().over(order).cast("bigint"))
    else:
        ranked = _sorted_by_salary(entries(spark, data_dir))
    return ranked.where((F.col("rank") > F.lit(start)) & (F.col("rank") <= F.lit(stop))).select(
        "roster_id", "rank", "entry_id", "salary"
    )


def split_sorted_at_value(spark: SparkSession, data_dir: str, value: float = INSERT_VALUE) -> DataFrame:
    """Head/tail split at the insertion point of value.

    The first k places of an ascending, NULLs-last order are exactly the salaries <= value,
    so the side follows from the salary itself; no per-roster count is joined back.
    """
    ranked = _sorted_by_salary(entries(spark, data_dir))
    side = F.when(F.col("salary") <= F.lit(value), F.lit("head")).otherwise(F.lit("tail"))
    return ranked.select("roster_id", "rank", "entry_id", "salary", side.alias("side"))


def insert_value_sorted(spark: SparkSession, data_dir: str, value: float = INSERT_VALUE) -> DataFrame:
    return insert_value(entries(spark, data_dir), value)


def approx_salary_quantiles(
    spark: SparkSession,
    data_dir: str,
    probabilities: tuple[float, ...] = DEFAULT_PROBABILITIES,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    return roster_quantiles(entries(spark, data_dir), probabilities, accuracy)


def approx_median_split(spark: SparkSession, data_dir: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    return median_split(entries(spark, data_dir), accuracy)


def late_entries_report(spark: SparkSession, data_dir: str, late_days: int = 14) -> DataFrame:
    """Per roster and week of arrival, the entries that came ``late_days`` or more after recording.

    Weeks start on Monday, UTC; only weeks with a late entry are listed.
    """
    late = F.col("loaded_at") - F.col("recorded_at") >= F.expr(f"interval {late_days * 24} hours")
    day = F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")
    week = F.date_from_unix_date(day - F.pmod(day - F.lit(FIRST_MONDAY), F.lit(7))).alias("week_start")
    counts = entries(spark, data_dir).groupBy("roster_id", week).agg(
        F.count_if(late).alias("n_late"), F.count(F.lit(1)).alias("n_entries")
    )
    return counts.where(F.col("n_late") > 0)


def roster_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change from one recorded salary of a position to the next.

    A position's salaries are its entry's own and those of its revisions; of several
    recorded at the same time the newest revision counts.
    """
    positions = entries(spark, data_dir).where(F.col("emp_id").isNotNull())
    revisions = clean_salary(read_table(spark, data_dir, "salary_revisions").dropDuplicates(["revision_id"]))
    own = positions.select("entry_id", "recorded_at", "salary", F.lit(None).cast("bigint").alias("revision_id"))
    salaries = own.unionByName(revisions.select("entry_id", "recorded_at", "salary", "revision_id"))
    # In Spark's order of structs a NULL revision_id, the entry's own, comes before any other.
    recorded = (
        salaries.where(F.col("salary").isNotNull())
        .groupBy("entry_id", "recorded_at")
        .agg(F.max(F.struct("revision_id", "salary"))["salary"].alias("salary"))
    )
    previous = F.lag("salary").over(Window.partitionBy("entry_id").orderBy("recorded_at"))
    changes = recorded.withColumn("previous_salary", previous).where(F.col("previous_salary").isNotNull())
    return changes.join(positions.select("entry_id", "emp_id", "roster_id"), on="entry_id").select(
        "emp_id",
        "roster_id",
        "entry_id",
        "recorded_at",
        "previous_salary",
        "salary",
        (F.col("salary") - F.col("previous_salary")).alias("change"),
    )
