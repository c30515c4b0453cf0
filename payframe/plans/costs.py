"""Jobs that follow salaries through time: what rosters cost, and what changed it.

All of them start from the steps of each position's salary: the moments at which another
salary came into force, with the one before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from payframe.functions.numeric import exact_sum, sum_parts, total_of, value_parts
from payframe.operators.cleaning import clean_salary
from payframe.operators.pay import with_net_pay
from payframe.operators.running import exact_medians, running_sums
from payframe.plans.history import PAYROLL_YEAR
from payframe.plans.pay import parsed
from payframe.session import Scratch
from payframe.sources.tables import read_table

#: A salary this many times above or below its roster's median is suspicious.
SUSPICIOUS_FACTOR = 10
PARTS = ["small", "large", "huge"]


def _in_order() -> WindowSpec:
    """Recorded salaries of a position, oldest first.  All windows share this order, so rows are sorted once.

    In Spark's order a NULL revision_id, the entry's own, comes before any other.
    """
    return Window.partitionBy("entry_id").orderBy("recorded_at", "revision_id", "salary")


def _recorded_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries of entries and of revisions as delivered; only an entry's own has its ``position``."""
    entries = read_table(spark, data_dir, "roster_entries").select(
        "entry_id",
        F.struct("roster_id", "emp_id", F.col("recorded_at").alias("opened_at")).alias("position"),
        "recorded_at",
        F.lit(None).cast("bigint").alias("revision_id"),
        "salary",
    )
    revisions = read_table(spark, data_dir, "salary_revisions").select("entry_id", "recorded_at", "revision_id", "salary")
    both = clean_salary(entries.unionByName(revisions, allowMissingColumns=True))
    position = F.max("position").over(_in_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return both.withColumn("own", F.col("position").isNotNull()).withColumn("position", position).where("position is not null")


def salary_steps(
    spark: SparkSession, data_dir: str, period: Callable[[Column], Column] = lambda moment: moment
) -> DataFrame:
    """Every moment at which a position opened or another salary came into force there.

    Returns entry_id, roster_id, emp_id, changed_at, opened (true for the position's first
    row), previous_salary and salary, NULL where there was or is none.  A NULL salary leaves the
    earlier one in force; at equal times the newest revision counts, and any revision comes
    before the entry's own salary.  ``period`` maps moments to longer periods, such as months, in the
    same order; a step then leads from the last salary before a period to the last one in it.
    """
    recorded, in_order = _recorded_salaries(spark, data_dir), _in_order()
    # What was recorded before the position opened comes into force with it.
    changed_at = period(F.greatest("recorded_at", "position.opened_at"))
    known = F.last("salary", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    moments = recorded.withColumns({"changed_at": changed_at, "in_force": known})
    following = F.lead(F.struct("changed_at")).over(in_order)
    moments = moments.withColumn("following", following).where(~F.col("following").eqNullSafe(F.struct("changed_at")))
    steps = moments.withColumns(
        {"opened": F.row_number().over(in_order) == 1, "previous_salary": F.lag("in_force").over(in_order)}
    )
    return steps.where(F.col("opened") | ~F.col("in_force").eqNullSafe(F.col("previous_salary"))).select(
        "entry_id", "position.roster_id", "position.emp_id", "changed_at", "opened", "previous_salary",
        F.col("in_force").alias("salary"),
    )


def _change_parts(steps: DataFrame) -> dict[str, Column]:
    """Exact parts of salary minus previous salary."""
    types = dict(zip(PARTS, (f.dataType for f in steps.select(*value_parts("salary").values()).schema)))
    old, new = value_parts("previous_salary"), value_parts("salary")
    return {part: exact_sum(new[part], -old[part], types[part]) for part in PARTS}


def _salaries_gained() -> Column:
    """1 where a position gets its first salary; salaries are never lost."""
    return (F.col("previous_salary").isNull() & F.col("salary").isNotNull()).cast("bigint")


def payroll_cost_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster's number of salaries and their exact total after every moment that changed one."""
    steps = salary_steps(spark, data_dir).where("salary is not null")
    moments = steps.groupBy("roster_id", "changed_at").agg(
        F.count(F.lit(1)).alias("n_changed"),
        F.sum(_salaries_gained()).alias("n_salaries"),
        *[F.sum(part).alias(name) for name, part in _change_parts(steps).items()],
    )
    running = running_sums(moments, ["n_salaries", *PARTS], ["changed_at"], ["roster_id"])
    total = total_of({part: F.col(part) for part in PARTS})
    return running.select("roster_id", "changed_at", "n_changed", "n_salaries", total.alias("total_salary"))


def payroll_cost_bridge(spark: SparkSession, data_dir: str, year: int = PAYROLL_YEAR) -> DataFrame:
    """Why salary cost moved in each month of ``year``, per roster and, with a NULL roster_id, overall.

    The opening total plus new positions, raises and cuts gives the closing total.  A roster has
    rows from the month on in which its first entry was recorded.
    """
    start = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    before, end = dt.date(year - 1, 12, 1), dt.date(year + 1, 1, 1)

    def month(moment: Column) -> Column:
        return F.when(moment < F.lit(start), F.lit(before)).otherwise(F.trunc(moment, "month"))

    # A position's change over a month is that from its last salary before to its last in it.
    moves = salary_steps(spark, data_dir, month).withColumnRenamed("changed_at", "month").where(F.col("month") < F.lit(end))
    old, new = F.col("previous_salary"), F.col("salary")
    kinds = {"new": old.isNull(), "raises": new > old, "cuts": new < old}
    sums = [f"{kind}_{part}" for kind in kinds for part in PARTS]
    changes = _change_parts(moves)
    moved = moves.groupBy("roster_id", "month").agg(
        *[F.sum(F.when(holds, changes[part])).alias(f"{kind}_{part}") for kind, holds in kinds.items() for part in PARTS]
    )
    moved = Scratch(spark, "cost-bridge").save(moved)
    # Months without a change need rows, too.
    later = F.sequence(F.min("month"), F.lit(dt.date(year, 12, 1)), F.expr("interval 1 month"))
    grid = moved.groupBy("roster_id").agg(later.alias("months")).select("roster_id", F.explode("months").alias("month"))
    added = [F.sum(c).cast(moved.schema[c].dataType).alias(c) for c in sums]
    by_roster = moved.unionByName(grid, allowMissingColumns=True).groupBy("roster_id", "month").agg(*added)
    overall = by_roster.groupBy("month").agg(*added).withColumn("roster_id", F.lit(None).cast("bigint"))

    # At most 13 rows of a roster.
    so_far = Window.partitionBy("roster_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    table, closing = by_roster.unionByName(overall), {}
    for part in PARTS:
        kind = moved.schema[f"new_{part}"].dataType
        change = exact_sum(exact_sum(F.col(f"new_{part}"), F.col(f"raises_{part}"), kind), F.col(f"cuts_{part}"), kind)
        closing[part] = F.sum(change).over(so_far).cast(kind)
    totals = {kind: total_of({part: F.col(f"{kind}_{part}") for part in PARTS}) for kind in kinds}
    table = table.select("roster_id", "month", *[total.alias(kind) for kind, total in totals.items()],
                         *[c.alias(part) for part, c in closing.items()])
    table = table.withColumn("closing_total", total_of({part: F.col(part) for part in PARTS}))
    opening = F.coalesce(F.lag("closing_total").over(Window.partitionBy("roster_id").orderBy("month")), F.lit(0.0))
    return table.withColumn("opening_total", opening).where(F.col("month") > F.lit(before)).select(
        "roster_id", "month", "opening_total", F.col("new").alias("new_positions"), "raises", "cuts", "closing_total"
    )


def salary_at_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pay submission beside the salaries its employee had in the rosters at that moment.

    Salary changes and submissions of an employee are put into one order of time; a submission
    then sees the running totals of all changes up to its own moment.
    """
    submissions = with_net_pay(parsed(spark, data_dir).dropDuplicates(["submission_id"]))
    asked = submissions.select(
        F.struct("emp_id").alias("employee"),
        F.col("submitted_at").alias("at"),
        "submission_id",
        F.when(F.col("is_valid"), F.col("net_monthly_pay")).alias("net_monthly_pay"),
    )
    steps = salary_steps(spark, data_dir).where("emp_id is not null")
    changes = steps.select(
        F.struct("emp_id").alias("employee"),
        F.col("changed_at").alias("at"),
        F.col("opened").cast("bigint").alias("n_positions"),
        _salaries_gained().alias("n_salaries"),
        *[part.alias(name) for name, part in _change_parts(steps).items()],
    )
    # A change has no submission_id, so it comes before the submissions of the same moment.
    events = changes.unionByName(asked, allowMissingColumns=True)
    known = running_sums(events, ["n_positions", "n_salaries", *PARTS], ["at", "submission_id"], ["employee"])
    salary = F.when(F.col("n_salaries") > 0, total_of({part: F.col(part) for part in PARTS}))
    return known.where("submission_id is not null").select(
        "submission_id", "employee.emp_id", F.col("at").alias("submitted_at"), "net_monthly_pay", "n_positions",
        salary.alias("roster_salary"), (F.col("net_monthly_pay") / F.lit(1000.0) - salary).alias("difference"),
    )


def suspicious_salaries(spark: SparkSession, data_dir: str, factor: float = SUSPICIOUS_FACTOR) -> DataFrame:
    """Recorded salaries at least ``factor`` times above or below the exact median of their roster."""
    recorded = _recorded_salaries(spark, data_dir).where("salary is not null")
    item = F.when(F.col("own"), F.struct(F.lit("entry").alias("source"), F.col("entry_id").alias("item_id"))).otherwise(
        F.struct(F.lit("revision").alias("source"), F.col("revision_id").alias("item_id"))
    )
    salaries = recorded.select(item.alias("item"), "position.roster_id", "position.emp_id", "salary").dropDuplicates(["item"])
    scratch = Scratch(spark, "suspicious-salaries")
    salaries = scratch.save(salaries)
    medians = scratch.save(exact_medians(salaries, "salary", "roster_id", "median_salary"))
    high = F.col("salary") >= F.lit(float(factor)) * F.col("median_salary")
    low = F.lit(float(factor)) * F.col("salary") <= F.col("median_salary")
    return salaries.join(medians, "roster_id").where(high | low).select(
        "item.*", "roster_id", "emp_id", "salary", "median_salary"
    )
