"""Running totals and exact medians of groups that may hold a large share of all rows.

A window over a group runs in one task, which is fine as long as the group has no more rows
than a task's share.  The rows of larger groups are sorted and cut into ranges, so that such a
group spans many of them; the functions add up inside each range and put the totals of the
earlier ranges on top.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from payframe.functions.numeric import exact_sum
from payframe.session import Scratch

_RANGE = "_rs_range"
#: About how many rows a task sorts, however many there are in all.
_TASK_ROWS = 500_000


def _running(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str | Column],
    partition_by: Sequence[str],
    gather: Callable[[Column], Column],
    put_together: Callable[[Column, Column, DataType], Column],
) -> DataFrame:
    scratch, groups, counted = Scratch(df.sparkSession, "running"), list(partition_by), Observation()
    # Stored rows are not computed once more to find the large groups.  Any other group is one range.
    placed = scratch.save(df.observe(counted, F.count(F.lit(1)).alias("n")).withColumn(_RANGE, F.lit(0)))
    n_rows = counted.get["n"]
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, n_rows // _TASK_ROWS + 1)
    sizes = placed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rs_rows"))
    # Fewer groups than tasks can have more than a task's share.
    large = scratch.save(sizes.where(F.col("_rs_rows") > n_rows // tasks).select(*groups))
    before = None
    if not large.isEmpty():
        whole = placed.join(large, groups, "left_anti")
        # Finding the bounds of the ranges reads these rows once more, so they are stored apart.
        rows = scratch.save(placed.join(large, groups, "left_semi"))
        ranges = rows.repartitionByRange(tasks, *groups, *order_by).withColumn(_RANGE, F.spark_partition_id() + 1)
        ranges = scratch.save(ranges)
        scratch.drop(rows)
        by_range = Window.partitionBy(*groups).orderBy(_RANGE)
        earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
        per_range = ranges.groupBy(_RANGE, *groups).agg(*[gather(F.col(c)).alias(c) for c in columns])
        before = per_range.select(
            _RANGE, *groups, *[gather(F.col(c)).over(earlier).alias(f"_rs_{c}") for c in columns],
            F.row_number().over(by_range).alias("_rs_place"),
        )
        # At most one group of a range began in an earlier one.
        before = scratch.save(before.where("_rs_place > 1").drop("_rs_place"))
        placed = ranges.unionByName(whole)
    so_far = Window.partitionBy(_RANGE, *groups).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    found = placed.repartition(tasks, _RANGE, *groups).withColumns({c: gather(F.col(c)).over(so_far) for c in columns})
    types = {c: found.schema[c].dataType for c in columns}
    if before is None:
        found = found.withColumns({f"_rs_{c}": F.lit(None).cast(kind) for c, kind in types.items()})
    else:
        # Earlier totals are joined after the sort, which then holds narrower rows.
        found = found.join(before, [_RANGE, *groups], "left")
    totals = {c: put_together(F.col(c), F.col(f"_rs_{c}"), kind) for c, kind in types.items()}
    return found.withColumns(totals).select(df.columns)


def running_sums(
    df: DataFrame, sums: Sequence[str], order_by: Sequence[str | Column], partition_by: Sequence[str]
) -> DataFrame:
    """Replace each of the columns ``sums`` by its total from the group's first row up to this one.

    Rows with equal ``order_by`` values follow each other in any order.  Group columns must not
    be NULL.  NULLs add nothing.
    """
    return _running(df, sums, order_by, partition_by, F.sum, exact_sum)


def running_minimum(
    df: DataFrame, column: str, order_by: Sequence[str | Column], partition_by: Sequence[str]
) -> DataFrame:
    """Replace ``column`` by its least value from the group's first row up to this one, NULLs aside."""
    return _running(df, [column], order_by, partition_by, F.min, lambda a, b, _: F.least(a, b))


def exact_medians(df: DataFrame, value: str, group: str, name: str = "median") -> DataFrame:
    """The lower median of ``value`` in each group: of n values in order, the one at place ceil(n / 2).

    Equal values are counted before they are sorted, so the sort holds each only once.
    NULL values are left out, and groups without others have no row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    reached = running_sums(counts, ["_n"], [value], [group])
    middle = reached.groupBy(group).agg(F.expr("(max(_n) + 1) div 2").alias("_middle"))
    beyond = reached.join(middle, group).where(F.col("_n") >= F.col("_middle"))
    return beyond.groupBy(group).agg(F.min(value).alias(name))
