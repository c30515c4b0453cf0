"""Dense 1-based row numbering that scales past a single task.

``row_number()`` over an unpartitioned window moves every row into one task, and over a
window partitioned by roster it moves a whole roster into one task; one roster may hold a
large share of all rows.  ``number_rows`` instead

1. range-partitions the rows on (group keys, order keys) into blocks of similar size, so
   a large group is split across many blocks,
2. writes that layout as a parquet table in the shared checkpoint folder, which pins
   every row to its block (the range bounds come from sampling, so recomputing them
   could move rows), survives executor loss and cuts the lineage; the offsets below
   read back only the block and group columns, and the table goes when the session ends,
3. numbers rows inside each block from their place in the sorted block,
4. adds, per (block, group), the count of the group's rows in earlier blocks.

Step 4 only needs one row per (block, group); Spark's adaptive execution broadcasts it
when it is small and shuffles it on (block, group), which is never skewed, when it is not.
The only single-partition step is a running sum over one row per (block, group).

The caller's keys must define a total order (add a unique tie-breaker); otherwise the
numbering of equal rows is arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payframe.session import Scratch

_BLOCK = "_nr_block"
_LOCAL = "_nr_local"
_FIRST = "_nr_first"
_COUNT = "_nr_count"
_BEFORE = "_nr_before"


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "position",
    blocks: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order_by`` order within its group.

    ``order_by`` holds column names (ascending) or sort expressions such as
    ``F.col("salary").asc_nulls_last()``.  Group columns must not be NULL.  ``blocks``
    fixes the number of range blocks; by default Spark sizes them.
    """
    groups = list(partition_by)
    keys = [F.col(g).asc() for g in groups] + [_sort_key(c) for c in order_by]

    # monotonically_increasing_id is (partition index << 33) + row index in the partition;
    # after the sort it is the row's place inside its block.
    # Without an explicit block count, adaptive execution merges neighbouring ranges up to
    # its advisory partition size; merged ranges stay contiguous, so blocks stay in order.
    ranged = df.repartitionByRange(blocks, *keys) if blocks else df.repartitionByRange(*keys)
    placed = (
        ranged.sortWithinPartitions(*keys)
        .withColumn(_BLOCK, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_BLOCK).cast("bigint"), 33),
        )
    )
    placed = Scratch(df.sparkSession, "numbered-blocks").save(placed)

    per_block = placed.groupBy(_BLOCK, *groups).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(_LOCAL).alias(_FIRST)
    )
    running = (
        Window.partitionBy(*groups).orderBy(_BLOCK) if groups else Window.orderBy(_BLOCK)
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        _BLOCK,
        *groups,
        _FIRST,
        F.coalesce(F.sum(_COUNT).over(running), F.lit(0)).alias(_BEFORE),
    )
    if not groups:
        # One row per block: a proven bound, so broadcast it outright.
        offsets = F.broadcast(offsets)
    numbered = placed.join(offsets, on=[_BLOCK, *groups], how="inner")
    position = F.col(_BEFORE) + F.col(_LOCAL) - F.col(_FIRST) + F.lit(1)
    return numbered.withColumn(name, position.cast("bigint")).drop(_BLOCK, _LOCAL, _FIRST, _BEFORE)
