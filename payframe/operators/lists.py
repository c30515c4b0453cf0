"""Ordered roster lists: adding hires in front, at the back or in salary order.

A roster's list is its entries in ``seq`` order.  Hire batches change it one after
another, but the final order of every element can be written as one sort key, so a whole
history of batches becomes a single distributed numbering instead of a loop:

* ``front`` batches end up newest first, each batch in ``batch_pos`` order;
* ``back`` batches end up oldest first;
* a ``sorted`` batch sorts the current list by salary (NULLs last, stable) and inserts its
  hires after equal salaries.  Sorting is stable, so among equal salaries the list keeps
  the order it had: earlier fronts (newest first), then entries, then earlier backs and
  sorted hires (oldest first).  Batches after the last sorted batch then wrap around that
  sorted block as plain fronts and backs.

Rows are tagged with a region (0 = front, 1 = middle, 2 = back), a salary key used only
inside a sorted middle, a part (0 = front-like, 1 = entry, 2 = back-like) and three
ascending tie keys; "newest first" is expressed by negating the batch time and id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payframe.functions.numeric import finite_or_null
from payframe.operators.numbering import number_rows
from payframe.session import Scratch

VALID_PLACEMENTS = ("front", "back", "sorted")
LIST_COLUMNS = ["roster_id", "pos", "source", "item_id", "salary"]

_REGION, _SALARY_KEY, _PART, _K1, _K2, _K3 = "_region", "_salary_key", "_part", "_k1", "_k2", "_k3"


def valid_hires(hires: DataFrame) -> DataFrame:
    """Hires whose batch placement is exactly one of the known words."""
    return hires.where(F.col("placement").isin(*VALID_PLACEMENTS))


def invalid_hires(hires: DataFrame) -> DataFrame:
    """Hires that cannot be applied: NULL placement or any other word (case and spaces count)."""
    return hires.where(~F.coalesce(F.col("placement").isin(*VALID_PLACEMENTS), F.lit(False)))


def _batch_time() -> Column:
    return F.unix_micros(F.col("requested_at"))


def _entry_items(entries: DataFrame) -> DataFrame:
    return entries.select(
        "roster_id",
        F.lit("entry").alias("source"),
        F.col("entry_id").alias("item_id"),
        "salary",
        F.lit(None).cast("string").alias("placement"),
        F.lit(None).cast("bigint").alias("_batch_time"),
        F.lit(None).cast("bigint").alias("batch_id"),
        F.col("seq").alias("_within"),
    )


def _hire_items(hires: DataFrame) -> DataFrame:
    return hires.select(
        "roster_id",
        F.lit("hire").alias("source"),
        F.col("hire_id").alias("item_id"),
        finite_or_null(F.col("salary")).alias("salary"),
        "placement",
        _batch_time().alias("_batch_time"),
        "batch_id",
        F.col("batch_pos").cast("bigint").alias("_within"),
    )


def _number_list(items: DataFrame) -> DataFrame:
    numbered = number_rows(
        items,
        order_by=[
            F.col(_REGION).asc(),
            F.col(_SALARY_KEY).asc_nulls_last(),
            F.col(_PART).asc(),
            F.col(_K1).asc(),
            F.col(_K2).asc(),
            F.col(_K3).asc(),
        ],
        partition_by=["roster_id"],
        name="pos",
    )
    return numbered.select(*LIST_COLUMNS)


def _keys(region: Column, salary_key: Column, newest_first: Column) -> list[Column]:
    """Region, salary key, part and tie keys for a union of entry and hire items."""
    is_entry = F.col("source") == F.lit("entry")
    sign = F.when(newest_first, F.lit(-1)).otherwise(F.lit(1))
    part = F.when(is_entry, F.lit(1)).when(newest_first, F.lit(0)).otherwise(F.lit(2))
    return [
        region.alias(_REGION),
        salary_key.alias(_SALARY_KEY),
        part.alias(_PART),
        F.when(is_entry, F.lit(0)).otherwise(sign * F.col("_batch_time")).alias(_K1),
        F.when(is_entry, F.lit(0)).otherwise(sign * F.col("batch_id")).alias(_K2),
        F.col("_within").alias(_K3),
    ]


def prepend_batches(entries: DataFrame, hires: DataFrame) -> DataFrame:
    """Front batches before each roster's entries, the latest batch first."""
    items = _entry_items(entries).unionByName(
        _hire_items(hires.where(F.col("placement") == F.lit("front")))
    )
    is_hire = F.col("source") == F.lit("hire")
    keyed = items.select(
        "roster_id", "source", "item_id", "salary",
        *_keys(F.when(is_hire, 0).otherwise(1), F.lit(None).cast("double"), is_hire),
    )
    return _number_list(keyed)


def append_batches(entries: DataFrame, hires: DataFrame) -> DataFrame:
    """Back batches after each roster's entries, in request order."""
    items = _entry_items(entries).unionByName(
        _hire_items(hires.where(F.col("placement") == F.lit("back")))
    )
    is_hire = F.col("source") == F.lit("hire")
    keyed = items.select(
        "roster_id", "source", "item_id", "salary",
        *_keys(F.when(is_hire, 2).otherwise(1), F.lit(None).cast("double"), F.lit(False)),
    )
    return _number_list(keyed)


def insert_sorted_batches(entries: DataFrame, hires: DataFrame) -> DataFrame:
    """Entries and sorted-placed hires in ascending salary order, hires after equal salaries."""
    items = _entry_items(entries).unionByName(
        _hire_items(hires.where(F.col("placement") == F.lit("sorted")))
    )
    keyed = items.select(
        "roster_id", "source", "item_id", "salary",
        *_keys(F.lit(1), F.col("salary"), F.lit(False)),
    )
    return _number_list(keyed)


def apply_batches(entries: DataFrame, hires: DataFrame) -> DataFrame:
    """Each roster's list after applying all valid batches in (requested_at, batch_id) order."""
    valid = valid_hires(hires)
    items = _entry_items(entries).unionByName(_hire_items(valid))
    # The last sorted batch of each roster, as one comparable (time, id) pair.  One row per
    # roster with a sorted batch, written so that the join can split an oversized roster.
    last_sorted = (
        valid.where(F.col("placement") == F.lit("sorted"))
        .groupBy("roster_id")
        .agg(F.max(F.struct(_batch_time().alias("t"), F.col("batch_id").alias("b"))).alias("_last"))
    )
    last_sorted = Scratch(entries.sparkSession, "last-sorted").save(last_sorted)
    items = items.join(last_sorted, on="roster_id", how="left")
    batch = F.struct(F.col("_batch_time").alias("t"), F.col("batch_id").alias("b"))
    is_hire = F.col("source") == F.lit("hire")
    after_last = is_hire & (F.col("_last").isNull() | (batch > F.col("_last")))
    placement = F.col("placement")
    region = (
        F.when(after_last & (placement == F.lit("front")), F.lit(0))
        .when(after_last & (placement == F.lit("back")), F.lit(2))
        .otherwise(F.lit(1))
    )
    salary_key = F.when(
        (region == F.lit(1)) & F.col("_last").isNotNull(), F.col("salary")
    )
    newest_first = is_hire & (placement == F.lit("front"))
    keyed = items.select(
        "roster_id", "source", "item_id", "salary", *_keys(region, salary_key, newest_first)
    )
    return _number_list(keyed)


def insert_value(entries: DataFrame, value: float) -> DataFrame:
    """Every roster's ascending salary list with one new salary placed after equal values.

    The new row sorts after salaries <= value and before larger ones and NULLs.
    """
    rosters = entries.select("roster_id").distinct()
    new_rows = rosters.select(
        "roster_id",
        F.lit(None).cast("bigint").alias("entry_id"),
        F.lit(value).cast("double").alias("salary"),
        F.lit(True).alias("is_new"),
        F.lit(None).cast("bigint").alias("seq"),
    )
    old_rows = entries.select(
        "roster_id", "entry_id", "salary", F.lit(False).alias("is_new"), "seq"
    )
    numbered = number_rows(
        old_rows.unionByName(new_rows),
        order_by=[F.col("salary").asc_nulls_last(), F.col("is_new").asc(), F.col("seq").asc()],
        partition_by=["roster_id"],
        name="pos",
    )
    return numbered.select("roster_id", "pos", "entry_id", "salary", "is_new")


def concat_lists(
    lists: list[DataFrame],
    order_by: str = "seq",
    partition_by: tuple[str, ...] = ("roster_id",),
    name: str = "pos",
) -> DataFrame:
    """Lists one after another per group, duplicates kept, renumbered 1..n.

    Each input is tagged with its place in ``lists``; the result's order is (tag, the
    input's own order column), so chaining never needs the inputs' positions to line up.
    """
    tagged = [df.withColumn("_part", F.lit(i)) for i, df in enumerate(lists)]
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df)
    numbered = number_rows(union, order_by=["_part", order_by], partition_by=list(partition_by), name=name)
    return numbered.drop("_part")
