"""Structured Streaming versions of the ingest and report jobs.

Every job reads a raw table as a stream with its declared schema, keeps its progress in a
checkpoint folder, and runs with ``availableNow``: it processes everything that has
arrived, in micro-batches, then stops.  Restarting with the same checkpoint resumes from
the saved offsets, so no row is lost or doubled:

* appended tables hold one folder per micro-batch, which a replayed batch overwrites;
* tables that are updated in place (payroll, summaries) are written by ``foreachBatch`` as
  a snapshot per batch id, which a replayed batch overwrites as well.

A repeated delivery of an entry may arrive at any time, but it carries the original's load
time.  So new entries are held against the entries already stored for the same load months,
and nothing is ever dropped for being late.

Results that later arrivals can change, such as list positions and alerts, are worked out
from the stored rows whenever they are read; ``current_threshold_hits`` and
``current_pay_alerts`` are right after every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payframe.functions.numeric import mean_of, merged_parts, sum_parts, total_of
from payframe.operators.cleaning import ENTRY_COLUMNS, distinct_entries
from payframe.operators.pay import PAYROLL_COLUMNS, merge_payroll, parse_submissions, payroll, quarantined
from payframe.operators.running import running_minimum
from payframe.operators.stats import SUMMARY_COLUMNS
from payframe.plans.notes import EDIT_COLUMNS, text_edit_columns
from payframe.plans.roster import THRESHOLD, positions_at_least
from payframe.session import scratch_path
from payframe.sources.schemas import SCHEMAS
from payframe.sources.tables import read_table_stream, write_table

_SNAPSHOT = "snapshot="
#: Days that an employee has to correct an invalid submission.
CORRECTION_DAYS = 14
_CHECKED = StructType(
    [SCHEMAS["pay_submissions"][c] for c in ("submission_id", "emp_id", "submitted_at", "received_at")]
).add("is_valid", "boolean")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest_snapshot(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Path of the newest snapshot folder (optionally older than a batch id), or None."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(table)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    ids = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith(_SNAPSHOT) and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            batch = int(name[len(_SNAPSHOT):])
            if before is None or batch < before:
                ids.append(batch)
    return f"{table.rstrip('/')}/{_SNAPSHOT}{max(ids)}" if ids else None


def _snapshot_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{_SNAPSHOT}{batch_id}"


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete snapshot of a table kept by a streaming job."""
    path = _latest_snapshot(spark, table)
    if path is None:
        raise FileNotFoundError(f"no snapshot under {table}")
    return spark.read.parquet(path)


def _stored_batches(spark: SparkSession, table: str, columns: StructType) -> DataFrame:
    """Rows that finished micro-batches appended; one folder each, with the batch id in its name."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/batch=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    folders = [status.getPath().getParent().toString() for status in found or []]
    schema = StructType([*columns.fields]).add("batch", "long")
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders)


def _stored_entries(spark: SparkSession, table: str) -> DataFrame:
    """Clean entries that ``_store_new_entries`` appended, with their batch and load month."""
    return _stored_batches(spark, table, StructType([*SCHEMAS["roster_entries"].fields]).add("load_month", "date"))


def _store_new_entries(table: str) -> Callable[[DataFrame, int], None]:
    """Append each micro-batch's entries that no earlier batch has stored."""
    month = F.trunc("loaded_at", "month")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = distinct_entries(batch).withColumn("load_month", month)
        if batch_id > 0:
            months = [row[0] for row in batch.select(month).distinct().collect()]
            stored = _stored_entries(batch.sparkSession, table)
            stored = stored.where((F.col("batch") < batch_id) & F.col("load_month").isin(months))
            fresh = fresh.join(stored.select("entry_id"), on="entry_id", how="left_anti")
        # Few files: a month's rows come together, and a large month is still split.
        together = fresh.hint("rebalance", "load_month")
        write_table(together, f"{table.rstrip('/')}/batch={batch_id}", partition_by=["load_month"])

    return write


def stream_roster_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a clean entries table up to date from the stream, each entry once."""
    output = output or scratch_path(spark, "stream-entries")
    checkpoint = checkpoint or scratch_path(spark, "stream-entries-checkpoint")
    source = read_table_stream(spark, data_dir, "roster_entries", max_files_per_trigger)
    _run(source.writeStream.foreachBatch(_store_new_entries(output)), checkpoint)
    return _stored_entries(spark, output).select(*ENTRY_COLUMNS)


def stream_note_edits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the four text edits of every arriving note."""
    output = output or scratch_path(spark, "stream-notes")
    checkpoint = checkpoint or scratch_path(spark, "stream-notes-checkpoint")
    notes = read_table_stream(spark, data_dir, "staff_notes", max_files_per_trigger)
    edits = notes.select("note_id", *text_edit_columns(F.col("body")))
    _run(edits.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint)
    return spark.read.parquet(output).select(*EDIT_COLUMNS)


def stream_roster_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-roster counts, exact total, mean, min and max, brought up to date by each micro-batch.

    A snapshot holds one row of partial results per roster; a batch adds those of its new
    entries, so its cost does not grow with the entries already stored.
    """
    output = output or scratch_path(spark, "stream-summary")
    checkpoint = checkpoint or scratch_path(spark, "stream-summary-checkpoint")
    entries_table, summary_table = f"{output.rstrip('/')}/entries", f"{output.rstrip('/')}/summary"
    store = _store_new_entries(entries_table)
    parts = {name: F.col(name) for name in sum_parts("salary")}

    def write(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        fresh = _stored_entries(spark, entries_table).where(F.col("batch") == batch_id)
        running = fresh.groupBy("roster_id").agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.count("salary").alias("n_salaries"),
            *[part.alias(name) for name, part in sum_parts("salary").items()],
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
        earlier = _latest_snapshot(spark, summary_table, before=batch_id)
        if earlier is not None:
            both = spark.read.parquet(earlier).unionByName(running)
            running = both.groupBy("roster_id").agg(
                F.sum("n_entries").alias("n_entries"),
                F.sum("n_salaries").alias("n_salaries"),
                *[part.alias(name) for name, part in merged_parts(parts).items()],
                F.min("min_salary").alias("min_salary"),
                F.max("max_salary").alias("max_salary"),
            )
        write_table(running, _snapshot_path(summary_table, batch_id))

    source = read_table_stream(spark, data_dir, "roster_entries", max_files_per_trigger)
    _run(source.writeStream.foreachBatch(write), checkpoint)
    running = read_snapshot(spark, summary_table)
    running = running.withColumn("total", total_of(parts)).withColumn("mean", mean_of(parts, F.col("n_salaries")))
    return running.select("roster_id", *SUMMARY_COLUMNS)


def stream_threshold_hits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    threshold: float = THRESHOLD,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Entries at or over the threshold with their list positions among the entries so far.

    A position moves whenever an entry with a smaller seq arrives.  So the stream appends
    each entry once, and ``current_threshold_hits`` numbers them when the hits are read.
    """
    output = output or scratch_path(spark, "stream-entries")
    stream_roster_load(spark, data_dir, output, checkpoint, max_files_per_trigger)
    return current_threshold_hits(spark, output, threshold)


def current_threshold_hits(spark: SparkSession, output: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every hit among the entries that ``stream_threshold_hits`` has stored in ``output`` so far.

    May be read at any time, also while the stream runs.
    """
    return positions_at_least(_stored_entries(spark, output).select(*ENTRY_COLUMNS), threshold)


def uncorrected_pay_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    days: int = CORRECTION_DAYS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Alerts for invalid pay submissions that their employee did not correct within ``days``.

    The stream appends what it has read of each submission; ``current_pay_alerts`` gives the
    alerts so far.
    """
    output = output or scratch_path(spark, "stream-submissions")
    checkpoint = checkpoint or scratch_path(spark, "stream-submissions-checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = parse_submissions(batch.dropDuplicates(["submission_id"])).select(*_CHECKED.fieldNames())
        write_table(checked, f"{output.rstrip('/')}/batch={batch_id}")

    source = read_table_stream(spark, data_dir, "pay_submissions", max_files_per_trigger)
    _run(source.writeStream.foreachBatch(write), checkpoint)
    return current_pay_alerts(spark, output, days)


def current_pay_alerts(spark: SparkSession, output: str, days: int = CORRECTION_DAYS) -> DataFrame:
    """Alerts due among the submissions that ``uncorrected_pay_alerts`` has stored in ``output`` so far.

    An invalid submission is due ``days`` after it was received, if by then no valid one of the
    same employee with a later ``submitted_at`` has been received.  Time is that of the latest
    submission received.  May be read at any time, also while the stream runs; an alert can go
    again only if a correction that was received in time arrives late on the stream.
    """
    stored = _stored_batches(spark, output, _CHECKED).drop("batch")
    alert_at = F.col("received_at") + F.expr(f"interval {days * 24} hours")
    # In falling order of submission, the least receipt so far is that of the first correction.
    corrected = F.when(F.col("is_valid"), F.col("received_at")).alias("corrected_at")
    rows = stored.select(F.struct("emp_id").alias("employee"), "submission_id", "submitted_at", "received_at", "is_valid", corrected)
    latest = [F.desc("submitted_at"), F.desc("submission_id")]
    known = running_minimum(rows, "corrected_at", latest, ["employee"]).withColumn("alert_at", alert_at)
    now = stored.agg(F.max("received_at").alias("now"))
    open_ones = known.where(~F.col("is_valid") & (F.col("corrected_at").isNull() | (F.col("corrected_at") >= F.col("alert_at"))))
    due = open_ones.join(F.broadcast(now), F.col("alert_at") <= F.col("now"))
    return due.dropDuplicates(["submission_id"]).select(
        "submission_id", "employee.emp_id", "submitted_at", "received_at", "alert_at"
    )


def stream_pay_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarantine_output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Quarantine invalid submissions once each and upsert the payroll by employee per batch."""
    output = output or scratch_path(spark, "stream-payroll")
    quarantine_output = quarantine_output or scratch_path(spark, "stream-quarantine")
    checkpoint = checkpoint or scratch_path(spark, "stream-payroll-checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = parse_submissions(batch.dropDuplicates(["submission_id"]))
        # Quarantine: this batch's invalid rows not already quarantined by an earlier batch.
        bad = quarantined(rows)
        earlier_bad = _latest_snapshot(spark, quarantine_output, before=batch_id)
        if earlier_bad is not None:
            seen = spark.read.parquet(earlier_bad)
            bad = seen.unionByName(bad.join(seen.select("submission_id"), on="submission_id", how="left_anti"))
        write_table(bad, _snapshot_path(quarantine_output, batch_id))
        # Payroll: merge this batch's latest valid submission per employee into the last snapshot.
        update = payroll(rows.where(F.col("is_valid"))).select(*PAYROLL_COLUMNS)
        earlier = _latest_snapshot(spark, output, before=batch_id)
        merged = update if earlier is None else merge_payroll(spark.read.parquet(earlier), update)
        write_table(merged.select(*PAYROLL_COLUMNS), _snapshot_path(output, batch_id))

    src = read_table_stream(spark, data_dir, "pay_submissions", max_files_per_trigger)
    _run(src.writeStream.foreachBatch(write), checkpoint)
    return read_snapshot(spark, output).select(*PAYROLL_COLUMNS)
