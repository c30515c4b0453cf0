"""Declared schemas of the raw input tables.

Reading with a declared schema (instead of inferring one) keeps a job's column types
stable when a file is missing a column or a writer changes a type.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ROSTER_ENTRIES = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("roster_id", LongType()),
        StructField("seq", LongType()),
        StructField("emp_id", LongType()),
        StructField("salary", DoubleType()),
        StructField("recorded_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)

SALARY_REVISIONS = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("entry_id", LongType()),
        StructField("salary", DoubleType()),
        StructField("recorded_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)

PAY_SUBMISSIONS = StructType(
    [
        StructField("submission_id", LongType()),
        StructField("emp_id", LongType()),
        StructField("annual_salary", StringType()),
        StructField("bonus_pct", StringType()),
        StructField("meal_allowance", StringType()),
        StructField("submitted_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("channel", StringType()),
    ]
)

HIRE_BATCHES = StructType(
    [
        StructField("hire_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("roster_id", LongType()),
        StructField("batch_pos", IntegerType()),
        StructField("salary", DoubleType()),
        StructField("placement", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

STAFF_NOTES = StructType(
    [
        StructField("note_id", LongType()),
        StructField("emp_id", LongType()),
        StructField("lang", StringType()),
        StructField("body", StringType()),
        StructField("written_at", TimestampType()),
    ]
)

MESSAGE_TEMPLATES = StructType(
    [
        StructField("template_id", LongType()),
        StructField("kind", StringType()),
        StructField("lang", StringType()),
        StructField("template", StringType()),
        StructField("active", BooleanType()),
    ]
)

SCHEMAS = {
    "roster_entries": ROSTER_ENTRIES,
    "salary_revisions": SALARY_REVISIONS,
    "pay_submissions": PAY_SUBMISSIONS,
    "hire_batches": HIRE_BATCHES,
    "staff_notes": STAFF_NOTES,
    "message_templates": MESSAGE_TEMPLATES,
}
