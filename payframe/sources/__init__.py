"""Schemas, readers and writers."""

from payframe.sources.schemas import (
    HIRE_BATCHES,
    MESSAGE_TEMPLATES,
    PAY_SUBMISSIONS,
    ROSTER_ENTRIES,
    SCHEMAS,
    STAFF_NOTES,
)
from payframe.sources.tables import (
    read_table,
    read_table_stream,
    read_text_lines,
    table_path,
    write_and_reload,
    write_table,
    write_text_lines,
)

__all__ = [
    "HIRE_BATCHES",
    "MESSAGE_TEMPLATES",
    "PAY_SUBMISSIONS",
    "ROSTER_ENTRIES",
    "SCHEMAS",
    "STAFF_NOTES",
    "read_table",
    "read_table_stream",
    "read_text_lines",
    "table_path",
    "write_and_reload",
    "write_table",
    "write_text_lines",
]
