"""Structured Streaming jobs."""

from payframe.streaming.jobs import (
    current_pay_alerts,
    current_threshold_hits,
    read_snapshot,
    stream_note_edits,
    stream_pay_ingest,
    stream_roster_load,
    stream_roster_summary,
    stream_threshold_hits,
    uncorrected_pay_alerts,
)

__all__ = [
    "current_pay_alerts",
    "current_threshold_hits",
    "read_snapshot",
    "stream_note_edits",
    "stream_pay_ingest",
    "stream_roster_load",
    "stream_roster_summary",
    "stream_threshold_hits",
    "uncorrected_pay_alerts",
]
