"""payframe: salary and payroll analytics as Spark DataFrame jobs.

Sub-packages:

- ``sources``    declared schemas, table readers and writers
- ``functions``  Column-level helpers (rounding, strict parsing, text edits, templates)
- ``operators``  DataFrame-level building blocks (cleaning, numbering, summaries, lists)
- ``plans``      the batch jobs, one function per report, each taking (spark, data_dir)
- ``streaming``  Structured Streaming versions of the ingest and report jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
