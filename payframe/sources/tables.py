"""Readers for the raw tables and writers for job outputs.

Every table lives at ``<data_dir>/<name>.parquet``.  Readers always pass the declared
schema, so Spark skips schema inference and only the columns a job uses are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payframe.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one raw table in file order.

    A table stored as a folder of parquet files is streamed file by file; a table stored
    as a single file is picked out of its folder with a file-name filter, since the
    streaming file source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a parquet table, replacing whatever the folder held (reruns never append)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it read back, which also cuts the query lineage."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one string column as UTF-8 text files, one line per row, replacing the folder."""
    lines.select(column).write.mode("overwrite").text(path)


def read_text_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", column)
