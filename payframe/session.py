"""Session helpers: the shared checkpoint folder and scratch locations under it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder used for reliable checkpoints, setting it up when needed.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    it is read from the session and never replaced.  Only a local session with no
    setting at all gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="payframe-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so checkpoints survive executor loss"
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for a job's written tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/payframe-{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Written intermediate tables of one job, in a fresh folder under the checkpoint folder.

    A written table cuts the lineage and outlives lost executors.  ``drop`` removes a table
    that nothing reads any more; whatever is left, and with it every result that still
    reads it, lives until the session's JVM ends, which removes the folder.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self.path = scratch_path(spark, name)
        self._tables = 0
        self._made: dict[int, str] = {}

    def _fs(self, path: str):
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()), hadoop_path

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back."""
        path = f"{self.path}/{self._tables}"
        df.write.parquet(path)
        if not self._tables:
            fs, folder = self._fs(self.path)
            fs.deleteOnExit(folder)
        self._tables += 1
        saved = self._spark.read.schema(df.schema).parquet(path)
        self._made[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Remove a table that ``save`` returned."""
        fs, path = self._fs(self._made.pop(id(saved)))
        fs.delete(path, True)
