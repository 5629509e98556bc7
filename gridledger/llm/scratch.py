"""Intermediate tables in the shared folder of the cluster.

A job that needs a result twice writes it once and reads it back. The table
survives lost executors, and its lineage ends there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Spark drops the shuffle files of a finished query when this is set, instead
# of keeping them until the driver collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    Only a local session may lack the setting; it gets a fresh temporary folder.
    """
    folder = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shared-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


class Scratch:
    """A new folder for the tables of one run."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/work-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}

    def save(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` and return the stored table."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        before = self.spark.conf.get(FREE_SHUFFLES, None)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            frame.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(FREE_SHUFFLES)
            else:
                self.spark.conf.set(FREE_SHUFFLES, before)
        table = self.spark.read.schema(frame.schema).parquet(path)
        self._paths[id(table)] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object has written and nothing reads any more."""
        self._delete([self._paths.pop(id(table)) for table in tables])

    def clear(self) -> None:
        """Delete all tables that this object has written."""
        self._delete(list(self._paths.values()))
        self._paths.clear()

    def _delete(self, paths: list[str]) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in paths:
            path = jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(conf).delete(path, True)
