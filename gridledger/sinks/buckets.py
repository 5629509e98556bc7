"""A stored table cut into buckets of keys, of which a write adds to or replaces only some.

Every row lies in the bucket that its key's hash names. A manifest lists the
folders that hold each bucket's present rows. A write puts its rows into new
folders, then publishes a manifest that points to these, beside or instead of the
earlier ones, and, for all other buckets, to where they were. Readers open one manifest, so they see one state of
the whole table, and the bytes written follow the buckets changed, not the table.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import current_version_path, folder_names, read_small_file, switch_version, write_small_file

BUCKET = "_bucket"


class BucketedTable:
    """The table at ``table_dir``, with ``buckets`` buckets of ``key`` if it is new.

    An existing table keeps the number it was made with. Choose it so that a bucket
    holds about one gigabyte once the table is full.
    """

    def __init__(self, spark: SparkSession, table_dir: str, schema: StructType, key: str = "id", buckets: int = 32):
        self.spark, self.table_dir, self.schema, self.key = spark, table_dir, schema, key
        manifest = current_version_path(spark, table_dir)
        stored = json.loads(read_small_file(spark, manifest)) if manifest else {"buckets": buckets, "folders": {}}
        self.buckets: int = stored["buckets"]
        #: Tables stored before rows could be added name one folder for each bucket.
        self.folders: dict[int, list[str]] = {int(k): [v] if isinstance(v, str) else v for k, v in stored["folders"].items()}

    def bucket(self) -> Column:
        """The bucket of a row; a null key has one too."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall into, as many numbers as the table has buckets at most."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def read(self, only: list[int] | None = None) -> DataFrame:
        """All rows, or those of the buckets ``only``; files of other buckets are not opened."""
        wanted = self.folders if only is None else [b for b in only if b in self.folders]
        paths = [os.path.join(self.table_dir, folder) for b in wanted for folder in self.folders[b]]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame) -> None:
        """Put ``rows`` beside those that their buckets hold; nothing stored is read."""
        version = self._write(rows)
        written = {b: f"{version}/{BUCKET}={b}" for b in self._written(version)}
        if written:
            self._publish({b: [*self.folders.get(b, []), folder] for b, folder in written.items()})

    def replace(self, rows: DataFrame, only: list[int]) -> None:
        """Make ``rows`` the content of the buckets ``only``; they must fall into these, and each must get some."""
        version = self._write(rows)
        self._publish({b: [f"{version}/{BUCKET}={b}"] for b in only})

    def added_to(self, times: int) -> list[int]:
        """The buckets that lie in more than ``times`` folders."""
        return sorted(b for b, folders in self.folders.items() if len(folders) > times)

    def _write(self, rows: DataFrame) -> str:
        version = f"rows-{uuid.uuid4().hex}"
        # Spark cuts a bucket with very many rows into several files, and joins small ones in a task.
        placed = rows.select(*self.schema.names, self.bucket().alias(BUCKET)).hint("rebalance", BUCKET)
        placed.write.partitionBy(BUCKET).parquet(os.path.join(self.table_dir, version))
        return version

    def _written(self, version: str) -> list[int]:
        names = folder_names(self.spark, os.path.join(self.table_dir, version))
        return [int(name.split("=")[1]) for name in names if name.startswith(f"{BUCKET}=")]

    def _publish(self, changed: dict[int, list[str]]) -> None:
        self.folders = self.folders | changed
        manifest = f"manifest-{uuid.uuid4().hex}.json"
        write_small_file(self.spark, os.path.join(self.table_dir, manifest), json.dumps({"buckets": self.buckets, "folders": self.folders}))
        switch_version(self.spark, self.table_dir, manifest)
