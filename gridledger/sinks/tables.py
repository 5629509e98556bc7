"""Writers for stored tables.

Current tables and reports are replaced as a whole: each write goes to a new
version folder and a small pointer file is switched only after the write has
finished, so readers never see a half-written table and a failed run leaves the
previous version in place. Histories are appended per snapshot date with
dynamic partition overwrite, so loading the same day again replaces that day
instead of duplicating it.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import warehouse_root

# Version pointers are small files named ``_VERSION-<time>``; the greatest name wins.
# A switch adds a new pointer and never rewrites or removes an old one.
POINTER_PREFIX = "_VERSION-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``."""
    fs, jpath = _fs(spark, path)
    return [str(s.getPath().getName()) for s in fs.listStatus(jpath)]


def read_small_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        line = reader.readLine()
        return None if line is None else str(line).strip()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Creates a small file atomically: written under a temporary name, then renamed into place."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jpath):
        raise OSError(f"could not publish {path}")


def _pointer_name() -> str:
    return f"{POINTER_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def switch_version(spark: SparkSession, table_dir: str, version: str) -> None:
    """Makes ``version`` (a folder or file name inside ``table_dir``) the one readers see."""
    write_small_file(spark, os.path.join(table_dir, _pointer_name()), version)


def current_version_name(spark: SparkSession, table_dir: str) -> str | None:
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return None
    names = [str(s.getPath().getName()) for s in fs.listStatus(jpath)]
    pointers = sorted(n for n in names if n.startswith(POINTER_PREFIX) and not n.endswith(".tmp"))
    return read_small_file(spark, os.path.join(table_dir, pointers[-1])) if pointers else None


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the last completely written version of a replaced table, if any."""
    name = current_version_name(spark, table_dir)
    return os.path.join(table_dir, name) if name else None


def folder_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of every data file under ``path`` (name, size and time), without reading any.

    Spark lists the files and adds up their hashes, so the driver loops over
    none of them. Writes always add files under new names, so any change to the
    folder's data changes the digest.
    """
    if not path_exists(spark, path):
        return "empty"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    known = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count("*"), F.coalesce(F.bit_xor(known), F.lit(0))).first()
    return f"{found[0]:x}.{found[1] & (1 << 64) - 1:016x}"


def has_version(spark: SparkSession, table_dir: str) -> bool:
    return current_version_name(spark, table_dir) is not None


def replace_table(
    df: DataFrame, table_dir: str, version: str | None = None, partition_by: list[str] | None = None
) -> str:
    """Writes ``df`` as a new version of the table at ``table_dir`` and switches readers to it.

    ``version`` names the version folder; a deterministic name (for example a
    stream batch id) makes a replayed write land on the same folder.
    """
    spark = df.sparkSession
    name = version or f"v-{uuid.uuid4().hex}"
    target = os.path.join(table_dir, name)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    switch_version(spark, table_dir, name)
    return target


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    path = current_version_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the warehouse and read back, for jobs that read it more than once."""
    spark = df.sparkSession
    path = os.path.join(warehouse_root(spark), "work", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Writes ``df`` into a partitioned table, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format("parquet")
        .save(path)
    )
