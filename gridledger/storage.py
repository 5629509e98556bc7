"""Where jobs keep the tables they write.

Jobs that persist tables (current tables, reports, extended histories,
quarantines, exports, stream state) write under one warehouse folder. It must
be shared storage that every executor can reach, and it lasts: the next
application finds the tables of the last one. Resolution order:

1. the session setting ``gridledger.warehouse.dir``;
2. a ``gridledger`` folder under the cluster's ``spark.checkpoint.dir``;
3. in local mode only, when neither is set, a folder of the user in the
   system's temporary folder.

Each data folder gets its own sub-folder so runs over different inputs never
mix their tables.
"""

from __future__ import annotations

import getpass
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "gridledger.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} (or {WAREHOUSE_CONF}) to a shared folder before running jobs")
    return os.path.join(tempfile.gettempdir(), f"gridledger-{getpass.getuser()}")


def _strip_scheme(path: str) -> str:
    return "/" + path[len("file:") :].lstrip("/") if path.startswith("file:") else path


def warehouse_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    return configured or os.path.join(_strip_scheme(shared_dir(spark)), "gridledger")


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, the same from whatever folder the program runs."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(jpath).toString())


def warehouse(spark: SparkSession, data_dir: str) -> str:
    """Warehouse folder for tables derived from ``data_dir``."""
    tag = hashlib.sha1(qualified(spark, data_dir).encode("utf-8")).hexdigest()[:12]
    return os.path.join(warehouse_root(spark), tag)


def table_location(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return os.path.join(warehouse(spark, data_dir), *parts)
