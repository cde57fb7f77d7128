"""Session settings the jobs rely on, and the shared scratch folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall clock for display, duplicate JSON keys
# accepted inside nested objects (the later one wins, as in the intake), and
# AQE so joins and aggregations re-plan on real sizes and split skewed keys.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "rollcall",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session for local runs and tests: no UI, sized shuffles, AQE on."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**REQUIRED_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written scratch tables.

    Read from ``spark.checkpoint.dir``, which can only be set when a session is built. Only a local session without
    that setting gets a fresh folder, once a process; a cluster must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = _local_scratch()
    spark.sparkContext.setCheckpointDir(root)
    return root


@cache
def _local_scratch() -> str:
    return tempfile.mkdtemp(prefix="rollcall-")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's path and file system for ``path``; a path without a scheme lies on the default one, as for Spark."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can read."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder, on any file system Spark can read; none if there is no such folder."""
    hpath, fs = _file_system(spark, path)
    return [str(status.getPath().getName()) for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, whose name is all it says; fails if it exists."""
    hpath, fs = _file_system(spark, path)
    if not fs.createNewFile(hpath):
        raise FileExistsError(path)
