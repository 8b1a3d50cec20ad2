"""Where jobs write: folders under the cluster's shared checkpoint location.

A job that is handed no explicit output location writes below the folder the
session names in ``spark.checkpoint.dir``. That folder is shared by every
executor, so written tables and checkpoints survive the loss of any one
machine. Each run takes a fresh, uniquely named sub-folder.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is configured, a local-mode session (one machine, so nothing
    needs to be shared) gets a fresh scratch folder; on a cluster this raises,
    since a machine-local folder would not survive the loss of that machine.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root and (context.master == "local" or context.master.startswith("local[")):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="signalyard-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"no {CHECKPOINT_CONF} configured: set it to a folder shared by the cluster, "
            "or pass explicit output locations"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name for one run of a job; nothing is created yet."""
    return f"{checkpoint_root(spark)}/signalyard/{label}-{uuid.uuid4().hex[:12]}"


def new_run_database(spark: SparkSession, label: str) -> str:
    """Create a catalog database for one run of a job; its tables lie in a run folder of their own."""
    location = new_run_dir(spark, label)
    name = location.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")
    return name


@contextlib.contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """The rows of ``df`` written to a run folder of their own, which goes when the block ends."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, folder = _fs_and_path(spark, path)
        fs.delete(folder, True)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file, used to record finished stages."""
    fs, hadoop_path = _fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
