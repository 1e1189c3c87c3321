"""Run folders under the cluster's shared checkpoint directory.

Jobs that write tables or stream checkpoints put them under
``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    A local session without one gets a temporary folder. On a cluster that
    would be a different disk for every executor, so it is an error there.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="nimbus-checkpoints-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A path no earlier run used, for one job's tables and checkpoints."""
    return f"{checkpoint_root(spark)}/nimbus-runs/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` may hold data: a folder with at least one entry on
    any Hadoop file system, checked without a job. Where the file system
    cannot be reached from here (a remote session) it answers True and lets
    the reader decide."""
    try:
        _hadoop(spark, path)
    except Exception:
        return True
    return bool(entry_names(spark, path))


def entry_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, hadoop_path = _hadoop(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, with the folders above it."""
    fs, hadoop_path = _hadoop(spark, path)
    fs.create(hadoop_path, True).close()


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging data), on any Hadoop file
    system; where the file system cannot be reached it is left for the run
    folder's retention."""
    try:
        fs, hadoop_path = _hadoop(spark, path)
    except Exception:
        return
    fs.delete(hadoop_path, True)
