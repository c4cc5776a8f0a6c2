"""Session-level helpers: where lineage may be cut, and stable settings."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

#: Folders that scratch_path has named since this process started, by their last part.
_named: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reliable checkpoints survive the loss of executors, so operators that must
    read the same rows twice (dense keys, iterative graph jobs) cut their
    lineage there.  The setting belongs to the session; only a local session
    that names none gets a fresh folder of its own.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session (tests, a laptop) gets its own folder; a cluster
        # must name a shared one.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lootlake-ckpt-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (a shared, "
            "fault-tolerant folder) on the session before running this job."
        )
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint directory for a job's own files."""
    folder = f"{name}-{uuid.uuid4().hex}"
    _named[folder] = f"{checkpoint_dir(spark).rstrip('/')}/{folder}"
    return _named[folder]


def stored(df: DataFrame) -> DataFrame:
    """`df` written below the checkpoint directory, and read from there: computed once, with its lineage cut.

    The files are Parquet, a fraction of the size of a checkpoint, and later steps read only the columns that they need.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def at_once[T](spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """The results of steps that don't need each other, run at the same time.

    Their Spark jobs share the cores, so one step's many small jobs and last tasks don't leave them idle.  An error is
    raised when all steps have ended.
    """
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


def remove_scratch(spark: SparkSession, path: str) -> bool:
    """Removes a folder that scratch_path has named in this process; leaves any other as it is and returns False."""
    own = _named.pop(path.rstrip("/").rpartition("/")[2], None)
    return own is not None and delete_folder(spark, own)


def delete_folder(spark: SparkSession, path: str) -> bool:
    """Deletes a folder, on any storage that Spark reaches.  Only for folders that the caller made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
