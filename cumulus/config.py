"""Session-level helpers shared by all jobs: table paths, shared storage, saved results."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkAttributeError
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``; jobs that cut lineage or keep
    streaming state need it, so its absence is an error rather than a silent
    fallback to a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy per-row work, when the input is too coarse.

    A table stored as a few large row groups scans as a few tasks; per-row
    work such as repairing series or parsing CSV lines would then run on a
    few cores.  When the plan has fewer partitions than the session's
    default parallelism the rows are redistributed round-robin; inputs that
    already have enough splits are left alone.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except PySparkAttributeError:
        # Sessions without RDD access (e.g. Spark Connect) keep the planner's split.
        return df
    if partitions < target:
        return df.repartition(target)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so several outputs reuse one computation.

    Used for small results (weekly statistics, rates) that a job both writes
    and returns; the lineage is cut, so a lost executor re-reads the
    checkpoint instead of recomputing the pipeline.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def folder_tag(data_dir: str) -> str:
    """Stable short tag of an input folder, so outputs of different inputs stay apart."""
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
