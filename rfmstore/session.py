"""Session-level helpers: where shared scratch data lives and how lineage is cut."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and the scratch tables of multi-step jobs live there, so
    they survive the loss of any executor.  Nothing is ever written to a
    machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) so that checkpoints survive executor loss"
            )
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/rfmstore/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save ``df`` as a reliable checkpoint in the shared checkpoint folder and return it.

    Used where a plan reads the same intermediate result twice and both reads
    must see identical rows (for example a range partitioning whose bounds are
    sampled), and where recomputing the upstream line scan would be costly.
    The frame is persisted first, so the checkpoint writes the rows the first
    pass computed instead of computing them a second time; the persisted copy
    is released once the checkpoint holds them.  The checkpoint lives on the
    shared file system, so losing an executor afterwards loses nothing.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitionings."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
