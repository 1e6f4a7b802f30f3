"""Session settings every job relies on."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators assume.

    Timestamps are UTC instants, so the session zone is UTC; local-time logic
    (day boundaries, peak hours) always names its zone explicitly.  Adaptive
    execution re-plans joins and coalesces shuffle partitions at run time.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


@contextmanager
def tasks_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Adaptive execution aims at tasks that read ``size`` shuffled bytes in this block, or fewer if the session says so."""
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    number, unit = re.fullmatch(r"(\d+)([bkmgtp]?)b?", before.strip().lower()).groups()
    spark.conf.set(name, str(min(size, int(number) * 1024 ** "bkmgtp".index(unit or "b"))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, as the cluster names it.

    On a cluster, ``spark.checkpoint.dir`` must point at shared storage.  When
    it is unset in local mode (tests, one-machine runs) a fresh folder under the
    system temp directory is chosen and registered for this session; on a
    cluster an unset value is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    import tempfile

    path = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint directory for one job run."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the shared checkpoint folder from then on."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def builder(master: str = "local[*]", partitions: int = 8) -> SparkSession.Builder:
    """A session builder with the defaults used by the command line and tests."""
    return (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
