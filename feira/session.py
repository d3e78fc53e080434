"""Session helpers: durable checkpoints and scratch folders.

Jobs that must freeze an intermediate result (dense ids, staged stream input)
cut lineage with ``DataFrame.checkpoint()`` into the folder that the cluster
names in ``spark.checkpoint.dir``.  A local session without that setting gets
a fresh folder of its own; a cluster session without it is an error, because
a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running this job"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feira-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's scratch data."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession, name: str) -> str:
    """Where a job run writes: ``feira.output.dir/name`` when configured, else a new scratch folder."""
    base = spark.conf.get("feira.output.dir", None)
    if base:
        return f"{base.rstrip('/')}/{name}"
    return scratch_path(spark, name)


def freeze(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably (checkpoint) so later reads see the same rows.

    Used where a result depends on how rows fall into partitions, so a
    recomputation after a lost executor must not be allowed to differ.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
