"""Where jobs keep what they write.

Tables, checkpoints and streaming progress go under the shared folder that
the cluster names in ``spark.checkpoint.dir``. The folder is read from the
session, never invented: a machine-local temporary folder would vanish with
the executor that wrote it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/chorus/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_root(spark)}/chorus/rdd-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of the executors that computed
    them, which local checkpoints do not.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
