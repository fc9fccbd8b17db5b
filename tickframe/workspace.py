"""Scratch and output locations for jobs.

Jobs that write intermediate tables or streaming checkpoints place them under the
shared folder the cluster names in ``spark.checkpoint.dir``, so that every executor
sees them and they survive the loss of any one machine. Each run takes its own
fresh subfolder; nothing outside it is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Read from ``spark.checkpoint.dir``, or from the folder given to
    ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickframe/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back, so that later steps share its work."""
    path = f"{run_folder(df.sparkSession, job)}/staged"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
