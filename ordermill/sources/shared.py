"""The folder that all executors share, and intermediate rows kept in it."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which ``spark.checkpoint.dir`` names.

    Without that setting, a scratch folder serves a local session; on a cluster
    it is an error, because executors could not read each other's files.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and context.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, so later steps neither recompute it nor
    depend on the executors that made it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
