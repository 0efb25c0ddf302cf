"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.session import runs_in_one_process


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, below the folder named by ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it is computed once and all downstream steps read the same rows."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    Use this instead of `checkpoint` in loops. Spark estimates a Parquet table's size from its files, whereas a
    checkpoint inherits the size estimate of its source plan, which is multiplied by every subsequent join.
    """
    staging_path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and not runs_in_one_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="gaugehouse-"))
    return sc.getCheckpointDir()
