"""Places for intermediate tables that all executors can read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder for one job, below the checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` names storage that all executors
    share. Where no such folder is set, as in local tests, a temporary one is.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="run-")
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def saved(df: DataFrame, folder: str) -> DataFrame:
    """The same rows, written as Parquet below ``folder`` and read back: lost executors cost no recomputation."""
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
