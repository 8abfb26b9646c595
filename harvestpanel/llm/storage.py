"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def share_checkpoints(spark: SparkSession) -> None:
    """Let checkpoints go to the folder in spark.checkpoint.dir; without one, a local session gets a new folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is not None:
        return
    folder = context.getConf().get("spark.checkpoint.dir")
    if folder is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    context.setCheckpointDir(folder)


def settled(frame: DataFrame) -> DataFrame:
    """The rows, written once to shared storage, so that later steps don't compute them again."""
    share_checkpoints(frame.sparkSession)
    return frame.checkpoint()


def joined(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """The join by sorted rows: a loop that joined small tables by broadcast would leave each of them in the driver's memory."""
    return left.join(right.hint("merge"), on, how)


def stored(frame: DataFrame) -> DataFrame:
    """The rows as a Parquet table in shared storage, so that Spark knows their size when it plans joins."""
    share_checkpoints(frame.sparkSession)
    path = f"{frame.sparkSession.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def numbered(frame: DataFrame) -> DataFrame:
    """row_key, a number of each row's own, and doc, the row; written once, so that every later step sees the same numbers."""
    return stored(frame.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("doc")))
