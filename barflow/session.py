"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Streaming checkpoints and lineage-cutting tables live under it so that a
    lost executor or a restarted job finds them again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/barflow/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's RDD checkpoint directory at the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def streamed_table(data_dir: str, name: str) -> str:
    """The path of a table for a stream to follow, whether the table is one file or a folder of files.

    A stream takes a single file only by a pattern, so the last letter is one.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    A plan that uses the same intermediate rows in many branches would
    otherwise recompute them (scan, shuffle, windows) once per branch; the
    written table also cuts the lineage, so a lost executor re-reads it rather
    than replaying the whole plan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
