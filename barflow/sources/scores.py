"""Model scores on daily bars.

A bar may be scored again later; the row with the latest ``scored_at`` (then
the highest ``score_id``) is current. The pick is a grouped ``max`` over a
struct, partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SCORE_SCHEMA = StructType(
    [
        StructField("score_id", LongType()),
        StructField("model_name", StringType()),
        StructField("symbol", StringType()),
        StructField("bar_date", DateType()),
        StructField("scored_at", TimestampType()),
        StructField("predicted", IntegerType()),
        StructField("probability", ArrayType(DoubleType())),
    ]
)

SCORE_KEYS = ["model_name", "symbol", "bar_date"]


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(path)


def current_scores(scores: DataFrame) -> DataFrame:
    """Latest score per (model_name, symbol, bar_date), without null predictions."""
    pick = F.struct(
        F.col("scored_at").alias("scored_at"),
        F.col("score_id").alias("score_id"),
        F.col("predicted").alias("predicted"),
        F.col("probability").alias("probability"),
    )
    return (
        scores.groupBy(*SCORE_KEYS)
        .agg(F.max(pick).alias("s"))
        .select(*SCORE_KEYS, "s.scored_at", "s.score_id", "s.predicted", "s.probability")
        .filter(F.col("predicted").isNotNull() & F.col("probability").isNotNull())
    )
