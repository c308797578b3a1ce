"""Jobs that create synthetic bars from the bar export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import augment as A
from barflow.operators import profile as prof
from barflow.plans.bars import bars
from barflow.session import scratch_path
from barflow.sources.files import write_csv

DEFAULT_SEED = 7


def ohlc_repair(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """High and low consistent with open and close; stray adjusted closes redrawn."""
    out = A.repair_ohlc(bars(spark, data_dir), seed, ["symbol", "trade_date"])
    return out.select("symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume", "adj_replaced")


def noise_injection(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return A.generator_rows(bars(spark, data_dir), "noise", 500, seed).drop("first_date", "last_date")


def interpolated_bars(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return A.generator_rows(bars(spark, data_dir), "interpolation", 300, seed).drop("first_date", "last_date")


def bootstrap_bars(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return A.generator_rows(bars(spark, data_dir), "bootstrap", 400, seed).drop("first_date", "last_date")


def trend_bars(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return A.generator_rows(bars(spark, data_dir), "trend", 350, seed).drop("first_date", "last_date")


def bar_augmentation(
    spark: SparkSession, data_dir: str, target: int = 2000, method: str = "mixed", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Every bar series enlarged to the target size with synthetic bars of four methods, written as a CSV folder too."""
    enlarged = A.augment(bars(spark, data_dir), target, method, seed)
    write_augmented(enlarged, scratch_path(spark, "augmented-csv"))
    return enlarged


def write_augmented(augmented: DataFrame, path: str) -> None:
    """Write augmented bars as a headered CSV folder."""
    write_csv(augmented, path)


def compare_augmentation(original: DataFrame, augmented: DataFrame) -> DataFrame:
    cols = A.VALUES
    a = prof.column_stats(original, ["symbol"], cols)
    b = prof.column_stats(augmented, ["symbol"], cols)
    a = a.select("symbol", "column_name", F.col("values").alias("original_rows"), F.col("mean").alias("original_mean"), F.col("std").alias("original_std"))
    b = b.select("symbol", "column_name", F.col("values").alias("augmented_rows"), F.col("mean").alias("augmented_mean"), F.col("std").alias("augmented_std"))
    j = a.join(b, ["symbol", "column_name"])
    return j.select(
        "symbol",
        "column_name",
        "original_rows",
        "augmented_rows",
        "original_mean",
        "augmented_mean",
        "original_std",
        "augmented_std",
        F.abs(F.col("augmented_mean") - F.col("original_mean")).alias("mean_diff"),
        F.abs(F.col("augmented_std") - F.col("original_std")).alias("std_diff"),
    )


def augmentation_comparison(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per symbol and column: size, mean and spread before and after augmentation."""
    original = A.complete_bars(bars(spark, data_dir))
    return compare_augmentation(original, A.augment(bars(spark, data_dir), 2000, "mixed", seed))
