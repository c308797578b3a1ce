"""Model scores paired with outcomes as they arrive.

Structured Streaming's state holds the current score of every model, symbol and
day (latest ``scored_at``, then highest ``score_id``). A batch pairs the scores that
it changed with the fixed bar table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.plans.bars import bars as load_bars
from barflow.plans.signals import outcomes_from
from barflow.session import scratch_path, staged, streamed_table
from barflow.sources.scores import SCORE_KEYS, SCORE_SCHEMA
from barflow.streaming.changes import ChangeTable
from barflow.streaming.quotes import caught_up, read_stream


def outcome_table(root: str) -> ChangeTable:
    return ChangeTable(f"{root}/outcomes", tuple(SCORE_KEYS))


def run_score_stream(spark: SparkSession, source: str, bars: DataFrame, root: str, files_per_batch: int | None = 1) -> None:
    """Read score files under ``source`` until caught up; the same ``root`` resumes an earlier call."""
    scores = read_stream(spark, source, SCORE_SCHEMA, files_per_batch)
    current = scores.groupBy(*SCORE_KEYS).agg(F.max(F.struct("scored_at", "score_id", "predicted", "probability")).alias("s")).select(*SCORE_KEYS, "s.*")

    def save(changed: DataFrame, batch_id: int) -> None:
        changed = staged(changed, "batch")
        outcome_table(root).append(changed, outcomes_from(changed, bars).drop("close"), batch_id)

    caught_up(current.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{root}/progress"))


def streamed_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The paired scores of the stream in ``root``."""
    return outcome_table(root).read(spark)


def score_outcome_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the scores, keeping them paired with outcomes; rows once caught up.

    Name the folder ``root`` to resume a stream; without it each call starts a new one.
    """
    root = root or scratch_path(spark, "score-stream")
    run_score_stream(spark, streamed_table(data_dir, "signal_scores"), load_bars(spark, data_dir), root, files_per_batch=None)
    return streamed_outcomes(spark, root)
