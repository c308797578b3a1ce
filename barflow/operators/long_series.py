"""Window calculations over series of any length.

A plain window sends a whole series to one task. Here the bars of all series,
sorted by series and time, are cut into chunks of equal size. Each chunk also
gets copies of the rows just before it, as many as the calculation looks back,
and of those just after it. The calculation then runs on (series, chunk) as if
that were the series, and the copies are dropped from its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.features import FEATURE_SETS, complete, with_all_indicators
from barflow.operators.indicators import ema_block_rows
from barflow.operators.ranking import sorted_positions

CHUNK_ROWS = 1_000_000
#: The slope of the 20-bar average over three bars reaches furthest back; only the next bar is looked at.
INDICATOR_LOOK_BACK = 22
LOOK_AHEAD = 1
#: Rows beyond which the MACD signal's weights vanish: those of its slow average and its own.
MACD_LOOK_BACK = ema_block_rows(26) + ema_block_rows(9)


def over_chunks(
    rows: DataFrame,
    keys: list[str],
    order: str,
    calculate: Callable[[DataFrame, list[str]], DataFrame],
    look_back: int,
    look_ahead: int = 0,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """``calculate(rows, keys)`` with no task that holds more than ``chunk_rows`` and the copies beside them.

    ``calculate`` must keep rows and the columns it partitions by, and let a row
    depend on at most ``look_back`` rows before it and ``look_ahead`` after it.
    ``order`` must be unique within a series. Null keys are a series of their own.
    """
    if chunk_rows < max(look_back, look_ahead, 1):
        raise ValueError(f"chunks of {chunk_rows} rows are shorter than what is looked at around a row")
    placed = sorted_positions(rows, [*keys, order], "_pos")
    place = F.col("_pos") % chunk_rows
    home = F.floor(F.col("_pos") / chunk_rows)
    chunks = F.array_compact(
        F.array(home, F.when(place >= chunk_rows - look_back, home + 1), F.when((place < look_ahead) & (home > 0), home - 1))
    )
    copied = placed.withColumn("_home", home).withColumn("_chunk", F.explode(chunks)).drop("_pos")
    return calculate(copied, [*keys, "_chunk"]).filter("_chunk = _home").drop("_chunk", "_home")


def long_feature_set(bars: DataFrame, name: str, keys: list[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``features.feature_set`` for series too long for one task."""
    features, label, _ = FEATURE_SETS[name]
    macd = name == "neural"
    look_back = MACD_LOOK_BACK if macd else INDICATOR_LOOK_BACK
    wide = over_chunks(bars, keys, "trade_date", lambda part, by: with_all_indicators(part, by, macd), look_back, LOOK_AHEAD, chunk_rows)
    return wide.filter(complete(name)).select(*keys, "trade_date", *features, F.col(label).alias("label"))
