"""Split, fold and scaling jobs that prepare rows for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import splits as S
from barflow.operators.features import INTRADAY_FEATURES
from barflow.operators.scaling import fit_standardizer
from barflow.plans import bars as B
from barflow.plans import quotes as Q
from barflow.session import staged

BAR_KEYS = ["symbol"]
QUOTE_KEYS = ["symbol", "venue"]


def time_split(spark: SparkSession, data_dir: str, train: float = 0.8, validation: float = 0.0) -> DataFrame:
    """Earliest 80 percent of every symbol's bars train, the rest test."""
    return S.time_split(B.bars(spark, data_dir), BAR_KEYS, train, validation).select("symbol", "trade_date", "rn", "role")


def random_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """All bars pooled, exactly ceil(0.2 N) test rows chosen at random for the seed."""
    b = staged(B.bars(spark, data_dir).select("symbol", "trade_date"), "split-rows")
    return S.random_split(b, ["symbol", "trade_date"], test, seed).select("symbol", "trade_date", "role")


def stratified_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled bars split at random with each direction class's share kept."""
    lab = B.forward_labels(spark, data_dir).filter(F.col("direction").isNotNull()).select("symbol", "trade_date", "direction")
    return S.stratified_split(staged(lab, "split-rows"), ["symbol", "trade_date"], "direction", test, seed).select(
        "symbol", "trade_date", "direction", "role"
    )


def expanding_window_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five forward-chaining folds per basic feature series."""
    f = Q.basic_feature_set(spark, data_dir).select(*QUOTE_KEYS, "trade_date")
    return S.forward_chaining_folds(f, QUOTE_KEYS, k).select(*QUOTE_KEYS, "trade_date", "fold", "role")


def rolling_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward folds with a 252-row training and a 63-row test window per extended series."""
    f = Q.extended_feature_set(spark, data_dir).select(*QUOTE_KEYS, "trade_date")
    return S.rolling_folds(f, QUOTE_KEYS).select(*QUOTE_KEYS, "trade_date", "fold", "role")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward folds training on all earlier rows before each 100-row test window, from 500 rows."""
    f = Q.extended_feature_set(spark, data_dir).select(*QUOTE_KEYS, "trade_date")
    return S.expanding_folds(f, QUOTE_KEYS).select(*QUOTE_KEYS, "trade_date", "fold", "role")


def training_rows(df: DataFrame, keys: list[str], train: float = 0.8) -> DataFrame:
    return S.time_split(df, keys, train).filter(F.col("role") == "train")


def balanced_weights(train_rows: DataFrame, label: str = "label") -> DataFrame:
    """n / (classes * n_class) per label present in the training rows."""
    per = train_rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = per.agg(F.sum("rows").alias("_total"), F.count(F.lit(1)).alias("_classes")).withColumn("_key", F.lit(0))
    # one row of totals, attached by a constant key
    out = per.withColumn("_key", F.lit(0)).join(F.broadcast(tot), on="_key")
    return out.select(label, "rows", (F.col("_total") / (F.col("_classes") * F.col("rows"))).alias("weight"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights of the direction label over the first 80 percent of each series."""
    f = Q.basic_feature_set(spark, data_dir)
    return balanced_weights(training_rows(f, QUOTE_KEYS)).select("label", "rows", "weight")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday features scaled by training-row means and population deviations."""
    f = S.time_split(Q.intraday_feature_set(spark, data_dir), QUOTE_KEYS)
    scaler = fit_standardizer(f.filter(F.col("role") == "train"), INTRADAY_FEATURES)
    return scaler.transform(f).select(*QUOTE_KEYS, "trade_date", "role", *INTRADAY_FEATURES, "label")


def _indexed(source: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return (
        f"SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY trade_date) - 1 AS rn, "
        f"count(*) OVER (PARTITION BY {k}) AS n FROM ({source})"
    )


def _time_split_sql() -> str:
    return f"""
SELECT symbol, trade_date, rn, CASE WHEN rn < floor(n * 0.8) THEN 'train' ELSE 'test' END AS role
FROM ({_indexed(B.BAR_LOAD_SQL, BAR_KEYS)})
"""


def _forward_chaining_sql() -> str:
    ix = _indexed(Q.BASIC_FEATURE_SET_SQL, QUOTE_KEYS)
    return f"""
WITH ix AS ({ix}), f AS (SELECT *, n // 6 AS s FROM ix WHERE n // 6 > 0)
SELECT symbol, venue, trade_date, CAST(k.fold AS INTEGER) AS fold,
  CASE WHEN rn >= n - (5 - k.fold) * s THEN 'test' ELSE 'train' END AS role
FROM f, range(0, 5) k(fold) WHERE rn < n - (4 - k.fold) * s
"""


def _walk_forward_sql(train_window: int | None, first: int, test: int) -> str:
    ix = _indexed(Q.EXTENDED_FEATURE_SET_SQL, QUOTE_KEYS)
    start = "i - " + str(train_window) if train_window is not None else "0"
    return f"""
WITH ix AS ({ix}),
g AS (SELECT *, {first} + j.j * {test} AS i, j.j AS fold FROM ix, range(0, 100000) j(j)
      WHERE {first} + j.j * {test} + {test} <= n)
SELECT symbol, venue, trade_date, CAST(fold AS INTEGER) AS fold,
  CASE WHEN rn >= i THEN 'test' ELSE 'train' END AS role
FROM g WHERE rn >= {start} AND rn < i + {test}
"""


TIME_SPLIT_SQL = _time_split_sql()
EXPANDING_WINDOW_FOLDS_SQL = _forward_chaining_sql()
ROLLING_FOLDS_SQL = _walk_forward_sql(252, 252, 63)
EXPANDING_FOLDS_SQL = _walk_forward_sql(None, 500, 100)

CLASS_WEIGHTS_SQL = f"""
WITH t AS (SELECT * FROM ({_indexed(Q.BASIC_FEATURE_SET_SQL, QUOTE_KEYS)}) WHERE rn < floor(n * 0.8)),
c AS (SELECT label, count(*) AS rows FROM t GROUP BY label)
SELECT label, rows, (SELECT count(*) FROM t) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
"""


def _standardize_sql() -> str:
    ix = _indexed(Q.INTRADAY_FEATURE_SET_SQL, QUOTE_KEYS)
    feats = INTRADAY_FEATURES
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in feats)
    scaled = ", ".join(
        f"(CAST({c} AS DOUBLE) - m_{c}) / CASE WHEN s_{c} > 0 THEN s_{c} ELSE 1 END AS {c}" for c in feats
    )
    return f"""
WITH ix AS (SELECT *, CASE WHEN rn < floor(n * 0.8) THEN 'train' ELSE 'test' END AS role FROM ({ix})),
st AS (SELECT {stats} FROM ix WHERE role = 'train')
SELECT symbol, venue, trade_date, role, {scaled}, label FROM ix, st
"""


STANDARDIZE_FEATURES_SQL = _standardize_sql()
