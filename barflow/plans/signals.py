"""Jobs that measure model scores against what the market did next.

Every report starts from ``scored_outcomes``: the current score of each
(model, symbol, bar) paired with the bar's actual next-day move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.columns import class_name, series_window
from barflow.operators import evaluation as E
from barflow.operators.series import latest_n
from barflow.plans.bars import BAR_LOAD_SQL
from barflow.plans.bars import bars as load_daily_bars
from barflow.session import table_path
from barflow.sources.scores import current_scores, read_scores


def outcomes_from(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Pair current scores with the next-day outcome of their bar; scores without one drop out."""
    nxt = bars.select(
        "symbol",
        F.col("trade_date").alias("bar_date"),
        "close",
        F.lead("close").over(series_window(["symbol"], "trade_date")).alias("next_close"),
    )
    cur = current_scores(scores)
    joined = cur.join(nxt, on=["symbol", "bar_date"], how="inner")
    r = F.col("next_close") / F.col("close") - F.lit(1.0)
    classes = F.when(F.col("model_name").contains("direction"), F.lit(3)).otherwise(F.lit(2))
    three = F.when(F.col("fwd_ret") > 0.01, F.lit(2)).when(F.col("fwd_ret") < -0.01, F.lit(0)).otherwise(F.lit(1))
    two = F.when(F.col("fwd_ret") > 0, F.lit(1)).otherwise(F.lit(0))
    out = (
        joined.filter(F.col("close").isNotNull() & (F.col("close") != 0) & F.col("next_close").isNotNull())
        .withColumn("fwd_ret", r)
        .withColumn("classes", classes)
    )
    return out.select(
        "model_name",
        "symbol",
        "bar_date",
        "classes",
        "predicted",
        "probability",
        F.array_max("probability").alias("p_top"),
        "fwd_ret",
        F.when(F.col("classes") == 3, three).otherwise(two).alias("label"),
        "close",
    )


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_scores(spark, table_path(data_dir, "signal_scores"))
    return outcomes_from(scores, load_daily_bars(spark, data_dir))


def scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score per model, symbol and bar with the actual next-day return and class."""
    return outcomes(spark, data_dir).drop("close")


def signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.accuracy(outcomes(spark, data_dir))


def signal_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion(outcomes(spark, data_dir))


def signal_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.class_report(outcomes(spark, data_dir))


def up_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.binary_metrics(outcomes(spark, data_dir))


def signal_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.hit_rates(outcomes(spark, data_dir))


def class_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.class_hits(outcomes(spark, data_dir))


def confidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confidence(outcomes(spark, data_dir))


def class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.coverage(outcomes(spark, data_dir))


def recent_signal_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each model's n latest scored bars per symbol, with class names and rounded probabilities."""
    recent = latest_n(outcomes(spark, data_dir), ["model_name", "symbol"], "bar_date", n, "recency")
    return recent.select(
        "model_name",
        "symbol",
        "bar_date",
        "recency",
        "close",
        class_name("predicted", F.col("classes")).alias("predicted_name"),
        class_name("label", F.col("classes")).alias("actual_name"),
        F.transform("probability", lambda x: F.bround(x, 3)).alias("probability"),
    )


def future_signal_calendar(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """The latest labelled prediction per model and symbol, repeated over the next calendar days."""
    last = latest_n(outcomes(spark, data_dir), ["model_name", "symbol"], "bar_date", 1, "_r")
    ahead = last.withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    return ahead.select(
        "model_name",
        "symbol",
        "days_ahead",
        F.col("bar_date").alias("base_date"),
        F.date_add("bar_date", F.col("days_ahead")).alias("forecast_date"),
        "predicted",
        class_name("predicted", F.col("classes")).alias("predicted_name"),
        "probability",
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model: period, accuracy, macro F1, mean top probability, AUC and log loss."""
    o = outcomes(spark, data_dir)
    base = o.groupBy("model_name").agg(
        F.max("classes").alias("classes"),
        F.count(F.lit(1)).alias("rows"),
        F.min("bar_date").alias("first_bar_date"),
        F.max("bar_date").alias("last_bar_date"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("p_top").alias("mean_p_top"),
    )
    macro = E.class_report(o).filter(F.col("row_name") == "macro avg").select("model_name", F.col("f1").alias("macro_f1"))
    auc = E.ranking(o).select("model_name", "auc")
    ll = E.log_loss(o).select("model_name", "log_loss")
    out = base.join(macro, "model_name", "left").join(auc, "model_name", "left").join(ll, "model_name", "left")
    two = F.col("classes") == 2
    return out.select(
        "model_name",
        "classes",
        "rows",
        "first_bar_date",
        "last_bar_date",
        "accuracy",
        "macro_f1",
        "mean_p_top",
        F.when(two, F.col("auc")).alias("auc"),
        F.when(two, F.col("log_loss")).alias("log_loss"),
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc(outcomes(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pr(outcomes(spark, data_dir))


def ranking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.ranking(outcomes(spark, data_dir))


def score_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.auc_binned(outcomes(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.calibration(outcomes(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.threshold_sweep(outcomes(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.best_threshold(E.threshold_sweep(outcomes(spark, data_dir)))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.residual_histogram(outcomes(spark, data_dir))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.qq_points(outcomes(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.log_loss(outcomes(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What following each model's up signals would have earned per symbol, without costs or short positions."""
    return E.backtest(outcomes(spark, data_dir))


# Scored outcomes in DuckDB.
SCORED_OUTCOMES_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, symbol, bar_date ORDER BY scored_at DESC, score_id DESC) AS pick
    FROM signal_scores)
  WHERE pick = 1 AND predicted IS NOT NULL AND probability IS NOT NULL),
b AS (SELECT symbol, trade_date, close, lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_close
      FROM ({BAR_LOAD_SQL})),
j AS (SELECT c.model_name, c.symbol, c.bar_date, c.predicted, c.probability, b.close,
        b.next_close / b.close - 1 AS fwd_ret,
        CASE WHEN contains(c.model_name, 'direction') THEN 3 ELSE 2 END AS classes
      FROM cur c JOIN b ON c.symbol = b.symbol AND c.bar_date = b.trade_date
      WHERE b.close IS NOT NULL AND b.close <> 0 AND b.next_close IS NOT NULL)
SELECT model_name, symbol, bar_date, classes, predicted, probability, list_max(probability) AS p_top, fwd_ret,
  CASE WHEN classes = 3 THEN (CASE WHEN fwd_ret > 0.01 THEN 2 WHEN fwd_ret < -0.01 THEN 0 ELSE 1 END)
       ELSE (CASE WHEN fwd_ret > 0 THEN 1 ELSE 0 END) END AS label
FROM j
"""

SIGNAL_ACCURACY_SQL = f"""
SELECT model_name, count(*) AS rows, count(*) FILTER (WHERE predicted = label) AS correct,
  (count(*) FILTER (WHERE predicted = label)) / count(*) AS accuracy,
  100.0 * (count(*) FILTER (WHERE predicted = label)) / count(*) AS hit_pct,
  100.0 - 100.0 * (count(*) FILTER (WHERE predicted = label)) / count(*) AS fault_pct
FROM ({SCORED_OUTCOMES_SQL}) GROUP BY model_name
"""

SIGNAL_CONFUSION_SQL = f"""
WITH o AS ({SCORED_OUTCOMES_SQL}),
m AS (SELECT model_name, max(classes) AS k FROM o GROUP BY model_name),
g AS (SELECT model_name, a.i AS actual, p.i AS predicted FROM m, range(0, 3) a(i), range(0, 3) p(i)
      WHERE a.i < k AND p.i < k)
SELECT g.model_name, CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
  count(o.model_name) AS count
FROM g LEFT JOIN o ON o.model_name = g.model_name AND o.label = g.actual AND o.predicted = g.predicted
GROUP BY ALL
"""

UP_BINARY_METRICS_SQL = f"""
WITH c AS (
  SELECT model_name, count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp
  FROM ({SCORED_OUTCOMES_SQL}) WHERE classes = 2 GROUP BY model_name)
SELECT model_name, tn, fp, fn, tp,
  coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(tn / nullif(tn + fp, 0), 0) AS specificity
FROM c
"""

SIGNAL_HIT_RATES_SQL = f"""
SELECT model_name, predicted, count(*) AS signals,
  count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share,
  count(*) FILTER (WHERE predicted = label) AS hits,
  (count(*) FILTER (WHERE predicted = label)) / count(*) AS hit_rate
FROM ({SCORED_OUTCOMES_SQL}) GROUP BY model_name, predicted
"""

CLASS_HITS_SQL = f"""
SELECT model_name, label, count(*) AS total, count(*) FILTER (WHERE predicted = label) AS correct,
  count(*) - count(*) FILTER (WHERE predicted = label) AS incorrect,
  100.0 * (count(*) FILTER (WHERE predicted = label)) / count(*) AS pct_correct
FROM ({SCORED_OUTCOMES_SQL}) GROUP BY model_name, label
"""

CONFIDENCE_REPORT_SQL = f"""
WITH o AS ({SCORED_OUTCOMES_SQL}), t AS (SELECT * FROM (VALUES (0.5), (0.6), (0.7)) v(threshold))
SELECT model_name, CAST(t.threshold AS DOUBLE) AS threshold, count(*) FILTER (WHERE p_top > t.threshold) AS confident,
  (count(*) FILTER (WHERE p_top > t.threshold)) / count(*) AS coverage,
  (count(*) FILTER (WHERE p_top > t.threshold AND predicted = label))
    / nullif(count(*) FILTER (WHERE p_top > t.threshold), 0) AS accuracy
FROM o, t GROUP BY model_name, t.threshold
"""

CLASS_COVERAGE_SQL = f"""
WITH o AS ({SCORED_OUTCOMES_SQL}),
m AS (SELECT model_name, max(classes) AS k, count(*) AS n FROM o GROUP BY model_name),
g AS (SELECT model_name, k, n, c.i AS class FROM m, range(0, 3) c(i) WHERE c.i < k)
SELECT g.model_name, CAST(g.class AS INTEGER) AS class,
  CASE WHEN g.k = 3 THEN ['Down', 'Sideways', 'Up'][g.class + 1] ELSE ['Down', 'Up'][g.class + 1] END AS class_name,
  (SELECT count(*) FROM o WHERE o.model_name = g.model_name AND o.label = g.class) AS actual_count,
  (SELECT count(*) FROM o WHERE o.model_name = g.model_name AND o.label = g.class) / g.n AS actual_share,
  (SELECT count(*) FROM o WHERE o.model_name = g.model_name AND o.predicted = g.class) AS predicted_count,
  (SELECT count(*) FROM o WHERE o.model_name = g.model_name AND o.predicted = g.class) / g.n AS predicted_share,
  (SELECT count(*) FROM o WHERE o.model_name = g.model_name AND (o.label = g.class OR o.predicted = g.class)) = 0
    AS absent
FROM g
"""

RECENT_SIGNAL_REPORT_SQL = f"""
WITH o AS (
  SELECT s.*, b.close FROM ({SCORED_OUTCOMES_SQL}) s JOIN ({BAR_LOAD_SQL}) b
    ON s.symbol = b.symbol AND s.bar_date = b.trade_date),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY model_name, symbol ORDER BY bar_date DESC) AS INTEGER) AS recency
      FROM o)
SELECT model_name, symbol, bar_date, recency, close,
  CASE WHEN classes = 3 THEN ['Down', 'Sideways', 'Up'][predicted + 1] ELSE ['Down', 'Up'][predicted + 1] END
    AS predicted_name,
  CASE WHEN classes = 3 THEN ['Down', 'Sideways', 'Up'][label + 1] ELSE ['Down', 'Up'][label + 1] END AS actual_name,
  list_transform(probability, lambda x: round_even(x, 3)) AS probability
FROM r WHERE recency <= 5
"""

FUTURE_SIGNAL_CALENDAR_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY model_name, symbol ORDER BY bar_date DESC) AS rk
           FROM ({SCORED_OUTCOMES_SQL}))
SELECT model_name, symbol, CAST(d.i AS INTEGER) AS days_ahead, bar_date AS base_date,
  CAST(bar_date + CAST(d.i AS INTEGER) AS DATE) AS forecast_date, predicted,
  CASE WHEN classes = 3 THEN ['Down', 'Sideways', 'Up'][predicted + 1] ELSE ['Down', 'Up'][predicted + 1] END
    AS predicted_name,
  probability
FROM r, range(1, 6) d(i) WHERE rk = 1
"""

CALIBRATION_CURVE_SQL = f"""
WITH s AS (SELECT model_name, label, probability[2] AS p FROM ({SCORED_OUTCOMES_SQL}) WHERE classes = 2)
SELECT model_name,
  CAST((p > 0.1)::INT + (p > 0.2)::INT + (p > 0.3)::INT + (p > 0.4)::INT + (p > 0.5)::INT + (p > 0.6)::INT
       + (p > 0.7)::INT + (p > 0.8)::INT + (p > 0.9)::INT AS INTEGER) AS bin,
  count(*) AS rows, avg(p) AS mean_prob, avg((label = 1)::INT::DOUBLE) AS positive_share
FROM s WHERE p IS NOT NULL GROUP BY ALL
"""

LOG_LOSS_SQL = f"""
WITH s AS (SELECT model_name, label, least(greatest(probability[2], 1e-7), 1 - 1e-7) AS p
           FROM ({SCORED_OUTCOMES_SQL}) WHERE classes = 2 AND probability[2] IS NOT NULL)
SELECT model_name, count(*) AS rows, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss FROM s GROUP BY ALL
"""

ROC_CURVE_SQL = f"""
WITH s AS (SELECT model_name, label, probability[2] AS p FROM ({SCORED_OUTCOMES_SQL})
           WHERE classes = 2 AND probability[2] IS NOT NULL),
t AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS npos, count(*) FILTER (WHERE label = 0) AS nneg
      FROM s GROUP BY model_name),
d AS (SELECT model_name, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY model_name, p),
c AS (SELECT model_name, p,
        CAST(row_number() OVER (PARTITION BY model_name ORDER BY p DESC) AS INTEGER) AS point,
        sum(pos) OVER (PARTITION BY model_name ORDER BY p DESC) AS tp,
        sum(neg) OVER (PARTITION BY model_name ORDER BY p DESC) AS fp FROM d)
SELECT c.model_name, c.point, c.p AS threshold,
  CASE WHEN npos > 0 AND nneg > 0 THEN fp / nneg END AS fpr, CASE WHEN npos > 0 AND nneg > 0 THEN tp / npos END AS tpr
FROM c JOIN t USING (model_name)
UNION ALL
SELECT model_name, 0, NULL, CASE WHEN npos > 0 AND nneg > 0 THEN 0.0 END, CASE WHEN npos > 0 AND nneg > 0 THEN 0.0 END FROM t
"""

PR_CURVE_SQL = f"""
WITH s AS (SELECT model_name, label, probability[2] AS p FROM ({SCORED_OUTCOMES_SQL})
           WHERE classes = 2 AND probability[2] IS NOT NULL),
t AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS npos FROM s GROUP BY model_name),
d AS (SELECT model_name, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY model_name, p),
c AS (SELECT model_name, p,
        CAST(row_number() OVER (PARTITION BY model_name ORDER BY p DESC) AS INTEGER) AS point,
        sum(pos) OVER (PARTITION BY model_name ORDER BY p DESC) AS tp,
        sum(neg) OVER (PARTITION BY model_name ORDER BY p DESC) AS fp FROM d)
SELECT c.model_name, c.point, c.p AS threshold, tp / (tp + fp) AS precision, tp / nullif(npos, 0) AS recall
FROM c JOIN t USING (model_name)
"""

RANKING_SUMMARY_SQL = f"""
WITH s AS (SELECT model_name, label, probability[2] AS p FROM ({SCORED_OUTCOMES_SQL})
           WHERE classes = 2 AND probability[2] IS NOT NULL),
t AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS npos, count(*) FILTER (WHERE label = 0) AS nneg
      FROM s GROUP BY model_name),
d AS (SELECT model_name, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY model_name, p),
c AS (SELECT model_name, pos, neg, sum(pos) OVER (PARTITION BY model_name ORDER BY p DESC) AS tp,
        sum(neg) OVER (PARTITION BY model_name ORDER BY p DESC) AS fp FROM d),
a AS (SELECT model_name, sum(neg * (2.0 * tp - pos) / 2.0) AS area, sum(pos * tp / (tp + fp)) AS ap
      FROM c GROUP BY model_name)
SELECT t.model_name, npos + nneg AS rows, npos AS positives,
  CASE WHEN npos > 0 AND nneg > 0 THEN area / (npos * nneg) END AS auc, CASE WHEN npos > 0 THEN ap / npos END AS average_precision,
  npos / nullif(npos + nneg, 0) AS positive_rate
FROM t JOIN a USING (model_name)
"""

THRESHOLD_SWEEP_SQL = f"""
WITH s AS (SELECT model_name, label, probability[2] AS p FROM ({SCORED_OUTCOMES_SQL}) WHERE classes = 2),
g AS (SELECT model_name, CAST(i.i AS INTEGER) AS i, (i.i::DOUBLE * 0.01::DOUBLE) AS threshold,
        count(*) FILTER (WHERE p >= (i.i::DOUBLE * 0.01::DOUBLE) AND label = 1) AS tp,
        count(*) FILTER (WHERE p >= (i.i::DOUBLE * 0.01::DOUBLE) AND label = 0) AS fp,
        count(*) FILTER (WHERE NOT coalesce(p >= (i.i::DOUBLE * 0.01::DOUBLE), false) AND label = 1) AS fn,
        count(*) FILTER (WHERE NOT coalesce(p >= (i.i::DOUBLE * 0.01::DOUBLE), false) AND label = 0) AS tn,
        count(*) AS n
      FROM s, range(0, 101) i(i) GROUP BY model_name, i.i),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS pr, coalesce(tp / nullif(tp + fn, 0), 0) AS rc,
        tp + fp > 0 AND tp + fp < n AS mixed FROM g)
SELECT model_name, i, threshold,
  CASE WHEN mixed THEN pr ELSE 0 END AS precision, CASE WHEN mixed THEN rc ELSE 0 END AS recall,
  CASE WHEN mixed THEN coalesce(2 * pr * rc / nullif(pr + rc, 0), 0) ELSE 0 END AS f1,
  CASE WHEN mixed THEN (tp + tn) / n ELSE 0 END AS accuracy
FROM m
"""

BEST_THRESHOLD_SQL = f"""
SELECT model_name, arg_max(threshold, (f1, -i)) AS threshold, max(f1) AS f1,
  arg_max(precision, (f1, -i)) AS precision, arg_max(recall, (f1, -i)) AS recall,
  arg_max(accuracy, (f1, -i)) AS accuracy
FROM ({THRESHOLD_SWEEP_SQL}) GROUP BY model_name
"""

SIGNAL_CLASS_REPORT_SQL = f"""
WITH o AS ({SCORED_OUTCOMES_SQL}),
m AS (SELECT model_name, max(classes) AS k FROM o GROUP BY model_name),
g AS (SELECT model_name, c.i AS class FROM m, range(0, 3) c(i) WHERE c.i < k),
per AS (
  SELECT g.model_name, g.class,
    (SELECT count(*) FROM o WHERE o.model_name = g.model_name AND o.label = g.class) AS support,
    (SELECT count(*) FROM o WHERE o.model_name = g.model_name AND o.predicted = g.class) AS npred,
    (SELECT count(*) FROM o WHERE o.model_name = g.model_name AND o.predicted = g.class AND o.label = g.class) AS tp
  FROM g),
prf AS (SELECT *, coalesce(tp / nullif(npred, 0), 0) AS precision, coalesce(tp / nullif(support, 0), 0) AS recall
        FROM per),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM prf)
SELECT model_name, CAST(class AS VARCHAR) AS row_name, precision, recall, f1, support FROM f
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0),
  coalesce(sum(recall * support) / nullif(sum(support), 0), 0), coalesce(sum(f1 * support) / nullif(sum(support), 0), 0),
  sum(support) FROM f GROUP BY model_name
"""


def _residual_histogram_sql() -> str:
    from barflow.plans.stats import histogram_sql

    src = f"SELECT model_name, label - probability[2] AS residual FROM ({SCORED_OUTCOMES_SQL}) WHERE classes = 2"
    return histogram_sql(src, ["model_name"], "residual", 30)


RESIDUAL_HISTOGRAM_SQL = _residual_histogram_sql()

MODEL_SCORECARD_SQL = f"""
WITH o AS ({SCORED_OUTCOMES_SQL}),
b AS (SELECT model_name, max(classes) AS classes, count(*) AS rows, min(bar_date) AS first_bar_date,
        max(bar_date) AS last_bar_date, avg((predicted = label)::INT::DOUBLE) AS accuracy, avg(p_top) AS mean_p_top
      FROM o GROUP BY model_name),
f AS (SELECT model_name, f1 AS macro_f1 FROM ({SIGNAL_CLASS_REPORT_SQL}) WHERE row_name = 'macro avg'),
a AS (SELECT model_name, auc FROM ({RANKING_SUMMARY_SQL})),
l AS (SELECT model_name, log_loss FROM ({LOG_LOSS_SQL}))
SELECT b.model_name, b.classes, b.rows, b.first_bar_date, b.last_bar_date, b.accuracy, f.macro_f1, b.mean_p_top,
  CASE WHEN b.classes = 2 THEN a.auc END AS auc, CASE WHEN b.classes = 2 THEN l.log_loss END AS log_loss
FROM b LEFT JOIN f USING (model_name) LEFT JOIN a USING (model_name) LEFT JOIN l USING (model_name)
"""

SIGNAL_BACKTEST_SQL = f"""
WITH o AS (
  SELECT *, predicted = classes - 1 AS held, CASE WHEN predicted = classes - 1 THEN 1 + fwd_ret ELSE 1 END AS step
  FROM ({SCORED_OUTCOMES_SQL})),
v AS (SELECT *, product(step) OVER (PARTITION BY model_name, symbol ORDER BY bar_date) AS value FROM o),
m AS (SELECT *, greatest(1, max(value) OVER (PARTITION BY model_name, symbol ORDER BY bar_date)) AS highest FROM v)
SELECT model_name, symbol, count(*) AS scored_bars, count(*) FILTER (held) AS held_bars, product(step) AS strategy_growth,
  product(1 + fwd_ret) AS holding_growth, max(1 - value / highest) AS max_drawdown
FROM m GROUP BY model_name, symbol
"""
