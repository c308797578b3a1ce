"""Evaluation reports over scored rows.

Input rows carry ``model_name``, ``classes`` (2 or 3), ``label``,
``predicted``, ``probability`` and ``p_top``. Every report is a grouped
aggregate (partially aggregated before its shuffle) or a window over a small
per-model table; curves that need running totals over all of a model's scores
use ``ranking.running_totals`` so no model is funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import class_name, safe_div
from barflow.functions.stats import normal_quantile
from barflow.operators.ranking import running_totals
from barflow.session import staged

CONFIDENCE_THRESHOLDS = [0.5, 0.6, 0.7]
# Upper edges of the ten calibration bins (the last bin is open above).
CALIBRATION_EDGES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
SWEEP_STEPS = 100
LOG_LOSS_EPS = 1e-7


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def classes_of(df: DataFrame) -> DataFrame:
    """(model_name, classes, class) for every class of every model."""
    models = df.groupBy("model_name").agg(F.max("classes").alias("classes"), F.count(F.lit(1)).alias("rows"))
    return models.withColumn("class", F.explode(F.sequence(F.lit(0), F.col("classes") - 1)))


def accuracy(df: DataFrame) -> DataFrame:
    out = df.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("predicted") == F.col("label")).alias("correct")
    )
    acc = F.col("correct") / F.col("rows")
    return out.select(
        "model_name",
        "rows",
        "correct",
        acc.alias("accuracy"),
        (F.lit(100.0) * acc).alias("hit_pct"),
        (F.lit(100.0) - F.lit(100.0) * acc).alias("fault_pct"),
    )


def confusion(df: DataFrame) -> DataFrame:
    """Counts by actual and predicted class over each model's full class grid, zeros included."""
    counts = df.groupBy("model_name", "label", "predicted").agg(F.count(F.lit(1)).alias("count"))
    classes = classes_of(df)
    grid = classes.select("model_name", F.col("class").alias("actual")).join(
        classes.select("model_name", F.col("class").alias("predicted")), on="model_name"
    )
    return (
        grid.join(
            counts.withColumnRenamed("label", "actual"), on=["model_name", "actual", "predicted"], how="left"
        )
        .select("model_name", "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def per_class_counts(df: DataFrame) -> DataFrame:
    """Per model and class: support, predicted count and true positives, every class listed."""
    by_label = df.groupBy("model_name", F.col("label").alias("class")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count_if(F.col("predicted") == F.col("label")).alias("tp"),
    )
    by_pred = df.groupBy("model_name", F.col("predicted").alias("class")).agg(F.count(F.lit(1)).alias("predicted_count"))
    classes = classes_of(df)
    return (
        classes.join(by_label, on=["model_name", "class"], how="left")
        .join(by_pred, on=["model_name", "class"], how="left")
        .select(
            "model_name",
            "classes",
            "rows",
            "class",
            F.coalesce("support", F.lit(0)).cast("long").alias("support"),
            F.coalesce("predicted_count", F.lit(0)).cast("long").alias("predicted_count"),
            F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        )
    )


def _prf(tp: Column, predicted: Column, support: Column) -> dict[str, Column]:
    precision = zero_if_null(safe_div(tp, predicted))
    recall = zero_if_null(safe_div(tp, support))
    f1 = zero_if_null(safe_div(F.lit(2.0) * precision * recall, precision + recall))
    return {"precision": precision, "recall": recall, "f1": f1}


def class_report(df: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages."""
    per = per_class_counts(df).withColumns(_prf(F.col("tp"), F.col("predicted_count"), F.col("support")))
    rows = per.select(
        "model_name", F.col("class").cast("string").alias("row_name"), "precision", "recall", "f1", "support"
    )
    macro = per.groupBy("model_name").agg(
        F.lit("macro avg").alias("row_name"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        F.sum("support").alias("support"),
    )
    total = F.sum("support")
    weighted = per.groupBy("model_name").agg(
        F.lit("weighted avg").alias("row_name"),
        zero_if_null(safe_div(F.sum(F.col("precision") * F.col("support")), total)).alias("precision"),
        zero_if_null(safe_div(F.sum(F.col("recall") * F.col("support")), total)).alias("recall"),
        zero_if_null(safe_div(F.sum(F.col("f1") * F.col("support")), total)).alias("f1"),
        total.alias("support"),
    )
    return rows.unionByName(macro).unionByName(weighted)


def binary_metrics(df: DataFrame) -> DataFrame:
    two = df.filter(F.col("classes") == 2)
    lab, pred = F.col("label"), F.col("predicted")
    out = two.groupBy("model_name").agg(
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ["tp", "fp", "fn", "tn"])
    return out.select(
        "model_name",
        "tn",
        "fp",
        "fn",
        "tp",
        zero_if_null(safe_div(tp, tp + fp)).alias("precision"),
        zero_if_null(safe_div(tp, tp + fn)).alias("recall"),
        zero_if_null(safe_div(tn, tn + fp)).alias("specificity"),
    )


def hit_rates(df: DataFrame) -> DataFrame:
    """Per model and predicted class: signals, share of the model's rows, hits and hit rate."""
    per = df.groupBy("model_name", "predicted").agg(
        F.count(F.lit(1)).alias("signals"), F.count_if(F.col("predicted") == F.col("label")).alias("hits")
    )
    total = F.sum("signals").over(Window.partitionBy("model_name"))
    return per.select(
        "model_name",
        "predicted",
        "signals",
        (F.col("signals") / total).alias("share"),
        "hits",
        (F.col("hits") / F.col("signals")).alias("hit_rate"),
    )


def class_hits(df: DataFrame) -> DataFrame:
    per = df.groupBy("model_name", "label").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("predicted") == F.col("label")).alias("correct")
    )
    return per.select(
        "model_name",
        "label",
        "total",
        "correct",
        (F.col("total") - F.col("correct")).alias("incorrect"),
        (F.lit(100.0) * F.col("correct") / F.col("total")).alias("pct_correct"),
    )


def confidence(df: DataFrame, thresholds: list[float] = CONFIDENCE_THRESHOLDS) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, t in enumerate(thresholds):
        sure = F.col("p_top") > F.lit(t)
        aggs += [
            F.count_if(sure).alias(f"c{i}"),
            F.count_if(sure & (F.col("predicted") == F.col("label"))).alias(f"h{i}"),
        ]
    wide = df.groupBy("model_name").agg(*aggs)
    stack = ", ".join(f"CAST({t} AS DOUBLE), c{i}, h{i}" for i, t in enumerate(thresholds))
    long = wide.selectExpr("model_name", "rows", f"stack({len(thresholds)}, {stack}) AS (threshold, confident, hits)")
    return long.select(
        "model_name",
        "threshold",
        "confident",
        (F.col("confident") / F.col("rows")).alias("coverage"),
        safe_div("hits", "confident").alias("accuracy"),
    )


def coverage(df: DataFrame) -> DataFrame:
    per = per_class_counts(df)
    return per.select(
        "model_name",
        "class",
        class_name("class", F.col("classes")).alias("class_name"),
        F.col("support").alias("actual_count"),
        (F.col("support") / F.col("rows")).alias("actual_share"),
        "predicted_count",
        (F.col("predicted_count") / F.col("rows")).alias("predicted_share"),
        ((F.col("support") == 0) & (F.col("predicted_count") == 0)).alias("absent"),
    )


# ---- two-class score curves -------------------------------------------------------------


def up_scores(df: DataFrame) -> DataFrame:
    """Two-class rows with p = the up (class 1) probability."""
    return df.filter(F.col("classes") == 2).withColumn("p", F.element_at("probability", 2))


def score_points(df: DataFrame) -> DataFrame:
    """Per model and distinct up-probability, descending: cumulative tp and fp at p >= threshold."""
    s = up_scores(df).filter(F.col("p").isNotNull())
    per = s.groupBy("model_name", "p").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    totals = per.groupBy("model_name").agg(F.sum("pos").alias("pos_total"), F.sum("neg").alias("neg_total"))
    per = per.withColumn("one", F.lit(1))
    run = running_totals(per, ["model_name"], "p", {"tp": "pos", "fp": "neg", "point": "one"}, descending=True)
    return run.join(F.broadcast(totals), on="model_name").select(  # one row per model
        "model_name",
        F.col("point").cast("int").alias("point"),
        F.col("p").alias("threshold"),
        "pos",
        "neg",
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        "pos_total",
        "neg_total",
    )


def roc(df: DataFrame) -> DataFrame:
    pts = score_points(df)
    both = (F.col("pos_total") > 0) & (F.col("neg_total") > 0)
    curve = pts.select(
        "model_name",
        "point",
        "threshold",
        F.when(both, F.col("fp") / F.col("neg_total")).alias("fpr"),
        F.when(both, F.col("tp") / F.col("pos_total")).alias("tpr"),
    )
    origin = pts.select("model_name", "pos_total", "neg_total").distinct().select(
        "model_name",
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when((F.col("pos_total") > 0) & (F.col("neg_total") > 0), F.lit(0.0)).alias("fpr"),
        F.when((F.col("pos_total") > 0) & (F.col("neg_total") > 0), F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(curve)


def pr(df: DataFrame) -> DataFrame:
    pts = score_points(df)
    return pts.select(
        "model_name",
        "point",
        "threshold",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        safe_div("tp", "pos_total").alias("recall"),
    )


def ranking(df: DataFrame) -> DataFrame:
    """Exact ROC area (trapezoids) and average precision, from per-point sums only."""
    pts = score_points(df)
    P, N = F.col("pos_total"), F.col("neg_total")
    tp, pos, neg = F.col("tp"), F.col("pos"), F.col("neg")
    area = neg * (F.lit(2.0) * tp - pos) / F.lit(2.0)
    ap = pos * tp / (tp + F.col("fp"))
    out = pts.groupBy("model_name").agg(
        F.first("pos_total").alias("pos_total"), F.first("neg_total").alias("neg_total"), F.sum(area).alias("_area"), F.sum(ap).alias("_ap")
    )
    return out.select(
        "model_name",
        (P + N).alias("rows"),
        P.alias("positives"),
        F.when((P > 0) & (N > 0), F.col("_area") / (P * N)).alias("auc"),
        F.when(P > 0, F.col("_ap") / P).alias("average_precision"),
        safe_div(P, P + N).alias("positive_rate"),
    )


def auc_binned(df: DataFrame, bins: int = 2000, tolerance: float = 0.001) -> DataFrame:
    """ROC area from histograms of scores, off by at most ``tolerance`` / 2; no sort of the rows.

    Within a bin every positive-negative pair counts half. That is exact if the
    bin holds one score value, and otherwise off by at most half of its pairs.
    Bins with several values and more than ``tolerance`` of a model's negatives,
    of which there are fewer than 1 / ``tolerance``, are cut again over their own
    range until none is left. Scores spread over [0, 1] need one pass.
    """
    level = up_scores(df).filter(F.col("p").isNotNull() & ~F.isnan("p")).select(
        "model_name", "p", (F.col("label") == 1).cast("long").alias("pos"), (F.col("label") == 0).cast("long").alias("neg"),
        F.lit(0.0).alias("low"), F.lit(1.0).alias("high"),
    )
    place = F.floor((F.col("p") - F.col("low")) / (F.col("high") - F.col("low")) * bins)
    totals, done = None, None
    while True:
        level = level.withColumn("bin", F.least(F.greatest(place, F.lit(0)), F.lit(bins - 1)))
        counted = level.groupBy("model_name", "low", "bin").agg(
            F.min("p").alias("first"), F.max("p").alias("last"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
        )
        counted = staged(counted, "score-bins")
        if totals is None:
            totals = counted.groupBy("model_name").agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
        crowded = (F.col("last") > F.col("first")) & (F.col("pos") > 0) & (F.col("neg") > tolerance * F.col("negatives"))
        marked = counted.join(F.broadcast(totals), "model_name").withColumn("crowded", crowded)
        fine = marked.where("not crowded").select("model_name", "first", "pos", "neg")
        done = fine if done is None else done.unionByName(fine)
        again = marked.where("crowded").select("model_name", "low", "bin", "first", "last")
        if again.isEmpty():
            break
        level = level.join(F.broadcast(again), ["model_name", "low", "bin"]).select(
            "model_name", "p", "pos", "neg", F.col("first").alias("low"), F.col("last").alias("high")
        )
    w = Window.partitionBy("model_name").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    neg_below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    scored = done.withColumn("pairs", F.col("pos") * (neg_below + F.col("neg") / F.lit(2.0)))
    P, N = F.col("positives"), F.col("negatives")
    return scored.groupBy("model_name").agg(F.sum("pairs").alias("pairs")).join(totals, "model_name").select(
        "model_name",
        (P + N).alias("rows"),
        P.alias("positives"),
        F.when((P > 0) & (N > 0), F.col("pairs") / (P * N)).alias("auc"),
    )


def calibration(df: DataFrame, edges: list[float] = CALIBRATION_EDGES) -> DataFrame:
    s = up_scores(df).filter(F.col("p").isNotNull())
    edge_arr = F.array(*[F.lit(e) for e in edges])
    b = F.size(F.filter(edge_arr, lambda e: e < F.col("p")))
    return s.groupBy("model_name", b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p").alias("mean_prob"),
        F.avg((F.col("label") == 1).cast("double")).alias("positive_share"),
    )


def _thresholds_at_or_below(p: Column, steps: int) -> Column:
    """How many thresholds i*0.01 (i = 0..steps) are <= p, in double arithmetic."""
    step = 1.0 / steps
    j = F.least(F.greatest(F.floor(p * F.lit(float(steps))), F.lit(-1)), F.lit(steps)).cast("int")
    jd = j.cast("double")
    j = F.when((j >= 0) & (jd * F.lit(step) > p), j - 1).when(
        (j < steps) & ((jd + 1) * F.lit(step) <= p), j + 1
    ).otherwise(j)
    return j + 1


def threshold_sweep(df: DataFrame, steps: int = SWEEP_STEPS) -> DataFrame:
    """Precision, recall, F1 and accuracy predicting up when p >= i*0.01, i = 0..steps."""
    s = up_scores(df)
    k = _thresholds_at_or_below(F.col("p"), steps)
    hist = s.groupBy("model_name", k.alias("k")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count(F.lit(1)).alias("cnt")
    )
    models = hist.groupBy("model_name").agg(F.sum("pos").alias("pos_total"), F.sum("cnt").alias("n"))
    grid = models.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    # rows with k > i are predicted up at threshold i
    at = grid.join(hist.withColumn("i", F.col("k") - 1), on=["model_name", "i"], how="left")
    w = Window.partitionBy("model_name").orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at = at.withColumns(
        {
            "tp": F.sum(F.coalesce("pos", F.lit(0))).over(w),
            "pp": F.sum(F.coalesce("cnt", F.lit(0))).over(w),
        }
    )
    tp, pp, P, n = F.col("tp"), F.col("pp"), F.col("pos_total"), F.col("n")
    fp = pp - tp
    fn = P - tp
    tn = n - pp - fn
    mixed = (pp > 0) & (pp < n)
    precision = zero_if_null(safe_div(tp, tp + fp))
    recall = zero_if_null(safe_div(tp, tp + fn))
    f1 = zero_if_null(safe_div(F.lit(2.0) * precision * recall, precision + recall))
    acc = zero_if_null(safe_div(tp + tn, n))
    zero = F.lit(0.0)
    return at.select(
        "model_name",
        F.col("i").cast("int").alias("i"),
        (F.col("i").cast("double") * F.lit(1.0 / steps)).alias("threshold"),
        F.when(mixed, precision).otherwise(zero).alias("precision"),
        F.when(mixed, recall).otherwise(zero).alias("recall"),
        F.when(mixed, f1).otherwise(zero).alias("f1"),
        F.when(mixed, acc).otherwise(zero).alias("accuracy"),
    )


def best_threshold(sweep: DataFrame) -> DataFrame:
    best = sweep.groupBy("model_name").agg(
        F.max(F.struct(F.col("f1"), (-F.col("i")).alias("neg_i"), "threshold", "precision", "recall", "accuracy")).alias(
            "b"
        )
    )
    return best.select(
        "model_name",
        F.col("b.threshold").alias("threshold"),
        F.col("b.f1").alias("f1"),
        F.col("b.precision").alias("precision"),
        F.col("b.recall").alias("recall"),
        F.col("b.accuracy").alias("accuracy"),
    )


def residuals(df: DataFrame) -> DataFrame:
    return up_scores(df).filter(F.col("p").isNotNull()).withColumn("residual", F.col("label") - F.col("p"))


def equal_width_histogram(
    values: DataFrame, group: list[str], value: str, bins: int, bin_col: str = "bin"
) -> DataFrame:
    """Counts in ``bins`` equal-width bins over each group's observed range, all bins listed.

    Bin k covers [lo + k*w, lo + (k+1)*w); the last bin also holds the maximum;
    a value on an inner edge belongs to the upper bin. A constant group spans
    [v - 0.5, v + 0.5].
    """
    v = values.filter(F.col(value).isNotNull())
    rng = v.groupBy(*group).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    rng = rng.select(
        *group,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    x, lo, w = F.col(value), F.col("_lo"), F.col("_w")
    b0 = F.floor((x - lo) / w).cast("int")
    b1 = F.when(x >= lo + (b0 + 1).cast("double") * w, b0 + 1).when(x < lo + b0.cast("double") * w, b0 - 1).otherwise(b0)
    # one row per group; groups are models or columns, of which there are few
    binned = v.join(F.broadcast(rng), on=group).withColumn(bin_col, F.least(F.greatest(b1, F.lit(0)), F.lit(bins - 1)))
    counts = binned.groupBy(*group, bin_col).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.withColumn(bin_col, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return grid.join(counts, on=[*group, bin_col], how="left").select(
        *group,
        bin_col,
        (lo + F.col(bin_col).cast("double") * w).alias("lower"),
        (lo + (F.col(bin_col) + 1).cast("double") * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def residual_histogram(df: DataFrame, bins: int = 30) -> DataFrame:
    return equal_width_histogram(residuals(df), ["model_name"], "residual", bins)


def qq_points(df: DataFrame, rows_per_chunk: int = 100_000) -> DataFrame:
    """Sorted residuals against standard normal quantiles, with the least-squares line.

    Equal residuals are interchangeable, so each distinct value is counted once,
    its first rank comes from running totals over distinct values, and its
    ranks are re-emitted in chunks of bounded size spread over tasks.
    """
    r = residuals(df)
    per_value = r.groupBy("model_name", "residual").agg(F.count(F.lit(1)).alias("c"))
    run = running_totals(per_value, ["model_name"], "residual", {"upto": "c"})
    sizes = per_value.groupBy("model_name").agg(F.sum("c").alias("n"))
    run = run.join(F.broadcast(sizes), "model_name")  # one row per model
    run = run.withColumn("start", (F.col("upto") - F.col("c")).cast("long"))
    chunks = run.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), ((F.col("c") - 1) / F.lit(rows_per_chunk)).cast("long")))
    )
    chunks = chunks.repartition(F.col("model_name"), F.col("residual"), F.col("chunk"))
    lo = F.col("start") + F.col("chunk") * rows_per_chunk + 1
    hi = F.least(F.col("start") + F.col("c"), F.col("start") + (F.col("chunk") + 1) * rows_per_chunk)
    pts = chunks.select(
        "model_name", F.explode(F.sequence(lo, hi)).alias("i"), F.col("residual").alias("sample"), F.col("n").cast("long")
    )
    nn = F.col("n").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / nn)
    pos = (
        F.when(F.col("n") == 1, F.lit(0.5))
        .when(F.col("i") == F.col("n"), last)
        .when(F.col("i") == 1, F.lit(1.0) - last)
        .otherwise((F.col("i").cast("double") - F.lit(0.3175)) / (nn + F.lit(0.365)))
    )
    pts = pts.withColumn("position", pos).withColumn("theoretical", normal_quantile(F.col("position")))
    line = pts.groupBy("model_name").agg(
        F.regr_slope("sample", "theoretical").alias("slope"),
        F.regr_intercept("sample", "theoretical").alias("intercept"),
        F.count(F.lit(1)).alias("_m"),
    )
    line = line.select(
        "model_name",
        F.when(F.col("_m") > 1, F.col("slope")).alias("slope"),
        F.when(F.col("_m") > 1, F.col("intercept")).alias("intercept"),
    )
    return pts.join(F.broadcast(line), on="model_name").select(
        "model_name", "i", "position", "theoretical", "sample", "slope", "intercept"
    )


def log_loss(df: DataFrame, eps: float = LOG_LOSS_EPS) -> DataFrame:
    s = up_scores(df).filter(F.col("p").isNotNull())
    p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col("label").cast("double")
    term = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return s.groupBy("model_name").agg(F.count(F.lit(1)).alias("rows"), F.avg(term).alias("log_loss"))


def backtest(df: DataFrame) -> DataFrame:
    """Growth per model and symbol of holding it only after up signals, against always holding it, and the deepest fall."""
    held = F.col("predicted") == F.col("classes") - 1
    growth = F.lit(1.0) + F.col("fwd_ret")
    w = Window.partitionBy("model_name", "symbol").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, 0)
    value = df.withColumns({"held": held, "growth": growth, "step": F.when(held, growth).otherwise(1.0)}).withColumn("value", F.product("step").over(w))
    value = value.withColumn("highest", F.greatest(F.lit(1.0), F.max("value").over(w)))
    return value.groupBy("model_name", "symbol").agg(
        F.count("*").alias("scored_bars"),
        F.count_if("held").alias("held_bars"),
        F.product("step").alias("strategy_growth"),
        F.product("growth").alias("holding_growth"),
        F.max(1 - F.col("value") / F.col("highest")).alias("max_drawdown"),
    )
