"""Direction-tree jobs: forecast, reports, cross-validation and strategy comparison."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.columns import DIRECTION_NAMES, class_name, series_window
from barflow.functions.draws import uniform
from barflow.models import tree as T
from barflow.models.tree_set import FoldTree, grow_trees
from barflow.operators import splits as S
from barflow.operators.augment import augment, complete_bars
from barflow.operators.evaluation import accuracy, class_report
from barflow.operators.features import BASIC_FEATURES, EXTENDED_FEATURES, complete, feature_set, missing_by_column
from barflow.operators.indicators import with_indicators
from barflow.operators.series import index_series
from barflow.plans import quotes as Q
from barflow.plans.bars import bars as load_daily_bars
from barflow.session import scratch_path, staged

KEYS = ["symbol", "venue"]
_log = logging.getLogger(__name__)


def _split(features: DataFrame, train: float) -> DataFrame:
    return staged(S.time_split(features, KEYS, train), "split-features")


def fitted_forecast(spark: SparkSession, data_dir: str, train: float = 0.8, settings: T.TreeSettings = T.TreeSettings()):
    """Basic features split 80/20 per series, and the tree fitted on the pooled training rows."""
    rows = _split(Q.basic_feature_set(spark, data_dir), train)
    model = T.fit_tree(rows.filter(F.col("role") == "train"), BASIC_FEATURES, settings)
    return rows, model


def direction_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced tree on the 15 basic features, scoring the later 20 percent of every series."""
    rows, model = fitted_forecast(spark, data_dir)
    test = rows.filter(F.col("role") == "test")
    return T.score_tree(model, test, [*KEYS, "trade_date", "label"])


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each basic feature in the forecast tree, largest first."""
    _, model = fitted_forecast(spark, data_dir)
    return T.importance_frame(spark, model, BASIC_FEATURES)


def tree_node_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, training rows and class mix of the forecast tree's nodes to depth 3."""
    rows, model = fitted_forecast(spark, data_dir)
    return T.node_summary(spark, model, rows.filter(F.col("role") == "train"), BASIC_FEATURES)


def holdout_report(scored: DataFrame, classes: int = 3) -> DataFrame:
    """Per class: support, predicted count, precision, recall, F1, absent; all classes listed."""
    spark = scored.sparkSession
    grid = spark.range(classes).select(F.col("id").cast("int").alias("class"))
    sup = scored.groupBy(F.col("label").alias("class")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("label") == F.col("prediction")).alias("tp")
    )
    pred = scored.groupBy(F.col("prediction").alias("class")).agg(F.count(F.lit(1)).alias("predicted_count"))
    j = grid.join(sup, "class", "left").join(pred, "class", "left").na.fill(0, ["support", "tp", "predicted_count"])
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted_count")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return j.select(
        "class",
        class_name("class", classes).alias("class_name"),
        F.col("support").cast("long").alias("support"),
        F.col("predicted_count").cast("long").alias("predicted_count"),
        p.alias("precision"),
        r.alias("recall"),
        f1.alias("f1"),
        ((F.col("support") == 0) & (F.col("predicted_count") == 0)).alias("absent"),
    )


def fitted_holdout(spark: SparkSession, data_dir: str):
    """Basic features split 75/25 per series, the tree with 6 rows in a leaf, and its splits of under 15 rows, to undo."""
    rows, model = fitted_forecast(spark, data_dir, 0.75, T.TreeSettings(min_leaf=6))
    return rows, model, T.small_splits(model, BASIC_FEATURES, 15)


def direction_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree on the first 75 percent of each series (15 rows to split, 6 in a leaf); all three classes reported."""
    rows, model, small = fitted_holdout(spark, data_dir)
    scored = T.score_tree(model, rows.filter(F.col("role") == "test"), ["label"], small)
    return holdout_report(scored)


def fold_table(features: DataFrame, keys: list[str], order: str = "trade_date") -> DataFrame:
    """Series numbered by ``index_series``, with a seeded draw per row, as a stored table, which every fold reads."""
    indexed = index_series(features, keys, order=order)
    return staged(indexed.withColumn("draw", uniform(42, "split candidates", *keys, "rn")), "fold-features")


def score_table(spark: SparkSession, folds: list[FoldTree]) -> DataFrame:
    """Training rows, test rows and accuracy of every fold."""
    rows = [(f.fold, int(f.tree.rows[0].sum()), int(f.tested.sum()), f.accuracy) for f in folds]
    return spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, accuracy double")


def cross_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five forward-chaining folds of the basic features: sizes and test accuracy per fold."""
    indexed = fold_table(Q.basic_feature_set(spark, data_dir), KEYS)
    return score_table(spark, grow_trees(indexed, BASIC_FEATURES, {"folds": S.forward_chaining_spans(5)}, F.col("draw")))


def summarize_folds(scores: DataFrame) -> DataFrame:
    """Mean and population standard deviation of fold accuracy."""
    return scores.agg(
        F.count(F.lit(1)).alias("folds"), F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy")
    )


def strategy_trees(indexed: DataFrame) -> dict[str, list[FoldTree]]:
    """The tree on the 24 extended features refitted for every fold (pooled over series) of five validation strategies.

    ``indexed`` comes from ``fold_table``. All trees grow together, so the table is read no more often for more folds.
    """
    strategies = {
        "standard_75_25": S.time_spans(0.75),
        "current_80_20": S.time_spans(0.8),
        "time_series_cv": S.forward_chaining_spans(5),
        "rolling_window": S.rolling_spans(),
        "expanding_window": S.expanding_spans(),
    }
    found: dict[str, list[FoldTree]] = {name: [] for name in strategies}
    for f in grow_trees(indexed, EXTENDED_FEATURES, strategies, F.col("draw")):
        found[f.strategy].append(f)
    return found


def compare_strategies(spark: SparkSession, indexed: DataFrame) -> DataFrame:
    """Mean accuracy of the tree on the 24 extended features under five validation strategies."""
    rows = []
    for name, folds in strategy_trees(indexed).items():
        scores = score_table(spark, folds)
        sums = scores.agg(F.coalesce(F.sum("train_rows"), F.lit(0)).alias("train"), F.coalesce(F.sum("test_rows"), F.lit(0)).alias("test"))
        mean = summarize_folds(scores).first()
        rows.append((name, mean["folds"], *sums.first(), mean["mean_accuracy"], mean["std_accuracy"]))
    return spark.createDataFrame(
        rows, "strategy string, folds int, train_rows bigint, test_rows bigint, mean_accuracy double, std_accuracy double"
    )


def direction_tree_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strategies on every quote series."""
    return compare_strategies(spark, fold_table(Q.extended_feature_set(spark, data_dir), KEYS))


def strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What lies behind the comparison of strategies: missing values, lost rows, every fold, and the signals and importances of the 80/20 tree."""
    bars = staged(with_indicators(Q.clean_bars(spark, data_dir), KEYS).select(*KEYS, "trade_date", *EXTENDED_FEATURES, F.col("direction").alias("label")), "indicators")
    missing = missing_by_column(bars, [*EXTENDED_FEATURES, "label"]).collect()  # one row per column
    rows = [("missing", r["column_name"], r["missing_count"], 100.0 * r["missing_count"] / r["rows"]) for r in missing if r["missing_count"]]
    rows += [("lost", "all", r["rows_lost"], 100.0 * r["rows_lost"] / r["rows"]) for r in missing[:1] if r["rows"]]

    indexed = fold_table(bars.dropna(subset=[*EXTENDED_FEATURES, "label"]), KEYS)
    folds = strategy_trees(indexed)
    for name, found in folds.items():
        for j, f in enumerate(found):
            rows += [("train", f"{name}_{j}", int(f.tree.rows[0].sum()), None), ("accuracy", f"{name}_{j}", int(f.tested.sum()), f.accuracy)]

    for f in folds["current_80_20"]:
        total, trained = int(f.tested.sum()), int(f.tree.rows[0].sum())
        for code, name in enumerate(DIRECTION_NAMES):
            n, right = int(f.tested[:, code].sum()), int(f.tested[code, code])
            rows += [("signal_share", name, total, n / total), ("hit_rate", name, total, right / n if n else None)]
        rows += [("importance", feature, trained, float(v)) for feature, v in zip(EXTENDED_FEATURES, f.tree.importances(len(EXTENDED_FEATURES)))]
    return spark.createDataFrame(rows, "section string, item string, rows bigint, value double")


def date_cuts(rows: DataFrame, folds: int) -> list:
    """For i from 1 to ``folds``, the earliest date with at least i / (folds + 1) of the rows dated before it; None if there is none."""
    days = rows.groupBy("trade_date").count().orderBy("trade_date").collect()  # one row per trading day
    total, before, cuts = sum(d["count"] for d in days), 0, []
    for day in days:
        while len(cuts) < folds and before * (folds + 1) >= (len(cuts) + 1) * total:
            cuts.append(day["trade_date"])
        before += day["count"]
    return cuts + [None] * (folds - len(cuts))


def walk_forward_signals(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Each later bar's direction by a tree that learnt only from labels known before its fold.

    All series share the cut dates. A label is known once the next bar of its
    series is in, so rows whose next bar is dated at the cut or later don't train.
    Cuts, rows and accuracy of each fold are logged.
    """
    bars = Q.clean_bars(spark, data_dir)
    following = bars.select(*KEYS, "trade_date", F.lead("trade_date").over(series_window(KEYS, "trade_date")).alias("next_date"))
    rows = staged(feature_set(bars, "basic", KEYS).join(following, [*KEYS, "trade_date"]), "walk-forward")
    cuts = [*date_cuts(rows, folds), None]
    out = spark.createDataFrame([], "symbol string, venue string, trade_date date, fold int, label int, prediction int, probability array<double>")
    for i, (start, end) in enumerate(zip(cuts, cuts[1:]), 1):
        if start is None or start == end:
            continue
        train = rows.filter(F.col("next_date") < F.lit(start))
        tested = rows.filter((F.col("trade_date") >= F.lit(start)) & (F.lit(True) if end is None else F.col("trade_date") < F.lit(end)))
        if train.isEmpty():
            continue
        scored = T.score_tree(T.fit_tree(train, BASIC_FEATURES), tested, [*KEYS, "trade_date", F.lit(i).alias("fold"), "label"])
        n, right = scored.agg(F.count("*"), F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()
        _log.info("fold %d from %s: %d training rows, %d test rows, accuracy %s", i, start, train.count(), n, right)
        out = out.unionByName(scored)
    return out


def save_model(model: PipelineModel, path: str) -> None:
    """Write the tree to a new folder."""
    model.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_bars(features: DataFrame, path: str) -> DataFrame:
    """Direction and class probabilities of bars with basic features, by the tree saved at ``path``."""
    scored = T.score_tree(load_model(path), features, [*KEYS, "trade_date"])
    return scored.select(*KEYS, "trade_date", "prediction", class_name("prediction", 3).alias("predicted_name"), "probability")


def saved_forecast(spark: SparkSession, data_dir: str) -> str:
    """Fit the forecast tree and save it to a new folder, which is returned."""
    path = scratch_path(spark, "direction-tree")
    save_model(fitted_forecast(spark, data_dir)[1], path)
    return path


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the forecast tree and score the bars that arrived after training with what was saved."""
    rows, model = fitted_forecast(spark, data_dir)
    path = scratch_path(spark, "direction-tree")
    save_model(model, path)
    return score_bars(rows.filter(F.col("role") == "test"), path)


def augmented_tree_training(spark: SparkSession, data_dir: str, target: int = 2000, seed: int = 7) -> DataFrame:
    """Train and validate the direction tree on bar series enlarged with synthetic bars.

    The augmented rows carry random calendar days, so a series is ordered by
    (trade_date, row_id). Extended features and labels are derived on that
    order, then all five strategies of the comparison are fitted and scored.
    Synthetic days interleave with real ones, so test rows can lie between
    training rows in time; the scores show what the augmentation gives, not a
    clean forecast.
    """
    enlarged = augment(load_daily_bars(spark, data_dir), target, "mixed", seed)
    enlarged = enlarged.withColumn("seq", F.struct("trade_date", "row_id"))
    features = with_indicators(enlarged, ["symbol"], order="seq").filter(complete("extended"))
    features = features.select("symbol", "seq", *EXTENDED_FEATURES, F.col("direction").alias("label"))
    return compare_strategies(spark, fold_table(features, ["symbol"], order="seq"))


def augmentation_benefit(spark: SparkSession, data_dir: str, target: int = 2000, seed: int = 7) -> DataFrame:
    """Whether synthetic bars help: trees trained with and without them, tested on the same later, real bars.

    The first 80 percent of each series' bars are for training. Both the synthetic bars
    and the training labels come from these alone. Metrics are null where
    no row is left to train or to test on.
    """
    bars = staged(S.time_split(complete_bars(load_daily_bars(spark, data_dir)), ["symbol"], 0.8), "benefit-bars")
    early = bars.filter("role = 'train'").drop("role", "rn", "n")
    enlarged = augment(early, target, "mixed", seed).withColumn("seq", F.struct("trade_date", "row_id"))
    labelled = with_indicators(enlarged, ["symbol"], order="seq").filter(complete("basic"))
    training = {
        "original": feature_set(early, "basic", ["symbol"]),
        "augmented": labelled.select(*BASIC_FEATURES, F.col("direction").alias("label")),
    }
    later = bars.filter("role = 'test'").select("symbol", "trade_date")
    tested = staged(feature_set(bars, "basic", ["symbol"]).join(later, ["symbol", "trade_date"], "left_semi"), "benefit-test")
    test_rows, out = tested.count(), []
    for name, rows in training.items():
        rows = staged(rows, "benefit-train")
        train_rows, right, f1 = rows.count(), None, None
        if train_rows and test_rows:
            keep = [F.lit(name).alias("model_name"), F.lit(T.N_CLASSES).alias("classes"), "label"]
            scored = T.score_tree(T.fit_tree(rows, BASIC_FEATURES), tested, keep).withColumnRenamed("prediction", "predicted")
            right = accuracy(scored).first()["accuracy"]
            f1 = class_report(scored).filter("row_name = 'macro avg'").first()["f1"]
        out.append((name, train_rows, test_rows, right, f1))
    return spark.createDataFrame(out, "training_set string, train_rows bigint, test_rows bigint, accuracy double, macro_f1 double")
