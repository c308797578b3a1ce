import pytest
from pyspark.sql import functions as F
from barflow.plans import trees as P
from tests.conftest import sf_dir


def test_forecast_laws(spark):
    out = P.direction_tree_forecast(spark, sf_dir())
    bad = out.filter((F.abs(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-9) | (F.size("probability") != 3))
    assert bad.count() == 0
    argmax = F.array_position("probability", F.array_max("probability")) - 1
    assert out.filter(argmax != F.col("prediction")).count() == 0
    assert out.count() > 0


def test_importance_sums_to_one(spark):
    rows = P.tree_feature_importance(spark, sf_dir()).collect()
    assert len(rows) == 15
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert sorted(r.rank for r in rows) == list(range(1, 16))


def test_node_summary_laws(spark):
    rows = {r.node_id: r for r in P.tree_node_summary(spark, sf_dir()).collect()}
    for r in rows.values():
        assert r.rows == r.rows_down + r.rows_sideways + r.rows_up
        if not r.is_leaf and (2 * r.node_id + 1) in rows:
            assert r.rows == rows[2 * r.node_id + 1].rows + rows[2 * r.node_id + 2].rows


def test_holdout_lists_all_classes(spark):
    rows = P.direction_tree_holdout(spark, sf_dir()).collect()
    assert [r["class"] for r in sorted(rows, key=lambda r: r["class"])] == [0, 1, 2]


def test_five_strategies_on_enlarged_series(spark):
    rows = P.augmented_tree_training(spark, sf_dir("sf0.001"), target=700).collect()
    assert [r.strategy for r in rows] == ["standard_75_25", "current_80_20", "time_series_cv", "rolling_window", "expanding_window"]
    for r in rows:
        assert r.folds > 0 and r.test_rows > 0 and 0 <= r.mean_accuracy <= 1


def test_saved_tree_scores_like_the_fitted_one(spark):
    saved, fitted = P.saved_model_scoring(spark, sf_dir("sf0.001")), P.direction_tree_forecast(spark, sf_dir("sf0.001"))
    columns = ["symbol", "venue", "trade_date", "prediction", "probability"]
    assert sorted(saved.select(columns).collect()) == sorted(fitted.select(columns).collect())
    assert {(r.prediction, r.predicted_name) for r in saved.collect()} <= {(0, "Down"), (1, "Sideways"), (2, "Up")}


def test_validation_compares_five_strategies(spark):
    rows = P.direction_tree_validation(spark, sf_dir("sf0.001")).collect()
    assert len({r.strategy for r in rows}) == len(rows) == 5
    folds = P.cross_validation_scores(spark, sf_dir("sf0.001"))
    row, accuracies = P.summarize_folds(folds).first(), [r.accuracy for r in folds.collect()]
    assert row.folds == 5 and row.mean_accuracy == pytest.approx(sum(accuracies) / 5)


def test_augmentation_benefit_tests_both_trees_on_the_same_rows(spark):
    original, augmented = sorted(P.augmentation_benefit(spark, sf_dir()).collect(), key=lambda r: r.training_set, reverse=True)
    assert (original.training_set, augmented.training_set) == ("original", "augmented")
    assert original.test_rows == augmented.test_rows > 0
    assert augmented.train_rows > original.train_rows > 0
    assert all(0 < value <= 1 for r in (original, augmented) for value in (r.accuracy, r.macro_f1))
