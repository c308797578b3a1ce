import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from barflow.functions.stats import normal_quantile
from barflow.operators import evaluation as E
from barflow.plans import signals as SG
from tests.conftest import sf_dir


def test_normal_quantile_matches_python(spark):
    ps = [1e-10, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double").select("p", normal_quantile(F.col("p")).alias("z"))
    for r in df.collect():
        assert r.z == pytest.approx(statistics.NormalDist().inv_cdf(r.p), rel=1e-12, abs=1e-12)


def test_qq_points_match_brute_force(spark):
    o = SG.outcomes(spark, sf_dir()).filter("classes = 2")
    got = SG.qq_points(spark, sf_dir())
    res = {}
    for r in o.collect():
        res.setdefault(r.model_name, []).append(r.label - r.probability[1])
    rows = {}
    for r in got.collect():
        rows.setdefault(r.model_name, []).append(r)
    for m, vals in res.items():
        vals.sort()
        n = len(vals)
        pts = sorted(rows[m], key=lambda r: r.i)
        assert [r.i for r in pts] == list(range(1, n + 1))
        assert [r.sample for r in pts] == pytest.approx(vals)
        last = 0.5 ** (1 / n)
        assert pts[-1].position == pytest.approx(last)
        assert pts[0].position == pytest.approx(1 - last)
        mid = pts[n // 2]
        assert mid.position == pytest.approx((mid.i - 0.3175) / (n + 0.365))
        assert mid.theoretical == pytest.approx(statistics.NormalDist().inv_cdf(mid.position))


def test_residual_histogram_bins(spark):
    h = SG.residual_histogram(spark, sf_dir()).collect()
    o = SG.outcomes(spark, sf_dir()).filter("classes = 2")
    n = dict(o.groupBy("model_name").count().collect())
    per = {}
    for r in h:
        per.setdefault(r.model_name, []).append(r)
    for m, rows in per.items():
        assert len(rows) == 30
        assert sum(r["count"] for r in rows) == n[m]


def test_binned_auc_close_to_exact(spark):
    exact = {r.model_name: r.auc for r in SG.ranking_summary(spark, sf_dir()).collect()}
    for r in SG.score_auc_binned(spark, sf_dir()).collect():
        assert abs(r.auc - exact[r.model_name]) <= 0.001


def test_model_scorecard_rows(spark):
    rows = SG.model_scorecard(spark, sf_dir()).collect()
    assert len(rows) == 4
    for r in rows:
        assert (r.auc is None) == (r.classes == 3)


def test_binned_area_of_crowded_scores(spark):
    # made-up scores for the test: all in one narrow band, then some tied and some spread
    rnd = random.Random(3)
    rows = [("narrow", 0.5 + i * 1e-12, int(i % 7 > 2 or i > 700)) for i in range(1000)]
    rows += [("mixed", rnd.choice([0.25, 0.25 + 1e-9, rnd.random()]), rnd.randint(0, 1)) for _ in range(1000)]
    rows += [("apart", 0.5 + 1e-9 * y, y) for y in (0, 1) for _ in range(10)]
    df = spark.createDataFrame(rows, "model_name string, p double, label int")
    df = df.select("model_name", F.lit(2).alias("classes"), "label", F.array(1 - F.col("p"), "p").alias("probability"))
    exact = {r["model_name"]: r for r in E.ranking(df).collect()}
    assert exact["apart"]["auc"] == 1.0
    for r in E.auc_binned(df).collect():
        assert abs(r["auc"] - exact[r["model_name"]]["auc"]) <= 0.001
        assert (r["rows"], r["positives"]) == (exact[r["model_name"]]["rows"], exact[r["model_name"]]["positives"])
