import math
from functools import partial

from pyspark.sql import functions as F

from barflow.operators import splits as S
from barflow.plans import splits as P
from tests.conftest import sf_dir


def _series(spark, n, key="A"):
    return spark.createDataFrame([(key, i) for i in range(n)], "symbol string, trade_date int")


def test_time_split_example(spark):
    out = S.time_split(_series(spark, 10), ["symbol"], 0.8, 0.2).orderBy("rn").collect()
    assert [r.role for r in out] == ["train"] * 6 + ["validation"] * 2 + ["test"] * 2


def test_forward_chaining_example(spark):
    out = S.forward_chaining_folds(_series(spark, 20), ["symbol"], 5)
    starts = [r.s for r in out.filter("role = 'test'").groupBy("fold").agg(F.min("rn").alias("s")).orderBy("fold").collect()]
    assert starts == [5, 8, 11, 14, 17]
    assert out.filter("fold = 0 AND role = 'train'").count() == 5


def test_rolling_and_expanding_fold_counts(spark):
    assert S.rolling_folds(_series(spark, 314), ["symbol"]).count() == 0
    assert S.rolling_folds(_series(spark, 315), ["symbol"]).select("fold").distinct().count() == 1
    assert S.expanding_folds(_series(spark, 599), ["symbol"]).count() == 0
    one = S.expanding_folds(_series(spark, 600), ["symbol"])
    assert one.filter("role = 'train'").count() == 500 and one.filter("role = 'test'").count() == 100
    two = S.rolling_folds(_series(spark, 400), ["symbol"])
    assert two.filter("fold = 1 AND role = 'train'").agg(F.min("rn")).first()[0] == 63


def test_random_split_exact_and_repeatable(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "k")
    a = S.random_split(df, ["k"], 0.2, 42)
    b = S.random_split(df.repartition(7), ["k"], 0.2, 42)
    assert a.filter("role = 'test'").count() == math.ceil(0.2 * 1003)
    assert sorted(r.k for r in a.filter("role='test'").collect()) == sorted(r.k for r in b.filter("role='test'").collect())
    c = S.random_split(df, ["k"], 0.2, 7)
    assert sorted(r.k for r in a.filter("role='test'").collect()) != sorted(r.k for r in c.filter("role='test'").collect())


def test_stratified_split_quotas(spark):
    df = spark.createDataFrame([(i, i % 3 if i < 90 else 0) for i in range(101)], "k long, c int")
    out = S.stratified_split(df, ["k"], "c", 0.2, 42)
    t = math.ceil(0.2 * 101)
    per = dict(out.filter("role = 'test'").groupBy("c").count().collect())
    n = dict(df.groupBy("c").count().collect())
    assert sum(per.values()) == t
    for c, nc in n.items():
        assert per.get(c, 0) in (t * nc // 101, t * nc // 101 + 1)


def test_class_weights_law(spark):
    w = P.class_weights(spark, sf_dir()).collect()
    n = sum(r.rows for r in w)
    assert abs(sum(r.rows * r.weight for r in w) - n) < 1e-6


def test_standardized_training_rows(spark):
    out = P.standardize_features(spark, sf_dir())
    stats = out.filter("role = 'train'").agg(F.avg("volume"), F.stddev_pop("volume")).first()
    assert abs(stats[0]) < 1e-9 and abs(stats[1] - 1) < 1e-9


def test_one_fold_alone_equals_its_share_of_all_folds(spark):
    # made-up series of several lengths, already numbered
    ix = spark.createDataFrame([(s, i, n) for s, n in enumerate([3, 14, 40]) for i in range(n)], "series int, rn long, n long")
    for roles in (partial(S.forward_chaining_roles, ix, 5), partial(S.rolling_roles, ix, 8, 3), partial(S.expanding_roles, ix, 10, 4)):
        every = sorted(map(tuple, roles().select("fold", "series", "rn", "role").collect()))
        folds = range(max(r[0] for r in every) + 1)
        assert len(folds) > 1
        assert every == [r for k in folds for r in sorted(map(tuple, roles(only=k).select("fold", "series", "rn", "role").collect()))]
