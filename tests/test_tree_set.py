import random

import pytest
from pyspark.sql import functions as F
from barflow.operators import splits as S


def _series(spark, lengths):
    # made-up series of noise around a rule, already numbered
    rnd = random.Random(3)
    rows = []
    for s, n in enumerate(lengths):
        for i in range(n):
            a, b, c = rnd.random(), rnd.random(), float(rnd.randint(0, 4))
            label = rnd.randint(0, 2) if rnd.random() < 0.3 else 2 if a > 0.6 else int(b * c > 1)
            rows.append((s, i, n, a, b, c, label, rnd.random()))
    return spark.createDataFrame(rows, "series int, rn long, n long, a double, b double, c double, label int, draw double").persist()


def _strategies():
    return {
        "time": (S.time_spans(0.75), lambda ix: S.time_roles(ix, 0.75).withColumn("fold", F.lit(0))),
        "chain": (S.forward_chaining_spans(5), lambda ix: S.forward_chaining_roles(ix, 5)),
        "rolling": (S.rolling_spans(80, 30), lambda ix: S.rolling_roles(ix, 80, 30)),
        "expanding": (S.expanding_spans(100, 40), lambda ix: S.expanding_roles(ix, 100, 40)),
    }


def test_spans_give_the_folds_of_roles(spark):
    ix = _series(spark, [1, 4, 109, 110, 140, 333])
    for spans, roles in _strategies().values():
        trained = ix.filter(spans.first <= spans.last).select(F.explode(F.sequence(spans.first, spans.last)).alias("fold"), F.lit("train").alias("role"), "series", "rn")
        tested = ix.filter(spans.test.isNotNull()).select(spans.test.alias("fold"), F.lit("test"), "series", "rn")
        assert sorted(map(tuple, trained.union(tested).collect())) == sorted(map(tuple, roles(ix).select("fold", "role", "series", "rn").collect()))
