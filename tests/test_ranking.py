import random

from pyspark.sql import functions as F

from barflow.operators.ranking import dense_positions, running_totals, sorted_positions


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    # one hot group holds about a third of the rows; keys repeat across groups
    out = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", "d"])
        out.append((g, rnd.choice(["x", "y", "zz"]), i, rnd.random(), float(rnd.randint(-5, 5))))
    return out


def test_sorted_positions_match_a_full_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, s string, i int, x double, v double").repartition(7)
    got = {r["i"]: r["p"] for r in sorted_positions(df, ["s", "g", "i"], "p").collect()}
    expect = {r[2]: k for k, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0], r[2])))}
    assert got == expect


def test_dense_positions_in_many_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, s string, i int, x double, v double").repartition(5)
    got = {r["i"]: r["pos"] for r in dense_positions(df, ["g"], "x", "pos", tiebreak=["i"], rows_per_bucket=50).collect()}
    expect = {}
    for g in {r[0] for r in rows}:
        for k, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[3], r[2]))):
            expect[r[2]] = k
    assert got == expect


def test_running_totals_descending(spark):
    rows = _rows(1200)
    df = spark.createDataFrame(rows, "g string, s string, i int, x double, v double")
    out = running_totals(df, ["g"], "x", {"cum": F.col("v")}, descending=True, rows_per_bucket=40, tiebreak=["i"])
    got = {r["i"]: r["cum"] for r in out.collect()}
    for g in {r[0] for r in rows}:
        total = 0.0
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: (-r[3], r[2])):
            total += r[4]
            assert abs(got[r[2]] - total) < 1e-9


def test_bunched_values_spread_over_buckets(spark):
    # made-up scores: almost all inside a band a millionth wide, two far outliers
    rows = [(i, 0.5 + i * 1e-10) for i in range(2000)] + [(2000, -1000.0), (2001, 1000.0)]
    df = spark.createDataFrame(rows, "i int, x double")
    out = dense_positions(df, [], "x", "pos", rows_per_bucket=100)
    got = {r["i"]: r["pos"] for r in out.collect()}
    expect = {r[0]: k for k, r in enumerate(sorted(rows, key=lambda r: r[1]))}
    assert got == expect


def test_sorted_positions_keep_every_row_of_a_large_table(spark):
    from pyspark.sql import functions as F

    from barflow.operators.ranking import sorted_positions

    n = 3_000_000
    rows = spark.range(n).select(F.xxhash64("id").alias("x"))
    got = sorted_positions(rows, ["x"]).agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (n, n, 0, n - 1)
