import math

from pyspark.sql import functions as F

from barflow.plans import churn as P
from barflow.session import table_path
from tests.conftest import sf_dir


def test_every_held_out_customer_is_scored(spark):
    out = P.churn_risk(spark, sf_dir("odd")).collect()
    known = spark.read.parquet(table_path(sf_dir("odd"), "churn_customers")).filter("churn in ('Yes', 'No')").count()
    assert len(out) == math.ceil(0.2 * known) and all(0 <= r.p_churn <= 1 for r in out)


def test_a_contract_that_always_leaves_is_learnt(spark):
    # for the test, exactly the customers with one contract leave
    customers = spark.read.parquet(table_path(sf_dir("sf0.1"), "churn_customers"))
    planted = customers.withColumn("churn", F.when(F.col("contract") == customers.first().contract, "Yes").otherwise("No"))
    rows, model = P.fitted(planted)
    scored = model.score(rows.filter(F.col("role") == "test"), ["label"])
    assert scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0] >= 0.95
