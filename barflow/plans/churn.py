"""Churn risk of customers by logistic regression on their attributes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import splits as S
from barflow.session import staged, table_path

CATEGORIES = [
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "tech_support",
    "streaming_tv",
    "contract",
    "paperless_billing",
    "payment_method",
]


def numbers() -> dict[str, Column]:
    """Numeric attributes by name; missing ones count as 0, and missing charges are flagged."""
    charges = F.col("monthly_charges").cast("double")
    return {
        "senior_citizen": F.coalesce(F.col("senior_citizen").cast("double"), F.lit(0.0)),
        "tenure": F.coalesce(F.col("tenure").cast("double"), F.lit(0.0)),
        "monthly_charges": F.coalesce(F.nanvl(charges, F.lit(0.0)), F.lit(0.0)),
        "no_monthly_charges": (charges.isNull() | F.isnan(charges)).cast("double"),
        "total_charges": F.coalesce(F.expr("try_cast(trim(total_charges) as double)"), F.lit(0.0)),
    }


@dataclass(frozen=True)
class ChurnModel:
    """Numbers and one sparse flag per category value of the training rows, scaled by their deviation, into a logistic model."""

    stages: PipelineModel

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        p = vector_to_array("probability")[1]
        return self.stages.transform(rows).select(*keep, p.alias("p_churn"), F.when(p > 0.5, 1).otherwise(0).alias("prediction"))

    def coefficients(self) -> list[tuple[str, float]]:
        """Inputs (a column, or column=value) and their weights on the standardised scale."""
        return list(zip([*numbers(), *self.stages.stages[0].vocabulary], self.stages.stages[-1].coefficients.toArray().tolist()))


def fitted(customers: DataFrame, seed: int = 42) -> tuple[DataFrame, ChurnModel]:
    """Features of all customers known to have left or stayed, split 80/20 with class shares kept, and the fitted model."""
    label = F.when(F.col("churn") == "Yes", 1).when(F.col("churn") == "No", 0)
    known = customers.withColumn("label", label).filter("label is not null")
    values = F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c)) for c in CATEGORIES]))
    split = S.stratified_split(known, ["customer_id"], "label", 0.2, seed)
    rows = staged(split.select("customer_id", "label", "role", values.alias("values"), *[c.alias(name) for name, c in numbers().items()]), "split-customers")
    train = rows.filter(F.col("role") == "train")
    stages = [
        CountVectorizer(inputCol="values", outputCol="flags", binary=True, vocabSize=2**31 - 1),
        VectorAssembler(inputCols=[*numbers(), "flags"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(regParam=1.0 / max(1, train.count()), standardization=False, maxIter=1000, tol=1e-8, family="binomial"),
    ]
    return rows, ChurnModel(Pipeline(stages=stages).fit(train))


def scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ChurnModel]:
    """The held-out customers with their chance of leaving, and the model."""
    rows, model = fitted(spark.read.parquet(table_path(data_dir, "churn_customers")))
    return model.score(rows.filter(F.col("role") == "test"), ["customer_id", "label"]), model


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out customer's probability of leaving."""
    return scored(spark, data_dir)[0]
