"""Corpus preparation: from raw documents to packed training sequences.

Stages run in the order of STAGES. Each one gets what the one before it kept and
returns the columns of ``documents``, with a row key between the stages that need
one; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import quality, toxicity
from barflow.llm.exact_duplicates import exact_duplicates
from barflow.llm.jobs import LEAST_SCORE, read
from barflow.llm.near_duplicates import near_duplicates
from barflow.llm.packing import packed_documents
from barflow.llm.tokenizer_files import tokenizer_path
from barflow.session import staged


#: Tells rows apart while copies are dropped, since ids may repeat or be missing.
ROW_KEY = "corpus_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a stored unique key for each row."""
    return docs if ROW_KEY in docs.columns else staged(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "rows")


def _first_of_each(docs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """One row of every group: the one with the smallest id, or any if no row has an id. ``groups`` holds a group for every row key."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)
    first = docs.select("doc_id", ROW_KEY).join(groups.select(ROW_KEY, group), ROW_KEY).groupBy(group).agg(F.min(order)[ROW_KEY].alias(ROW_KEY))
    return docs.join(first, ROW_KEY, "left_semi").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    trusted = read(spark, sf_dir, "labels").where("quality = 1")
    return quality.good_texts(docs, quality.train(docs, trusted), LEAST_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not call toxic, with a row key for the stages that drop copies."""
    clean = toxicity.clean_texts(docs, toxicity.train(docs, read(spark, sf_dir, "labels")), LEAST_SCORE)
    return clean.withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text."""
    docs = _keyed(docs)
    return _first_of_each(docs, exact_duplicates(docs, ROW_KEY), "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    docs = _keyed(docs)
    return _first_of_each(docs, near_duplicates(docs, ROW_KEY), "component_id").drop(ROW_KEY)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces and their places in training sequences."""
    return packed_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
