"""Jobs that apply the operators to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import exact_duplicates, main_text, near_duplicates, packing, personal_data, quality, toxicity, url_rules, vector_search, word_bpe
from barflow.llm.linear_text import learned_from
from barflow.llm.tokenizer_files import tokenizer_path
from barflow.session import table_path

#: Scores from here on count as label 1.
LEAST_SCORE = 0.3
URL_RULES = (
    url_rules.Rule("allow", "org"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _judged(scores: DataFrame, learned: F.Column) -> DataFrame:
    return scores.select("doc_id", (~learned).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the good documents of four label folds in five."""
    docs, learned = read(spark, data_dir, "documents"), learned_from(F.col("doc_id"), 5, 0)
    trusted = read(spark, data_dir, "labels").where(learned & (F.col("quality") == 1))
    return _judged(quality.quality_scores(docs, quality.train(docs, trusted)), learned)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three label folds in four."""
    docs, learned = read(spark, data_dir, "documents"), learned_from(F.col("doc_id"), 4, 2)
    labels = read(spark, data_dir, "labels").where(learned)
    return _judged(toxicity.toxicity_scores(docs, toxicity.train(docs, labels)), learned)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with its text stays."""
    return exact_duplicates.exact_duplicates(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding."""
    return vector_search.nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    tokenizer = tokenizer_path("word_bpe_49k.json")
    encoded = word_bpe.encode(read(spark, data_dir, "documents"), tokenizer)
    decoded = word_bpe.decode(encoded, tokenizer)
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), words=4)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 1,024 tokens."""
    return packing.packed_documents(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the rules allow or block every page's URL."""
    return url_rules.judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail and network addresses, card, phone, account and social security numbers."""
    return personal_data.personal_data(read(spark, data_dir, "documents"))
