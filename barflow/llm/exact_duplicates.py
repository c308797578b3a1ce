"""Exact duplicates: group texts by a 128-bit content hash, compare bytes inside groups, keep the smallest id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.session import staged


def normalised(text: Column) -> Column:
    """Every run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hashed: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """One row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after white space is normalised;
    null counts as empty. The smallest id of a group stays. Rows that repeat the
    kept id with an equal text are all marked as kept. A group whose ids are all
    null has a null ``keep_id`` and keeps its rows. Other columns are ignored.

    Grouping on hash and text compares bytes, and copies collapse in each task
    before the shuffle, so a text that fills a third of the table moves as a few
    rows. Rows then find their group by hash alone, without moving their texts,
    unless the hash stands for several texts; those compare texts again.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text")).withColumn("hash", hashed(F.col("text")))

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hash", "text").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))

    groups = staged(grouped(texts).select("hash", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")), "texts")
    shared = groups.groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1").select("hash")
    columns = ["id", "keep_id", "group_size", "text_sha256"]
    if shared.isEmpty():
        found = texts.select("id", "hash").join(groups, "hash").select(columns)
    else:
        again = texts.join(shared, "hash", "left_semi")
        apart = again.join(grouped(again), ["hash", "text"]).withColumn("text_sha256", F.sha2("text", 256))
        found = texts.select("id", "hash").join(groups.join(shared, "hash", "left_anti"), "hash").select(columns)
        found = found.unionByName(apart.select(columns))
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
