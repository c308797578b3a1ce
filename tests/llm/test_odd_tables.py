"""Empty tables, repeated rows, clashing columns and very long texts. All rows are made up."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm import chat, exact_duplicates, near_duplicates, packing, quality, toxicity, vector_search, word_bpe
from barflow.llm.tokenizer_files import tokenizer_path

CLASH = "doc_id long, text string, score double, hash string, ids string, node long, length int, piece string, keep_id string, bits int"
LONG = " ".join(f"word{i % 5000}" for i in range(300_000))


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", "x", 1, 1, "x", "x", 1) for i, t in rows], CLASH)


@pytest.fixture(scope="module")
def models(spark):
    rows = [(i, f"a quiet river {i} walks over green hills" + (" you utter nitwit" if i % 4 == 0 else "")) for i in range(200)]
    docs = docs_of(spark, rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    return quality.train(docs, labels.where("toxic = 0")), toxicity.train(docs, labels)


def test_classifiers_score_every_row_of_odd_tables(spark, models):
    rows = [(1, LONG), (2, "hello"), (2, "hello"), (2, "hello"), (None, None), (3, "")]
    for score, model in (quality.quality_scores, models[0]), (toxicity.toxicity_scores, models[1]):
        got = defaultdict(set)
        scored = score(docs_of(spark, rows), model).collect()
        for r in scored:
            got[r.doc_id].add(r.score)
        assert len(scored) == len(rows) and all(len(s) == 1 and 0 <= min(s) <= 1 for s in got.values())
        assert got[None] == got[3]
        assert score(docs_of(spark, []), model).collect() == []


def test_a_toxic_end_of_a_very_long_text_counts(spark, models):
    clean, toxic = toxicity.toxicity_scores(docs_of(spark, [(1, LONG), (2, LONG + " you utter nitwit")]), models[1]).orderBy("doc_id").collect()
    assert toxic.score > clean.score


def test_copies_agree_with_a_plain_version(spark):
    texts = ["a b", "a  b", "a\tb", " a b", "a b ", "ab", "", None, "\n", "A b", "a b", LONG, LONG.replace(" ", "\n"), LONG + "."]
    rows = [(i * 7 % 31, t) for i, t in enumerate(texts * 2)]

    def plain(text):
        out = []
        for c in text or "":
            blank = c in " \t\n\v\f\r"
            if not (blank and out and out[-1] == " "):
                out.append(" " if blank else c)
        return "".join(out)

    groups = defaultdict(list)
    for i, t in rows:
        groups[plain(t)].append(i)
    expected = sorted((i, min(groups[plain(t)]), len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest()) for i, t in rows)
    got = exact_duplicates.exact_duplicates(docs_of(spark, rows)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected


def test_tokens_of_empty_tables_and_very_long_texts(spark):
    words, pieces = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
    assert word_bpe.decode(word_bpe.encode(docs_of(spark, []), words), words).collect() == []
    assert packing.packed_documents(docs_of(spark, []), pieces).collect() == []
    docs = docs_of(spark, [(1, LONG), (1, LONG), (2, None)])
    ids = Tokenizer.from_file(words).encode(LONG, add_special_tokens=False).ids
    assert sorted(len(r.ids) for r in word_bpe.encode(docs, words).collect()) == [0, len(ids), len(ids)]
    packed = packing.packed_documents(docs, pieces).collect()
    n = len(Tokenizer.from_file(pieces).encode(LONG, add_special_tokens=False).ids) + 1
    assert sum(r.length for r in packed) == 2 * n + 1 and len({(r.sequence_id, r.offset) for r in packed}) == len(packed)


def test_chats_with_repeated_turns_and_clashing_columns(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    turns = [(1, 0, "user", "hi", 1, "x"), (1, 1, "assistant", "same", 1, "x"), (1, 1, "assistant", "same", 1, "x"), (2, 0, "assistant", LONG, 1, "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, ids int, loss string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(df, path), path).collect()}
    assert got[1].n_turns == 3 and got[1].loss_sha256 == hashlib.sha256(b"samesame").hexdigest()
    assert got[2].loss_chars == len(LONG) and got[2].loss_sha256 == hashlib.sha256(LONG.encode()).hexdigest()
    assert chat.conversation_digests(chat.format_turns(df.limit(0), path), path).collect() == []


def test_search_with_clashing_columns_and_repeated_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=4)], 1, "x", 2) for i in range(60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int, query_id string, score int")
    got = vector_search.nearest_vectors(df, F.col("vec_id") < 3, k=2)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, *_ in rows}
    best = {(q, k, i, -s) for q in range(3) for k, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:2], 1)}
    assert {tuple(r) for r in got.collect()} == best


def test_near_copies_of_very_long_texts(spark):
    rows = [(4, LONG), (3, LONG + " more words at the end"), (2, "hello"), (2, "hello"), (1, None)]
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs_of(spark, rows)).collect())
    assert got == [(1, 1), (2, 2), (2, 2), (3, 3), (4, 3)]


def test_pipeline_of_an_empty_corpus(spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string, corpus_row string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
