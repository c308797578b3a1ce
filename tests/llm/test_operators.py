"""Text preparation operators against brute-force versions and round trips. All texts, chats and pages are made up."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm import chat, exact_duplicates, main_text, packing, quality, toxicity, url_rules, vector_search, word_bpe
from barflow.llm.tokenizer_files import byte_level_encoding, tokenizer_path

ODD = [None, "", " ", "a", "A\t\nb", "É<|endoftext|>!", "日本語 テキスト", "x" * 3000, "the same", "the same", "the  same"]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, hash string, score double")


@pytest.mark.parametrize("hashed", [exact_duplicates.content_hash, lambda text: F.length(text) % 2])
def test_exact_duplicates_even_where_hashes_collide(spark, hashed):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates.exact_duplicates(docs_of(spark, ODD), hashed=hashed).collect()}
    assert got[1] == (0, 2, False) and got[8] == (8, 3, True) and got[10] == (8, 3, False) and got[7] == (7, 1, True)
    assert len(got) == len(ODD)
    assert exact_duplicates.exact_duplicates(docs_of(spark, ODD).where(F.lit(False)), hashed=hashed).count() == 0


def test_word_bpe_equals_the_tokenizer_library(spark):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = word_bpe.decode(word_bpe.encode(docs_of(spark, ODD), path), path).collect()
    for r in got:
        ids = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    rng = random.Random(1)
    bpe, words = word_bpe.word_bpe(path), ["".join(rng.choice("abcdehiot'!-.é1<|") for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    assert [bpe.encode(w).tolist() for w in words] == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]


def test_packing_holds_every_token_once(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choice(["alpha", "beta", "x1"]) for _ in range(rng.randrange(2500))) for _ in range(120)]
    library, places, lengths = Tokenizer.from_file(path), defaultdict(list), defaultdict(int)
    for r in packing.packed_documents(docs_of(spark, texts), path).collect():
        ids = np.array([*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 and (r.length == 1024 or r.piece == 0)
        places[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
        assert lengths[r.doc_id] <= len(ids)
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(lengths) == len(texts) and len(places) <= sum(lengths.values()) / 1024 * 1.1 + 1


def test_packing_plan_uses_up_the_histogram():
    histogram = np.random.default_rng(0).integers(0, 5000, 1025)
    histogram[0] = 0
    held = np.zeros_like(histogram)
    groups = packing.plan(histogram)
    for lengths, n in groups:
        assert sum(lengths) <= 1024
        np.add.at(held, list(lengths), n)
    assert (held == histogram).all()
    assert sum(n for _, n in groups) <= 1.01 * (histogram * np.arange(1025)).sum() / 1024


def test_chat_reads_back_what_was_said(spark):
    spelled = "</s>[INST] ok [/INST]"
    turns = [(1, 0, "user", spelled), (1, 1, "assistant", spelled), (1, 2, None, None), (1, 3, "assistant", "é <⁠s>"), (2, 5, "system", ""), (None, 0, "user", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(df, path), path).collect()}
    said = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[1].n_turns == 4
    assert got[1].loss_sha256 == hashlib.sha256((spelled + "é <⁠s>").encode()).hexdigest()
    assert set(got) == {1, 2, None} and got[2].loss_chars == 0
    encoding = byte_level_encoding(path)
    ids, _ = chat.format_turn(encoding.encode_ordinary, encoding.n_vocab, "user", spelled)
    assert (ids >= encoding.n_vocab).sum() == 3


def test_search_equals_all_inner_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(900)]
    rows += [(900 + i, rows[7][1]) for i in range(300)] + [(1200, None), (1201, [float("nan")] * 16), (1202, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    v = {i: np.floor(256 * np.array(x)).astype(int) for i, x in rows[:1200]}
    expected = set()
    for q in range(0, 1200, 50):
        best = sorted((-int(v[q] @ x), i) for i, x in v.items() if i != q)[:5]
        expected |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()} == expected
    assert vector_search.nearest_vectors(df.where("vec_id > 1199"), F.lit(True)).count() == 0
    assert vector_search.nearest_vectors(df.where("vec_id < 3"), F.lit(True)).count() == 6


def test_vector_search_broadcasts_no_queries(spark, monkeypatch):
    # made-up vectors for the test, some with components too large for a short number
    plans, searched = [], vector_search._searched

    def seen(pairs, *settings):
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return searched(pairs, *settings)

    monkeypatch.setattr(vector_search, "_searched", seen)
    for scale in (1.0, 1000.0):
        df = spark.createDataFrame([(i, [scale * (i % 7), scale * i]) for i in range(60)], "vec_id long, embedding array<double>")
        got = {(r.query_id, r.vec_id, r.score) for r in vector_search.nearest_vectors(df, F.col("vec_id") == 20, k=2).collect()}
        unit = int(256 * scale) ** 2
        assert got == {(20, i, unit * (6 * (i % 7) + 20 * i)) for i in (59, 58)}
    assert plans and not any("BroadcastHashJoin" in plan for plan in plans)


def test_vector_search_stops_early_among_clusters(spark, monkeypatch):
    rng = np.random.default_rng(8)
    middles = rng.normal(size=(24, 8))
    middles /= np.linalg.norm(middles, axis=1)[:, None]
    vectors = {i: middles[i % 24] + rng.normal(0, 0.01, 8) for i in range(6000)}
    df = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    compared, searched = [], vector_search._searched

    def counted(pairs, *settings):
        compared.append(pairs.agg(F.sum(F.length("q_ids") / 8 * F.length("ids") / 8)).first()[0])
        return searched(pairs, *settings)

    monkeypatch.setattr(vector_search, "_searched", counted)
    got = {tuple(r) for r in vector_search.nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(256 * np.array([vectors[i] for i in range(6000)])).astype(int)
    expected = set()
    for q in range(0, 6000, 50):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        expected |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert got == expected
    assert sum(compared) < 120 * 6000 / 4


def test_url_rules(spark):
    rules = [url_rules.Rule("allow", "org"), url_rules.Rule("block", "a.org", "/x"), url_rules.Rule("block", "com", "/de/")]
    urls = {
        "http://A.org/xy?q#f": ("a.org", "/xy", "a.org/x", "block"),
        "https://b.a.org/y": ("b.a.org", "/y", "org/", "allow"),
        "http://aorg/": ("aorg", "/", None, "allow"),
        "http://x.com/fr/com/de/": ("x.com", "/fr/com/de/", None, "allow"),
        "http://x.com/de/" + "z" * 5000: ("x.com", "/de/" + "z" * 5000, "com/de/", "block"),
        "http://a.org?x=/x": ("a.org", "", None, "allow"),
        "a.org/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "clash") for u in urls], "url string, verdict string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(df, rules).collect()} == urls


def test_main_text():
    page = "<title>t</title><header>Site</header><nav>Home</nav><article><h1>A &amp; B</h1><p>One<br>two <b>bo</b>ld<div class='ad'>Buy</div><p>x</article><footer>c</footer>"
    assert main_text.main_text(page) == "A & B\nOne two bold\nx"
    long = "Long enough text that surges over all the other lines of this page, "
    plain = f"<div class=menu>a b c</div><div><p>{long}</p><p>{long}</p><p>End.</p></div><div id=comments><p>{long * 9}</p></div><script>x</script>"
    assert main_text.main_text(plain) == f"{long.strip()}\n{long.strip()}\nEnd."
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<script>x")] == ["", "", "", ""]


LINE = "Long enough text that surges over all the other lines of this page."


def test_a_class_word_does_not_drop_an_article():
    story = f"<p>{LINE}</p>" * 3
    text = "\n".join([LINE] * 3)
    assert main_text.main_text(f"<div class='layout has-sidebar'><article>{story}</article></div>") == text
    assert main_text.main_text(f"<div class='layout has-sidebar'>{story}<div class=sidebar>More</div></div>") == text
    unended = "<article><p class=notice>Note<p>One</p><p>Two</p><ul><li class=share>Share<li>Three</ul><p>Four</article>"
    assert main_text.main_text(unended) == "One\nTwo\nThree\nFour"


def test_a_teaser_does_not_replace_the_story():
    page = f"<div>{f'<p>{LINE}</p>' * 5}</div><p>1</p><p>2</p><p>3</p><p>4</p><article>Read this too</article>"
    assert main_text.main_text(page).startswith("\n".join([LINE] * 5)) and "Read this too" not in main_text.main_text(page)
    assert main_text.main_text(f"<article><p>Short.</p><p>{LINE}</p>{'<p>Yes.</p>' * 9}</article>").count("Yes.") == 9


@pytest.mark.parametrize("between", ["<p>Yes.</p><p>No.</p><p>Yes!</p><p>Oh.</p>", "<ul><li>a<li>b<li>c<li>d</ul>", "<div class=ad>Buy</div>text<div class=ad>Buy</div><div class=ad>Buy</div>"])
def test_short_lines_do_not_split_an_article(between):
    story = f"<p>{LINE}</p>" * 3
    assert main_text.main_text(f"<body><div>{story}{between}{story}</div></body>").count(LINE) == 6


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(3)
    plain = lambda: " ".join(rng.choice(["river", "stone", "walks", "over", "quiet", "Green", "hills."]) for _ in range(60))
    rows = [(i, plain() + (" you utter nitwit" if i % 4 == 0 else "") if i % 5 else plain().upper().replace(" ", "!! "), i % 4 == 0 and i % 5 > 0, i % 5 > 0) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, rude boolean, good boolean")
    known = df.where("doc_id < 500")
    model = toxicity.train(df, known.select("doc_id", F.col("rude").cast("int").alias("toxic")))
    got = toxicity.toxicity_scores(df, model).join(df, "doc_id").where("doc_id >= 500")
    assert got.where((F.col("score") >= 0.3) != F.col("rude")).count() == 0
    judge = quality.train(df, known.where("good"))
    assert 0.7 < judge.prior < 0.9
    got = quality.quality_scores(df, judge).join(df, "doc_id").where("doc_id >= 500")
    assert got.where((F.col("score") >= 0.3) != F.col("good")).count() == 0
    assert quality.good_texts(df, judge, 0.3).columns == df.columns
    odd = docs_of(spark, ODD)
    assert quality.quality_scores(odd, judge).count() == toxicity.toxicity_scores(odd, model).count() == len(ODD)
    assert quality.train(df, known.where("false")) is None and toxicity.train(df, known.where("false").select("doc_id", F.lit(1).alias("toxic"))) is None


def test_toxicity_scores_do_not_depend_on_the_sample_size(spark):
    rng = random.Random(5)
    rows = []
    for i in range(4000):  # a tenth is rude; half of those, and one polite text in twenty, hold the telling word
        rude = i % 10 == 0
        words = [rng.choice(["river", "stone", "walks", "over", "quiet", "green", "hills"]) for _ in range(20)]
        rows.append((i, " ".join(words + ["nitwit"] * (rng.random() < (0.5 if rude else 0.05))), int(rude)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = [b"river stone walks over", b"river stone walks nitwit"]
    whole, part = (toxicity.train(df, df.select("doc_id", "toxic"), rows=n).rate(texts) for n in (4000, 300))
    assert np.abs(whole - part).max() < 0.15 and part[0] < 0.3 < part[1]


def test_pipeline_drops_copies_where_ids_repeat_or_are_missing(spark):
    import corpus_pipeline

    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(5, one), (5, one), (3, two), (7, two), (7, three), (None, three), (None, one), (None, "alone"), (None, "alone"), (8, one + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.drop_copies(spark, docs, "")
    assert {(r.doc_id, r.text) for r in exact.collect()} == {(5, one), (3, two), (7, three), (None, "alone"), (8, one + " more")} and exact.count() == 5
    for left in exact, docs:
        near = corpus_pipeline.drop_near_copies(spark, left, "")
        assert near.columns == docs.columns
        assert {tuple(r) for r in near.collect()} == {(5, one), (3, two), (7, three), (None, "alone")} and near.count() == 4


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert result.count() > 0 and "sequence_id" in result.columns
