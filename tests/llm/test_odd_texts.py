"""Texts and pages that are broken or very long. All of them are made up."""

import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm.main_text import extract_main_text, main_text
from barflow.llm.packing import token_pieces
from barflow.llm.tokenizer_files import tokenizer_path
from barflow.llm.url_rules import Rule, judge_urls

MILLION = 1_000_000


@pytest.mark.parametrize("part", ["<a ", "<a \">\"", "</li>", "<li><ul><b>", "<script ", "class=\"", "<p>"])
def test_a_page_of_broken_markup_takes_seconds(part):
    start = time.time()
    main_text("<p>A story of some length." + part * (MILLION // len(part)) + "' >")
    assert time.time() - start < 30


def test_text_beside_broken_markup_stays():
    story = "A story that is long enough to be taken for the text of this page, since it goes on and on."
    assert main_text(f"<p title=\"it's > 1\">{story}</p><p>{story}") == f"{story}\n{story}"
    assert main_text(f"<p>{story}</p><p title=\"never ends>{story}</p>") == f"{story}\n{story}"
    assert main_text(f"<p>{story} 1 < 2 <b") == f"{story} 1 < 2 <b"


def test_pages_with_nulls_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "u", "<p>Hello</p>", "x"), (1, "u", "<p>Hello</p>", "x"), (None, None, None, None), (2, "v", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages).orderBy(F.col("page_id").asc_nulls_last()).collect()
    assert [tuple(r) for r in got] == [(1, "u", "Hello"), (1, "u", "Hello"), (2, "v", ""), (None, None, "")]
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("text", [" " * MILLION, "\n" * MILLION, "a" + " " * MILLION + "b", "x" + "\n " * 20_000 + "\n<|endoftext|>" + "　" * 30_000 + "'s"])
def test_long_white_space_has_the_library_s_ids(spark, text):
    path = tokenizer_path("byte_bpe_50k.json")
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    pieces = token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).orderBy("piece").collect()
    assert b"".join(bytes(r.ids) for r in pieces) == b"".join(i.to_bytes(4, "little") for i in [*ids, 2])


def test_urls_are_judged_alike_by_a_plain_version(spark):
    rules = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "org", "/e"))
    hosts, paths = ["org", "example.org", "a.example.org", "badexample.org", "example.com", ""], ["", "/", "/es", "/es/x", "/ES/", "/e?/es/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] * 2 + [None, "", "org/es/"]

    def plain(url):
        rest = (url or "").partition("://")[2]
        host = rest.split("/")[0].split("?")[0].lower()
        path = rest[len(host) :].split("?")[0]
        fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        return max(fit, key=lambda r: len(r.text)).text if fit else None

    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    assert {r.page_id: r.rule for r in judge_urls(pages, rules).collect()} == {i: plain(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).collect() == []
