"""Personal data against a plain version of its patterns and checks. All addresses and numbers here are made up."""

import random
import re
import time

from barflow.llm.personal_data import personal_data, with_spans


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def digits(found):
    return re.sub("[^0-9]", "", found)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def plain_spans(text):
    spans = []
    for rank, (kind, (pattern, sound)) in enumerate(PLAIN.items()):
        spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if sound(m.group())]
    return ",".join(s[2] for s in sorted(spans))


def test_equals_the_plain_version(spark):
    draw = random.Random(5)
    parts = ["a", "@", ".", "b.co", "_x@y.com", "1", "25", "255", "256", "0", "-", " ", "+", "(", ")", "é", "😀", "\n", "4111 1111 1111 1111", "+1 555 010 0000", "%"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)] + [None, "", "a@b.co_x@y.com", "1.2.3.4.5.6.7.8"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data(rows).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_checksums_and_words_decide_on_more_spans(spark):
    texts = [
        "pay to GB82 WEST 1234 5698 7654 32 today",  # a documentation example with a right remainder
        "pay to GB82 WEST 1234 5698 7654 33 today",
        "her SSN is 123-45-6789",
        "part 123-45-6789 of the list",
        "social security number 000-45-6789",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.spans for r in personal_data(rows).orderBy("doc_id").collect()] == ["iban:7:34", "", "ssn:11:22", "", ""]
    near, far = (with_spans(spark.createDataFrame([(t,)], "text string")).first().spans[0].score for t in ("call +1 555 010 0000", "see +1 555 010 0000"))
    assert near > far


def test_time_grows_with_the_length_of_the_text_only(spark):
    long = ["1" * 1_000_000, "a" * 1_000_000, "1." * 500_000, "+1" + "(" * 1_000_000, "a@" * 500_000, "A" * 1_000_000, "1 " * 500_000, "me@home.net " * 50_000]
    start = time.time()
    got = personal_data(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert got[-1].n_email == 50_000 and got[-1].spans.endswith("email:599988:599999")
    assert time.time() - start < 60


def test_extra_columns_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "me@home.net", "x", 2), (1, "me@home.net", "x", 2), (None, None, None, None)], "doc_id long, text string, spans string, row int")
    assert sorted(len(r.spans) for r in with_spans(rows).collect()) == [0, 1, 1]
    assert with_spans(rows).columns == ["doc_id", "text", "row", "spans"]
    assert personal_data(rows.limit(0)).collect() == []
