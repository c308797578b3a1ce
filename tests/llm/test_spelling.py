"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from barflow.llm.spelling import spelling_variants, text_words


def near(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def plain_variants(occurrences):
    n = {w: k for w, k in Counter(occurrences).items() if w is not None and len(w) >= 5 and k >= 3}
    found = {w: [x for x in n if near(w, x)] for w in n}
    form = {w: min(found[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(found[w]), n.get(form[w])) for w in n)


@pytest.mark.parametrize("alphabet", ["ab", "abcdé", "aàbcdefghijklm😀"])
def test_equals_the_comparison_of_all_pairs(spark, alphabet):
    draw = random.Random(len(alphabet))
    words = ["".join(draw.choices(alphabet, k=draw.randint(4, 9))) for _ in range(150)]
    for word in words[:100]:
        i = draw.randrange(len(word))
        words.append(draw.choice([word[:i] + word[i + 1 :], word[:i] + draw.choice(alphabet) + word[i:], word[:i] + draw.choice(alphabet) + word[i + 1 :]]))
    rows = [w for w in words for _ in range(draw.choice([1, 3, 4, 7, 20, 41]))] + [None]
    got = spelling_variants(spark.createDataFrame([(w,) for w in rows], "word string"))
    assert sorted(map(tuple, got.collect())) == plain_variants(rows)


def test_forms_lead_to_the_last_one(spark):
    counts = {"colourr": 3, "colour": 6, "color": 12, "colors": 24}
    rows = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    assert {r.word: r.root for r in spelling_variants(rows).collect()} == dict.fromkeys(counts, "colors")


def test_words_of_odd_texts(spark):
    rows = spark.createDataFrame([(1, "Straße ÀB12cd"), (2, None), (3, ""), (4, "..."), (5, "x" * 1_000_000)], "doc_id long, text string")
    got = text_words(rows).collect()
    assert [r.word for r in got[:4]] == ["straße", "Àb", "cd", "x" * 1_000_000]
    assert spelling_variants(text_words(rows.limit(0))).collect() == []
