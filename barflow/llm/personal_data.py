"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters beside a span in which words count for its score.
NEARBY = 40
#: A span whose pattern and checksum alone don't settle it needs this score.
LEAST_SCORE = 0.5
#: What a telling word nearby adds to a score.
WORD_BONUS = 0.3
#: Lengths that are added up in one go.
_RUN = 256


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``score`` holds for a confirmed span without a telling word nearby; a ``settled`` kind stays whatever it scores."""

    name: str
    pattern: str
    score: float
    words: str
    confirmed: Callable[[Column], Column]
    settled: bool = True


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]+", "")


def small_parts(found: Column) -> Column:
    """Every part between points is 255 at most, leading zeros aside."""
    parts = F.transform(F.split(found, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(parts, lambda p: (F.length(p) < 3) | (F.length(p) == 3) & (p <= "255"))


def luhn(found: Column) -> Column:
    """14 to 19 digits whose last one is the Luhn check digit of the others."""
    digits = _digits(found)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def phone_length(found: Column) -> Column:
    return F.length(_digits(found)).between(10, 15)


def mod_97(found: Column) -> Column:
    """An account number whose remainder by 97 is 1, with its first four signs at the end and A to Z as 10 to 35."""
    signs = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(signs, 5, 30), F.substring(signs, 1, 4))

    def added(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.length(signs).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), added) == 1)


def possible_number(found: Column) -> Column:
    """A social security number of a group that is in use."""
    return ~found.rlike("^(000|666|9..)|-00-|-0000$")


# The patterns never try a run of signs from its middle and never give back what they took, so time grows with the text's length only.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9, "mail|contact|kontakt|correo|courriel", lambda found: F.lit(True),
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|server|host|login", small_parts),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|credit|karte|tarjeta|carte", luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, r"phone|\btel|call|fax|mobil|telefon|tel[eé]fono", phone_length),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", 0.9, "iban|account|konto|cuenta|compte", mod_97, settled=False),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"\bssn\b|social security", possible_number, settled=False),
)
#: The kinds that a pattern and its check settle.
SETTLED = tuple(k.name for k in KINDS if k.settled)


def running_sums(lengths: Column) -> Column:
    """Running sums of an array, added up run by run, since appending copies what is there already."""
    none = F.array().cast("array<array<long>>")
    last = lambda sums: F.element_at(sums, -1)
    starts = F.when(F.size(lengths) > 0, F.sequence(F.lit(1), F.size(lengths), F.lit(_RUN))).otherwise(F.array().cast("array<int>"))

    def more(done: Column, start: Column) -> Column:
        carried = F.when(F.size(done) > 0, last(F.try_element_at(done, F.lit(-1)))).otherwise(F.lit(0).cast("long"))
        return F.array_append(done, F.aggregate(F.slice(lengths, start, _RUN), F.array(carried), lambda s, n: F.array_append(s, last(s) + n)))

    return F.aggregate(starts, none, more, lambda done: F.flatten(F.transform(done, lambda s: F.slice(s, 2, _RUN))))


def scorer(kind: Kind, rank: int) -> Callable[[Column], Column]:
    """Turns a confirmed proposal (found, end, gap before it, next gap) into a span with its score."""

    def scored(p: Column) -> Column:
        told = F.lower(F.concat_ws(" ", p["gap"]["before"], p["next"]["after"])).rlike(kind.words)
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(told, F.lit(WORD_BONUS)).otherwise(F.lit(0.0)))
        start = p["end"] - F.length(p["found"])
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), p["end"].alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))

    return scored


def with_spans(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """The rows with ``spans``: an array of (start, rank, end, kind, score) in order of start, then of kinds as listed.

    Places count code points from 0, and ends are exclusive. Spans of one kind
    never overlap; those of different kinds may. Null and empty texts have no
    spans. Repeated rows are treated alike. A column ``spans`` is replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "spans"]).alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    columns = []
    # Each step is a projection of its own, so that nothing is computed twice.
    for k in kinds:
        rows = rows.withColumn(f"gaps_{k.name}", F.split("text", k.pattern, -1)).withColumn(f"found_{k.name}", F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)))
    rows = rows.drop("text")
    for rank, k in enumerate(kinds):
        gaps, found = F.col(f"gaps_{k.name}"), F.col(f"found_{k.name}")
        ends = running_sums(F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, f: (F.length(g) + F.length(f)).cast("long")))
        # Neighbours that the score looks at: the end of the gap before a span and the start of the one after.
        near = F.transform(gaps, lambda g: F.struct(F.right(g, F.lit(NEARBY)).alias("before"), F.left(g, F.lit(NEARBY)).alias("after")))
        proposed = F.arrays_zip(found.alias("found"), ends.alias("end"), near.alias("gap"), F.slice(near, 2, F.size(found)).alias("next"))
        sound = F.filter(proposed, lambda p: p["found"].isNotNull() & k.confirmed(p["found"]))

        spans = F.transform(sound, scorer(k, rank))
        columns.append(spans if k.settled else F.filter(spans, lambda s: s["score"] >= LEAST_SCORE))
    return rows.select("row", F.array_sort(F.concat(*columns)).alias("spans")).select("row.*", "spans")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, how many spans of each settled kind its text has, their digest, and all spans as text."""
    rows = with_spans(docs.select(id_col, text_col), text_col)
    settled = F.filter("spans", lambda s: s["kind"].isin(*SETTLED))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == name)).cast("long").alias(f"n_{name}") for name in SETTLED]
    return rows.select(id_col, *counts, F.sha2(listed(settled), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
