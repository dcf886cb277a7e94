"""Personal data in texts: patterns propose, checksums confirm, context scores.

Every kind of personal data has a pattern that proposes spans and a check
that drops those that cannot be real: the Luhn sum of card numbers, the
mod-97 remainder of bank account numbers, the range of address parts, the
number of digits of phone numbers.  A span then gets a score: what its kind
and check are worth, more when a word nearby names the kind, less when the
text just before it speaks of examples or other numbers.  A naming word may
stand on either side, and holds for a whole list: for every number that
follows, or is followed by, another one close by that it names.

Emails, IP addresses, card numbers and phone numbers that pass their check
are always reported, with their score.  Bank accounts and identity numbers
look like ordinary codes, so they are reported only from ``MIN_SCORE``.

All steps are built-in column expressions on one row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_spans import CONTEXT_CHARS, pattern_spans, running, using
from ledgerline.session import table_path

#: Lowest score at which a kind without a fixed shape is reported.
MIN_SCORE = 0.5

#: Words just before a number that speak against any kind: it is something else.
AGAINST = r"\b(?:example|sample|dummy|order|invoice|version|isbn|serial)\b"


class Kind(NamedTuple):
    """One kind of personal data."""

    name: str
    needs: str  # what every text with a span holds
    pattern: str
    check: Callable[[Column], Column]
    words: str  # nearby words that name the kind
    score: float  # of a span that passed its check, without context
    always: bool  # reported whatever its score
    part: int = 0  # group of the pattern that holds the value
    cut: Callable[[Column], Column] = lambda value: value  # the beginning of the value that is the number


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    digits = F.reverse(_digits(value))
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))

    def worth(i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = d * 2
        return F.when(i % 2 == 1, d).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    return F.aggregate(places, F.lit(0), lambda acc, i: acc + F.coalesce(worth(i), F.lit(0))) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number leaves remainder 1 (ISO 7064), its first four characters moved to the end."""
    code = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))
    places = F.sequence(F.lit(1), F.length(turned))

    def step(acc: Column, i: Column) -> Column:
        c = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(c < 65, (acc * 10 + c - 48) % 97).otherwise((acc * 100 + c - 55) % 97)

    return F.aggregate(places, F.lit(0), step) == 1


def account_number(words: Column) -> Column:
    """The longest beginning of ``words`` that ends with a word and is a valid account number; else null."""
    parts = F.split(words, " ")
    beginnings = F.transform(F.sequence(F.size(parts), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(parts, 1, n), " "))
    return F.get(F.filter(beginnings, lambda b: (F.length(F.regexp_replace(b, " ", "")) >= 15) & mod97_valid(b)), F.lit(0))


def _count_between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(low, high)


# Repeated groups are possessive and runs are entered only at their start (or
# where the match before ended): the same matches, without the steps that grow
# with the square of a run's length.  Account numbers are the exception: nothing
# but the checksum tells their end from a capitalised word or number that
# follows, or from the next account number.  So a match takes in only the
# country code and looks ahead at the words from there.
KINDS = [
    Kind(
        "email",
        r"@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        r"\b(?:e?-?mail|contact|write|address|from|to)\b",
        0.8,
        True,
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
        r"\b(?:ip|host|server|client|login|address)\b",
        0.5,
        True,
    ),
    Kind(
        "card",
        r"[0-9]{2}|[0-9][ -][0-9]",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        lambda value: _count_between(16, 19)(value) & luhn_valid(value),
        r"\b(?:card|credit|debit|visa|master|pay(?:ment)?)\b",
        0.7,
        True,
    ),
    Kind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _count_between(8, 15),
        r"\b(?:phone|tel|call|mobile|cell|fax|whatsapp)\b",
        0.6,
        True,
    ),
    Kind(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b))[A-Z]{2}",
        lambda value: value.isNotNull(),
        r"\b(?:iban|account|bank|transfer)\b",
        0.7,
        False,
        1,
        account_number,
    ),
    Kind(
        "ssn",
        r"-[0-9]{2}-",
        r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
        lambda value: F.lit(True),
        r"\b(?:ssn|social|security|tax)\b",
        0.4,
        False,
    ),
]


def _named_onwards(matches: Column) -> Column:
    """``matches`` (start, end, value, before, named), also named where the one listed before is named and close by."""

    def apart(s: Column, i: Column) -> Column:
        last = F.get(matches, i - 1)
        return F.coalesce(F.greatest(s["start"] - last["end"], last["start"] - s["end"]) > CONTEXT_CHARS, F.lit(True))

    def latest(condition: Callable[[Column, Column], Column]) -> Column:
        """For each match, the number of the last one so far that meets a condition; 0 if none."""
        return running(F.transform(matches, lambda s, i: F.when(condition(s, i), i + 1).otherwise(0)), F.greatest)

    # A name holds until the next match that stands apart from the one before it.
    def carried(named: Column, begins: Column) -> Column:
        return F.transform(matches, lambda s, i: s.withField("named", F.get(named, i) >= F.get(begins, i)))

    return using(latest(lambda s, i: s["named"]), lambda named: using(latest(apart), lambda begins: carried(named, begins)))


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """``docs`` with a column ``out``: array of (kind, start, end, score), by kind as listed, then by place.

    Positions are code points, the end exclusive.  Null and empty texts have
    an empty array.  Every other column and every row stays; an input column
    named ``out`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def spans(kind: Kind) -> Column:
        def scored(s: Column) -> Column:
            score = (
                F.lit(kind.score)
                + F.when(s["named"], 0.2).otherwise(0.0)
                - F.when(F.lower(s["before"]).rlike(AGAINST), 0.3).otherwise(0.0)
            )
            end = s["start"] + F.length(s["value"])
            return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), end.alias("end"), F.round(score, 2).alias("score"))

        matches = F.transform(
            pattern_spans(whole, kind.pattern, kind.needs, kind.part),
            lambda s: F.struct(
                s["start"],
                s["end"],
                kind.cut(s["part"]).alias("value"),
                s["before"],
                F.lower(F.concat_ws("\n", s["before"], s["after"])).rlike(kind.words).alias("named"),
            ),
        )
        matches = using(F.reverse(using(matches, _named_onwards)), lambda back: F.reverse(_named_onwards(back)))
        kept = F.transform(F.filter(matches, lambda s: kind.check(s["value"])), scored)
        return kept if kind.always else F.filter(kept, lambda s: s["score"] >= MIN_SCORE)

    return docs.withColumn(out, F.concat(*(spans(kind) for kind in KINDS)))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, their scores and a digest of the fixed kinds.

    ``base_sha256`` is the hash of the ``kind:start:end`` list of emails, IP
    addresses, card and phone numbers, so two runs can be compared without
    exposing positions.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal_data")
    fixed = [kind.name for kind in KINDS if kind.always]
    spans = F.col("personal_data")

    def listed(which: Column) -> Column:
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(name: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")

    return found.select(
        "doc_id",
        *(number(name) for name in fixed),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(fixed))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        F.transform(spans, lambda s: s["score"]).alias("scores"),
    )
