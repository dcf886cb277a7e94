"""Positions of regular-expression matches, in built-in column expressions.

Spark returns the matches of a pattern but not where they stand.  The text
between matches (``split``) and the matches themselves
(``regexp_extract_all``) alternate, so running lengths give every position.
Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of text kept on each side of a match as its context.
CONTEXT_CHARS = 48
#: Array elements that are worked through one after another; longer arrays are dealt into blocks.
BLOCK = 128

SPANS = "array<struct<start:int,end:int,value:string,part:string,before:string,after:string>>"


def using(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def blocks(values: Column) -> Column:
    """An array as an array of blocks."""
    return F.transform(F.sequence(F.lit(0), F.size(values), F.lit(BLOCK)), lambda at: F.slice(values, at + 1, BLOCK))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running results of ``combine`` (such as a sum or a maximum) over an array of numbers from 0 on.

    Blocks are summed up apart and then carried on, as a result that grows
    number by number would be copied each time.
    """

    def last(numbers: Column) -> Column:
        return F.coalesce(F.get(numbers, F.size(numbers) - 1), F.lit(0))

    def scanned(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array().cast("array<int>"), lambda done, n: F.concat(done, F.array(combine(last(done), n))))

    def carried(parts: Column) -> Column:
        before = F.slice(F.concat(F.array(F.lit(0)), scanned(F.transform(parts, last))), F.lit(1), F.size(parts))
        return F.flatten(F.zip_with(parts, before, lambda part, start: F.transform(part, lambda n: combine(start, n))))

    return using(F.transform(using(values, blocks), scanned), carried)


def pattern_spans(text: Column, pattern: str, needs: str, part: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, in order.

    Each is (start, end, value, part, before, after): the match, the given
    capture group of it, and up to ``CONTEXT_CHARS`` of the text between it and
    the match before, and the match after.  The pattern must not match the
    empty string.  ``needs`` is a cheaper pattern that every text with a match
    holds; other texts are passed over.  Empty text has no spans; null text gives null.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if part:
        parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(part))
        hits = F.zip_with(hits, parts, lambda hit, own: F.struct(hit.alias("value"), own.alias("part")))
    else:
        hits = F.transform(hits, lambda hit: F.struct(hit.alias("value"), hit.alias("part")))
    # There is one gap more than hits: the text behind the last one.
    rows = F.zip_with(hits, F.split(text, pattern, -1), lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))

    def placed(rows: Column, ends: Column) -> Column:
        def span(row: Column, i: Column) -> Column:
            end, value = F.get(ends, i), row["hit"]["value"]
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                row["hit"]["part"].alias("part"),
                F.substring(row["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(F.get(rows, i + 1)["gap"], 1, CONTEXT_CHARS).alias("after"),
            )

        return F.slice(F.transform(rows, span), F.lit(1), F.size(rows) - 1)

    def spans(rows: Column) -> Column:
        lengths = F.transform(rows, lambda row: F.length(row["gap"]) + F.coalesce(F.length(row["hit"]["value"]), F.lit(0)))
        return using(running(lengths, lambda a, b: a + b), lambda ends: placed(rows, ends))

    return F.when(text.rlike(needs), using(rows, spans)).when(text.isNotNull(), F.array().cast(SPANS))
