"""Conversations repaired with the fewest edits, so that users and assistants take turns.

A sound conversation is empty, or reads system (optional), user, assistant,
user, assistant and so on, with an answer at the end.  A turn can be kept
(``K``, cost 0), given the role user or assistant (``R``, 2) or deleted (``D``, 3),
and an empty turn can be inserted anywhere (``I``, 2).  Turns without text and
repeated ones must go; one whose text breaks off costs 1 more if it stays.  The
letters in order are the conversation's audit.  Of the cheapest repairs, the
one with the smallest audit is taken.

The repair is the lightest derivation of a goal in a weighted deduction system
(Knuth, "A generalization of Dijkstra's algorithm", 1977).  An item says how
many turns are read and which role was last.  A rule leads from an item and an
edit to another item whose (cost, audit) is never smaller, so items leave the
agenda in their final order, and the goal is solved once it leaves.

A conversation may be of any length: its turns are solved in stretches, for
every role that may stand before a stretch, and the same agenda joins these.
The task that joins them holds a few letters for each turn, never the texts.

Turns are taken by ``turn`` (nulls first); ties go by role, then by text.  A null
role or text counts as an empty one; turns without a ``conv_id`` belong to no
conversation and are left out.  An empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved

#: A stretch holds at most 2 ** STRETCH_BITS turns.
STRETCH_BITS = 8

INSERTED, RENAMED, DELETED, BROKEN_OFF = 2, 2, 3, 1
#: Initials of the roles that may follow each last role; nothing stands before the first turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND = ("", "a")
NAMES = {"u": "user", "a": "assistant"}

_SOLVED = pa.list_(pa.struct([("before", pa.string()), ("last", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
_REPAIR = pa.struct([
    ("cost", pa.int64()), ("audit", pa.string()),
    ("stretches", pa.list_(pa.struct([("stretch", pa.int64()), ("edits", pa.list_(pa.string()))]))),
])
SOLVED = "array<struct<before: string, last: string, cost: bigint, audit: string>>"
REPAIR = "struct<cost: bigint, audit: string, stretches: array<struct<stretch: bigint, edits: array<string>>>>"


# ---------------------------------------------------------------- the deduction system


def _gap() -> dict[str, list[tuple[int, str, str]]]:
    """Turns inserted between two others: for each last role, how to reach every role."""
    reached = {}
    for last in NEXT:
        reached[last] = [(0, "", last)]
        for cost, letters, role in reached[last]:
            new = set(NEXT[role]) - {"s"} - {r for *_, r in reached[last]}
            reached[last] += [(cost + INSERTED, letters + "I", r) for r in sorted(new)]
    return reached


def _turn(code: str) -> dict[str, list[tuple[int, str, str]]]:
    """The edits of one turn, given as the initial of its role and ``-`` (must go), ``~`` (breaks off) or ``=``."""
    initial, state = code
    edits = {last: [(DELETED, "D", last)] for last in NEXT}
    if state != "-":
        extra = BROKEN_OFF if state == "~" else 0
        for last, roles in NEXT.items():
            edits[last] += [(RENAMED + extra, "R", role) for role in roles if role != "s"]
            edits[last] += [(extra, "K", role) for role in roles if role == initial]
    return edits


def lightest(steps: list[dict], before: str, goals: tuple[str, ...] = ()) -> dict[str, tuple[int, str, list[str]]]:
    """The lightest way through all steps for each role that it may end with.

    A step lists its edits as (cost, letters, new last role) for each last
    role.  The result holds cost, audit and the last role before each step.
    With ``goals`` the search ends at the first of them.
    """
    agenda, origins, found = [(0, "", 0, before, None)], {}, {}
    while agenda:
        cost, audit, read, last, origin = heappop(agenda)
        if (read, last) in origins:
            continue
        origins[read, last] = origin
        if read < len(steps):
            for more, letters, role in steps[read].get(last, ()):
                heappush(agenda, (cost + more, audit + letters, read + 1, role, (read, last)))
        elif not goals or last in goals:
            path = [(read, last)]
            while path[-1][0]:
                path.append(origins[path[-1]])
            found[last] = cost, audit, [role for _, role in path[:0:-1]]
            if goals:
                break
    return found


def solve_stretch(codes: str) -> list[dict]:
    """The lightest edits of a stretch for each role before it and after it."""
    gap = _gap()
    steps = [gap]
    for i in range(0, len(codes), 2):
        steps += [_turn(codes[i : i + 2]), gap]
    return [
        {"before": before, "last": last, "cost": cost, "audit": audit}
        for before in NEXT for last, (cost, audit, _) in lightest(steps, before).items()
    ]


def edits_of(codes: str, audit: str, last: str) -> list[str]:
    """What each turn of a stretch becomes: ``K`` itself, ``u`` or ``a`` itself in that role, ``U`` or ``A`` a new empty turn.

    New turns stand with the turn after them, and at the end of a stretch with the last one.
    """
    edits, waiting, read = [], "", 0
    for letter in audit:
        initial = codes[2 * read : 2 * read + 1]
        if letter in "IR":
            last = "a" if last == "u" else "u"
        elif letter == "K":
            last = initial
        waiting += {"I": last.upper(), "R": last, "K": "K", "D": ""}[letter]
        if letter != "I":
            edits.append(waiting)
            waiting, read = "", read + 1
    edits[-1] += waiting
    return edits


def join_stretches(stretches: list[dict]) -> dict:
    """The lightest repair of a conversation from its solved stretches, in order."""
    steps = []
    for s in stretches:
        step = {}
        for way in s["solved"]:
            step.setdefault(way["before"], []).append((way["cost"], way["audit"], way["last"]))
        steps.append(step)
    ((last, (cost, audit, between)),) = lightest(steps, "", SOUND).items()
    edits = []
    for s, before, after in zip(stretches, between, [*between[1:], last]):
        own = next(w["audit"] for w in s["solved"] if (w["before"], w["last"]) == (before, after))
        edits.append({"stretch": s["stretch"], "edits": edits_of(s["codes"], own, before)})
    return {"cost": cost, "audit": audit, "stretches": edits}


def _each(function, result: pa.DataType):
    """A function of single values that works on Arrow arrays; equal texts are worked out once."""

    def run(values: pa.Array) -> pa.Array:
        if pa.types.is_string(values.type):
            found = values.dictionary_encode()
            return pa.array(map(function, found.dictionary.to_pylist()), result).take(found.indices)
        return pa.array(map(function, values.to_pylist()), result)

    return run


# ---------------------------------------------------------------- conversations


def examined(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its first fault: ``blank``, ``duplicate`` or ``truncated``, or null.

    Columns: conv_id, turn, role, text, fault, position (rising within a
    conversation) and stretch.  A long conversation is spread over many tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    own = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(100)), F.xxhash64("text")]
    ordered = own.orderBy(*order, F.monotonically_increasing_id()).withColumn("position", F.monotonically_increasing_id())
    ordered = saved(ordered.withColumn("words", F.sha2(F.concat_ws("\n", "role", "text"), 256)), "conversation-turns")
    first = ordered.groupBy("conv_id", "words").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("copies"))
    first = saved(first.where("copies > 1").drop("copies"), "conversation-repeats")
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(end == "", "blank").when(F.col("position") > F.col("first"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    )
    return ordered.join(first, ["conv_id", "words"], "left").select(
        "conv_id", "turn", "role", "text", fault.alias("fault"), "position",
        F.shiftright("position", STRETCH_BITS).alias("stretch"),
    )


def solved(turns: DataFrame) -> DataFrame:
    """For each conversation of ``examined`` turns: its faults, the cost and audit of its repair, and each stretch's edits.

    ``gaps`` counts the turn numbers missing between the first and the last
    one, ``illegal`` the neighbours whose roles cannot follow one another.
    """
    initial = F.left("role", F.lit(1))
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", "~").otherwise("=")
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), mark)
    stretches = turns.groupBy("conv_id", "stretch").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", code.alias("code")))), lambda t: t.code), "").alias("codes"),
    )
    solve = F.arrow_udf(_each(solve_stretch, _SOLVED), SOLVED)
    join = F.arrow_udf(_each(join_stretches, _REPAIR), REPAIR)
    before = F.lag(F.substring("codes", -2, 2), 1, "").over(Window.partitionBy("conv_id").orderBy("stretch"))
    roles = F.regexp_replace(F.concat(before, "codes"), "[-~=]", "")
    pairs = F.transform(F.sequence(F.lit(1), F.length(roles)), lambda i: F.substring(roles, i, F.lit(2)))
    wrong = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
    repairs = stretches.select("conv_id", "stretch", "codes", solve("codes").alias("solved"), wrong.alias("illegal")).groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        join(F.array_sort(F.collect_list(F.struct("stretch", "codes", "solved")))).alias("repair"),
    )
    faults = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
    )
    return faults.join(repairs, "conv_id").select(*faults.columns, "illegal", "repair.*")


def repaired(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: (conv_id, position, place, role, text); ``position`` and ``place`` give their order."""
    stretch = repairs.select("conv_id", F.explode("stretches").alias("s")).select("conv_id", "s.*")
    starts = turns.groupBy("conv_id", "stretch").agg(F.min("position").alias("start"))
    edits = saved(stretch.join(starts, ["conv_id", "stretch"]), "conversation-edits")
    own = F.get("edits", (F.col("position") - F.col("start")).cast("int"))
    edited = turns.join(edits, ["conv_id", "stretch"]).select(
        "conv_id", "position", "role", "text", F.posexplode(F.split(own, "")).alias("place", "edit")
    )
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    return edited.where("edit != ''").select(
        "conv_id", "position", "place", role.alias("role"), F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text")).alias("text")
    )


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line feeds: (conv_id, repaired_sha256).

    The turns stream through the hash one after another, so that no task holds a whole conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "repaired_sha256"]
        current, digest, kind = None, None, None
        for batch in batches:
            done = []
            kind = batch.schema.field("conv_id").type
            for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                line = f"{role}:{text}".encode()
                if conversation == current:
                    digest.update(b"\n" + line)
                    continue
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, sha256(line)
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position", "place").select("conv_id", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation with a turn: faults, cost and audit of its repair, and the repaired text's digest."""
    checked = examined(turns)
    repairs = saved(solved(checked), "conversation-repairs")
    result = repairs.drop("stretches").join(digests(repaired(checked, repairs)), "conv_id", "left")
    return result.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
