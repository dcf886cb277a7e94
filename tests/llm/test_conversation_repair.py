import random
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import conversation_repair as R

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string"


def cheapest(turns):
    """Every sequence of edits tried: the least (cost, audit) and the repaired turns."""
    best = None
    grammars = [[], *([*s, *["user", "assistant"] * n] for s in ([], ["s"]) for n in range(1, len(turns) + 2))]
    for roles in grammars:
        ways = {(0, 0): (0, "", ())}
        for i, j in product(range(len(turns) + 1), range(len(roles) + 1)):
            options = []
            if j and roles[j - 1] != "s" and (i, j - 1) in ways:
                cost, audit, kept = ways[i, j - 1]
                options.append((cost + 2, audit + "I", (*kept, (roles[j - 1], ""))))
            if i and (i - 1, j) in ways:
                cost, audit, kept = ways[i - 1, j]
                options.append((cost + 3, audit + "D", kept))
            if i and j and (i - 1, j - 1) in ways and turns[i - 1][2] not in ("blank", "duplicate"):
                cost, audit, kept = ways[i - 1, j - 1]
                role, text, fault = turns[i - 1]
                cost += fault == "truncated"
                if role[:1] == roles[j - 1][0]:
                    options.append((cost, audit + "K", (*kept, (role, text))))
                if roles[j - 1] != "s":
                    options.append((cost + 2, audit + "R", (*kept, (roles[j - 1], text))))
            if options:
                ways[i, j] = min(options)
        if (len(turns), len(roles)) in ways:
            found = ways[len(turns), len(roles)]
            best = found if best is None or found < best else best
    return best


def expected(rows):
    """A conversation's report, worked out turn by turn."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x, _ in rows))
    turns, seen = [], set()
    for _, _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for known, t, *_ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, kept = cheapest(turns)
    faults = [f for *_, f in turns]
    text = "\n".join(f"{r}:{t}" for r, t in kept)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("bits", [8, 1])
def test_repairs_equal_all_edits_tried(spark, monkeypatch, bits):
    # made-up turns with every fault, ties, nulls and long texts; stretches of two turns are joined like those of a long conversation
    monkeypatch.setattr(R, "STRETCH_BITS", bits)
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Why?", "Because.", "It broke off", "", " \t", None, "Wörter. ", "x" * 5000 + "!"]
    rows = [
        (c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice([*texts, f"No. {i}.", f"No. {i}."]), "own")
        for c in range(60) for i in range(rng.choice([1, 2, 4, 9]))
    ]
    found = R.repair_report(spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "own")], SCHEMA)).collect()
    assert len(found) == 60
    for row in found:
        assert tuple(row)[1:] == expected([r for r in rows if r[0] == row.conv_id]), row.conv_id


def test_a_long_conversation_is_dealt_into_stretches(spark):
    # made-up turns: a conversation in which every tenth answer is missing
    rows = [(1, t, "user" if t % 2 else "assistant", f"Turn {t}.", "") for t in range(1, 3001) if t % 20]
    turns = R.examined(spark.createDataFrame(rows, SCHEMA))
    assert turns.groupBy("stretch").count().agg(F.max("count")).first()[0] <= 256
    repairs = R.solved(turns)
    row = repairs.first()
    assert (row.gaps, row.illegal, row.cost) == (149, 149, 300)
    assert row.audit == ("K" * 19 + "I") * 150
    whole = R.repaired(turns, repairs).orderBy("position", "place").collect()
    assert [r.role for r in whole] == ["user", "assistant"] * 1500
    assert [r.text for r in whole if r.text] == [r[3] for r in rows]


def test_no_turns(spark):
    assert R.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
