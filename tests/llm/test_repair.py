"""Conversation repair against a search over all edits (all turns are made up)."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from lessonbook.llm import jobs, repair


def plain_repair(turns):
    """(cost, audit, repaired turns) of the best of all edits, found by trying them."""
    best = None
    for edits in itertools.product("KRD", repeat=len(turns)):
        # Up to two insertions in every gap are enough to complete any order of roles.
        for inserted in itertools.product(range(3), repeat=len(turns) + 1):
            for roles in itertools.product(("user", "assistant"), repeat=sum(inserted) + edits.count("R")):
                names, cost, audit, left = iter(roles), 0, "", []
                for k, more in enumerate(inserted):
                    audit += "I" * more
                    cost += 2 * more
                    left += [(next(names), "") for _ in range(more)]
                    if k == len(turns):
                        break
                    role, text, fault = turns[k]
                    audit += edits[k]
                    cost += {"K": 0, "R": 2, "D": 3}[edits[k]] + (edits[k] != "D" and fault == "truncated")
                    if edits[k] != "D" and fault in ("blank", "duplicate"):
                        cost += 1000
                    if edits[k] != "D":
                        left.append((role if edits[k] == "K" else next(names), text))
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in left)):
                    best = min(best or (cost, audit, left), (cost, audit, left))
    return best


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        core = text.rstrip(" \t\n\x0b\f\r")
        found.append("blank" if not core else "duplicate" if (role, text) in seen else None if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def conversations(many, longest):
    draw = random.Random(5)
    texts = ["", " \n", "Yes.", "No! ", "and then", "Why?", "more."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [[(draw.choice(roles), draw.choice(texts) + str(draw.choice(["", " ", k])).replace("0", "."))
             for k in range(draw.randint(1, longest))] for _ in range(many)]


def test_the_cheapest_edits_are_found(spark):
    known = conversations(60, 3)
    turns = spark.createDataFrame([(c, k, *turn, 1) for c, rows in enumerate(known) for k, turn in enumerate(rows)],
                                  "conv_id long, turn long, role string, text string, cost int")
    found = {r["conv_id"]: r for r in jobs.conversation_repairs(turns.repartition(5)).collect()}
    assert len(found) == len(known)
    for c, rows in enumerate(known):
        own = faults(rows)
        cost, audit, left = plain_repair([(*turn, fault) for turn, fault in zip(rows, own)])
        assert (found[c]["cost"], found[c]["audit"]) == (cost, audit), rows
        assert found[c]["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        assert [found[c][f] for f in repair.FAULTS] == [own.count(f) for f in repair.FAULTS]
        assert found[c]["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("turns_at_once", [1, 2, 3, 4096])
def test_a_conversation_may_be_cut_anywhere(turns_at_once):
    for rows in conversations(40, 30):
        spans = [repair.turn_span(None if k % 7 == 3 else k // 2, role, fault)
                 for k, ((role, _), fault) in enumerate(zip(rows, faults(rows)))]
        parts = [repair.join_spans(part) for part in itertools.batched(spans, turns_at_once)]
        left = spans[0]
        for span in spans[1:]:
            left = repair.join_spans([left, span])
        assert repair.report(repair.unpack(repair.pack(p)) for p in parts) == repair.report([left])


def test_nulls_gaps_and_long_conversations(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, "assistant", "Oh."), (1, 5, None, "x."), (1, 9, "user", None), (None, 1, "user", "Q?"),
            (None, 2, "assistant", "A.")] + [(2, k, "ua"[k % 2] + "x", f"{k}.") for k in range(10_001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in jobs.conversation_repairs(turns).collect()}
    assert (found[1]["gaps"], found[1]["blank"], found[1]["cost"]) == (3, 1, 6)
    assert (found[None]["audit"], found[None]["gaps"]) == ("KK", 0)
    assert found[2]["audit"] == "K" * 10_001 + "I"
    kept = repair.repair_conversations(turns, repair.audit_conversations(turns)).where("conv_id = 1").orderBy("place")
    assert sorted(r["text"] for r in kept.collect()) == ["Hi.", "Oh."]
    assert jobs.conversation_repairs(turns.where(F.lit(False))).count() == 0
