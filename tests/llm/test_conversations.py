"""Conversation repair against trying all edits, on made-up turns."""

from __future__ import annotations

import random
import re
from itertools import product

from shopledger.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, turns string, cost int, signature string"


def try_all_edits(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest edits of up to two inserted turns in a row, the least in the alphabet of equally cheap ones."""
    best = None
    for inserted in product(["", "u", "a", "ua", "au"], repeat=len(turns) + 1):
        for edits in product("DKua", repeat=len(turns)):
            cost, audit, rest, seen = 0, "", [], set()
            for at, new in enumerate(inserted):
                for initial in new:
                    cost, audit = cost + 3, audit + "I"
                    rest.append(({"u": "user", "a": "assistant"}[initial], ""))
                if at == len(turns):
                    continue
                (role, text), edit = turns[at], edits[at]
                unusable = not text.strip() or (role, text) in seen
                seen.add((role, text))
                if edit == "D":
                    cost, audit = cost + 4, audit + "D"
                    continue
                if unusable:
                    break
                cost += 3 * (text.strip()[-1] not in ".!?") + 3 * (edit != "K")
                audit += "K" if edit == "K" else "R"
                rest.append(({"u": "user", "a": "assistant"}.get(edit, role), text))
            else:
                found = cost, audit, rest
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in rest)):
                    best = min(best or found, found)
    return best


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    random_ = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool"], ["Yes.", "No!", "Why? ", "cut off", " \t"]
    return {i: [(random_.choice(roles[:random_.randint(2, 4)]), random_.choice(texts)) for _ in range(i % 4)]
            for i in range(1, 40) if i % 4}


def test_repairs_are_the_cheapest_edits(spark):
    conversations = made_up_conversations()
    rows = [(conv_id, turn, role, text, "clash", 9, "clash") for conv_id, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        row = found[conv_id]
        assert (row.cost, row.audit, [tuple(turn) for turn in row.repaired]) == try_all_edits(turns)


def test_faults_nulls_and_long_conversations(spark):
    long = [(3, at, "user" if at % 2 == 0 else "assistant", f"Turn {at}.", None, None, None) for at in range(5000)]
    rows = [(1, 5, "user", "Hello.", None, None, None), (1, 5, "user", "Hello.", None, None, None),
            (1, 9, "assistant", None, None, None, None), (1, None, None, "Odd.", None, None, None),
            (2, None, "user", "no end", None, None, None), (None, 1, "system", "Rules.", None, None, None), *long]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = found[1]
    # In order: no number, two equal turns, and one without text.
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (3, 1, 1, 0, 2)
    assert (first.cost, first.audit) == (14, "RRDD")
    assert [tuple(turn) for turn in first.repaired] == [("user", "Odd."), ("assistant", "Hello.")]
    assert (found[2].gaps, found[2].truncated, found[2].cost, found[2].audit, found[2].repaired) == (0, 1, 4, "D", [])
    assert found[None].audit == "D"
    assert (found[3].cost, found[3].audit, len(found[3].repaired)) == (0, "K" * 5000, 5000)
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
