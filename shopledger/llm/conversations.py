"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A conversation's signature has one letter for each turn: who speaks and what is wrong.
All distinct signatures form one automaton, built from the end, in which equal endings are
the same node.  What the rest of a conversation costs to repair, and the first edit, is
worked out once for every node and state of the grammar, however many conversations end so.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.skew import frequent_keys, join_dealt
from shopledger.llm.storage import stored

BLANKS = " \t\n\v\f\r"

# A turn that must go; a capital letter stands for a turn that is cut off.
UNUSABLE = "-"

# Grammar states: nothing said yet, after the system turn, after a user turn, after an
# assistant turn.  For every state, whose turn leads to which state.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
NEVER = 1 << 60

Node = tuple[tuple[int, str], ...]


def _with_inserts(options: list[tuple[int, str]]) -> Node:
    """The cheapest edit of every state, if a turn can also be put in first."""
    first = min(options[2], (options[3][0] + INSERT, "I"))
    return tuple(first if state == 2 else min(option, (first[0] + INSERT, "I")) for state, option in enumerate(options))


END = _with_inserts([(0, "") if state in COMPLETE else (NEVER, "") for state in range(4)])


def suffix_node(letter: str, rest: Node) -> Node:
    """For every grammar state, what it costs to repair ``letter`` and all behind it, and the first edit.

    Each edit has a letter of its own, so the least letter among equally cheap ones begins
    the least list of edits.
    """
    options = []
    for state, following in enumerate(NEXT):
        edits = [(DELETE + rest[state][0], "D")]
        if letter != UNUSABLE:
            extra = CUT_OFF if letter.isupper() else 0
            if letter.lower() in following:
                edits.append((extra + rest[following[letter.lower()]][0], "K"))
            edits.append((extra + REROLE + rest[3 if state == 2 else 2][0], "R"))
        options.append(min(edits))
    return _with_inserts(options)


def repair_plans(endings: Iterator[str]) -> Iterator[tuple[str, int, str, list[dict]]]:
    """``signature, cost, audit, plan`` for signatures that are given backwards and in order.

    The order brings equal endings together, so only the path of the current signature is held.
    ``audit`` has the initials of the edits Delete, Insert, Keep and Rerole.  ``plan`` lists the
    turns that the repaired conversation has: the place of the old turn, none for a new one,
    and the new role, none for a kept one.
    """
    path, last = [END], ""
    for ending in endings:
        del path[len(commonprefix([last, ending])) + 1:]
        for letter in ending[len(path) - 1:]:
            path.append(suffix_node(letter, path[-1]))
        last = ending
        left, state, audit, plan = len(ending), 0, [], []
        while edit := path[left][state][1]:
            audit.append(edit)
            at = None if edit == "I" else len(ending) - left
            if edit == "K":
                state = NEXT[state][ending[left - 1].lower()]
                plan.append({"at": at, "role": None})
            elif edit != "D":
                plan.append({"at": at, "role": "assistant" if state == 2 else "user"})
                state = 3 if state == 2 else 2
            left -= edit != "I"
        yield ending[::-1], path[-1][0][0], "".join(audit), plan


def signature(roles: list[str], texts: list[str]) -> tuple[str, int, int, int, int]:
    """A conversation's signature and its blank, duplicate, cut off and wrongly ordered turns."""
    seen, letters, counts = set(), [], [0, 0, 0]
    initials = [role[:1] for role in roles]
    for initial, role, text in zip(initials, roles, texts):
        words = text.rstrip(BLANKS)
        faults = (not words, (role, text) in seen, words[-1:] not in (".", "!", "?"))
        seen.add((role, text))
        letter = initial if initial in ("s", "u", "a") else "x"
        if True in faults:
            counts[faults.index(True)] += 1
            letter = UNUSABLE if faults[0] or faults[1] else letter.upper()
        letters.append(letter)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return "".join(letters), *counts, illegal


def _signed(conversations: DataFrame) -> DataFrame:
    """``conversations`` (``conv_id, turns``) with their signatures and faults."""
    names = ["signature", "blank", "duplicate", "truncated", "illegal"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["turns"]
            turns, ends = lists.flatten(), lists.value_lengths().to_numpy().cumsum()
            roles, texts = turns.field("role").to_pylist(), turns.field("text").to_pylist()
            found = [signature(roles[a:b], texts[a:b]) for a, b in zip([0, *ends], ends)]
            columns = [pa.array(column) for column in zip(*found)] if found else [pa.array([], pa.string())] + [
                pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in conversations.schema)
    return conversations.mapInArrow(
        sign, f"{columns}, signature string, blank long, duplicate long, truncated long, illegal long")


def _plans(signatures: DataFrame) -> DataFrame:
    """``repair_plans`` of all distinct signatures, in ranges of equal endings."""
    names = ["signature", "cost", "audit", "plan"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = repair_plans(ending for batch in batches for ending in batch["ending"].to_pylist())
        kinds = [pa.string(), pa.int64(), pa.string(), pa.list_(pa.struct({"at": pa.int32(), "role": pa.string()}))]
        while rows := list(islice(made, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    endings = signatures.select(F.reverse("signature").alias("ending"))
    return endings.repartitionByRange("ending").sortWithinPartitions("ending").mapInArrow(
        plan, "signature string, cost long, audit string, plan array<struct<at:int,role:string>>")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair conversations (``conv_id, turn, role, text``) with the cheapest edits.

    A repaired conversation is empty, or has user and assistant turns in alternation, from a
    user to an assistant, after a system turn at most.  Its turns neither are blank nor repeat
    role and text of an earlier one.  Deleting a turn costs 4; giving it another role, putting
    in an empty one and leaving one without final punctuation cost 3 each.

    Returns one row for each ``conv_id``: ``gaps`` (numbers missing between the first and last
    turn), the turns that are ``blank``, ``duplicate`` or ``truncated`` (the first that holds),
    ``illegal`` (neighbours that may not follow each other), ``cost``, ``audit`` (the edits'
    initials; of equally cheap ones the first in the alphabet) and ``repaired``, the ``role``
    and ``text`` of the turns.  Turns are ordered by number, nulls first, then role and text.
    Null roles and texts count as one space.  Other columns are ignored; rows without
    ``conv_id`` form one conversation.  A conversation is one row, so it must fit in memory.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    missing = F.array_max("numbers") - F.array_min("numbers") + 1 - F.size("numbers")
    signed = stored(_signed(grouped).withColumn("numbers", numbers).withColumn(
        "gaps", F.coalesce(missing, F.lit(0)).cast("long")).drop("numbers"), "signed-conversations")
    counts = stored(signed.groupBy("signature").agg(F.count("*").alias("times")), "signatures")
    n_rows = signed.count()
    planned = join_dealt(signed, _plans(counts), "signature", "conv_id",
                         frequent_keys(counts, "signature", "times", n_rows), "inner")
    repaired = F.transform("plan", lambda step: F.struct(
        F.coalesce(step["role"], F.get("turns", step["at"])["role"]).alias("role"),
        F.coalesce(F.get("turns", step["at"])["text"], F.lit("")).alias("text")))
    return planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                          repaired.alias("repaired"))
