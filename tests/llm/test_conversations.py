"""Conversation repair against a search over all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from regevents.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, lost boolean, cost string"
FOLLOW = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
FULL = {"u": "user", "a": "assistant"}


def by_search(rows):
    """The row of ``repair`` for one conversation, every way of editing kept as a string."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x)
                   for t, r, x, lost in rows if not lost))
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    seen, faults = set(), []
    for *_, role, text in rows:
        core = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    turns = [t for known, t, *_ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0

    def inserted(ways):
        out = dict(ways)
        for _ in range(3):
            for state, (cost, edits, text) in list(out.items()):
                for role in "ua":
                    if (state, role) in FOLLOW:
                        new = (cost + 5, edits + "I", [*text, FULL[role] + ":"])
                        out[role] = min(out.get(role, new), new)
        return out

    ways = {"": (0, "", [])}
    for (*_, role, text), fault in zip(rows, faults):
        after = {}
        for state, (cost, edits, lines) in inserted(ways).items():
            options = [(cost + 2, edits + "D", lines, state)]
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                if (state, role[:1]) in FOLLOW:
                    options.append((cost + more, edits + "K", [*lines, f"{role}:{text}"], role[:1]))
                options += [(cost + more + 1, edits + "R", [*lines, f"{FULL[n]}:{text}"], n) for n in "ua"
                            if n != role[:1] and (state, n) in FOLLOW]
            for *new, top in options:
                after[top] = min(after.get(top, tuple(new)), tuple(new))
        ways = after
    cost, edits, lines = min(way for state, way in inserted(ways).items() if state in ("", "a"))
    return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Well. \t", "\u0085", "Ünï."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    talks = {i: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) if draw.random() < .6 else f"{k}.",
                  draw.random() < 0.1) for k in range(draw.randint(1, 9))] for i in range(1500)}
    talks[None] = [(0, "user", "Hi.", False), (1, "assistant", "Hello.", None)]
    talks[5000] = [(0, "user", "Hi.", True)]
    talks[5001] = [(k, draw.choice(roles), f"{k}.", False) for k in range(3000)]
    rows = [(i, *row, "x") for i, talk in talks.items() for row in talk]
    draw.shuffle(rows)
    found = {r[0]: tuple(r)[1:] for r in conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        assert found[i] == by_search(talk), talk
    assert found[5000] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_without_rows(spark):
    assert conversations.repair(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conversation_table_after_damage(spark, data_root, folder):
    path = str(data_root / folder)
    talks = {}
    for r in spark.read.parquet(f"{path}/conversations.parquet").collect():
        draw = zlib.crc32(f"{' ' if r.conv_id is None else r.conv_id}:{' ' if r.turn is None else r.turn}".encode()) % 20
        text = " " if r.text is None else r.text
        text = "" if draw == 1 else re.sub("[.!?]", "", text) if draw == 2 else text
        row = (r.turn, "user" if draw == 4 else r.role, text, draw == 0)
        talks.setdefault(r.conv_id, []).extend([row] * (1 + (draw == 3)))
    found = {r.conv_id: tuple(r)[1:] for r in conversations.conversation_repairs(spark, path).collect()}
    assert found == {i: by_search(talk) for i, talk in talks.items()}
