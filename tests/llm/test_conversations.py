"""Conversation repair against trying every edit, on small invented conversations."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from quadro.llm import conversation_repair
from quadro.llm.conversation_repair import cheapest_edits, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, _said string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def every_repair(kinds: str, inserts: int) -> tuple[int, str]:
    """Cost and least audit over all edits of ``kinds``, with up to so many inserted turns at each place."""
    slots = [[(5 * n, "I" * n, r) for n in range(inserts + 1) for r in map("".join, product("ua", repeat=n))]]
    for kind in kinds:
        turn = [(2, "D", "")]
        if kind != "-":
            more = 5 * kind.isupper()
            turn += [(more, "K", kind.lower()), (1 + more, "R", "u"), (1 + more, "R", "a")]
        slots += [turn, slots[0]]
    ways = []
    for way in product(*slots):
        if re.fullmatch("(s?(ua)+)?", "".join(x[2] for x in way)):
            ways.append((sum(x[0] for x in way), "".join(x[1] for x in way)))
    return min(ways)


def test_edits_equal_the_best_of_all():
    for n in range(4):
        for kinds in map("".join, product("suaxSUA-", repeat=n)):
            assert cheapest_edits(kinds) == every_repair(kinds, 2 if n < 3 else 0), kinds
    rng = random.Random(3)
    for _ in range(150):
        kinds = "".join(rng.choices("suaUAx-", k=rng.randint(5, 7)))
        assert cheapest_edits(kinds) == every_repair(kinds, 0), kinds


@pytest.fixture(scope="module")
def rows():
    """Invented turns with faults of every kind, repeated numbers and null columns."""
    rng = random.Random(7)
    texts = ["Hi.", "Why?", "cut off", "", " \t", "Yes!", None, "é. \n"]
    out = []
    for conv in range(80):
        for turn in range(rng.randint(1, 14)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            number = rng.choice([turn, turn, turn, turn + 1, None])
            out.append((conv if conv else None, number, role, rng.choice(texts) if rng.random() < 0.5 else f"{conv} {turn}.", "clash", "clash"))
    return out


def expected(turns: list[tuple]) -> dict:
    """The same result by plain steps over one conversation's sorted turns."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    counts, kinds, seen = dict.fromkeys(("blank", "duplicate", "truncated"), 0), "", set()
    for _, role, text in turns:
        letter = role[:1] if role[:1] in tuple("sua") else "x"
        fault = None
        if not re.search(r"[^\x20\x09-\x0D]", text):
            fault, letter = "blank", "-"
        elif (role, text) in seen:
            fault, letter = "duplicate", "-"
        elif re.findall(r"[^\x20\x09-\x0D]", text)[-1] not in ".!?":
            fault, letter = "truncated", letter.upper()
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        kinds += letter
    cost, audit = cheapest_edits(kinds)
    kept, last = [], ""
    for (_, role, text), edit in zip(turns, audit, strict=True):
        if edit == "R":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            kept.append(f"{role}:{text}")
            last = role[0]
    numbers = [t for t, _, _ in turns if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, **counts, "illegal": illegal,
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(kept).encode()).hexdigest(), "kept": kept,
    }


@pytest.mark.parametrize("block", [512, 3])
def test_repairs_equal_plain_steps(spark, rows, block, monkeypatch):
    want = {c: expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    if block == 3:  # long conversations go through in blocks
        got = {}
        for conv in want:
            monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
            now = conversation_repair._Conversation(conv)
            turns = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows if c == conv]
            seen = set()
            for turn in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode())):
                now.add(*turn, turn[1:] in seen)
                seen.add(turn[1:])
            got[conv] = now.repaired()
    else:
        turns = spark.createDataFrame(rows, SCHEMA)
        got = {r["conv_id"]: r.asDict() for r in repair_conversations(turns).collect()}
        stand: dict = {}
        for r in repaired_turns(turns).orderBy("conv_id", "place").collect():
            stand.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
        assert stand == {c: w["kept"] for c, w in want.items() if w["kept"]}
    assert got == {c: {"conv_id": c} | {k: v for k, v in w.items() if k != "kept"} for c, w in want.items()}


def test_lost_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "", ""), (2, 0, "user", "Hi.", "", ""), (2, 1, "assistant", "Yes.", "", "")], SCHEMA)
    none, whole = sorted(repair_conversations(turns, turns["conv_id"] == 1).collect())
    assert none == (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert (whole["cost"], whole["audit"]) == (0, "KK")
    assert repair_conversations(turns.limit(0)).collect() == []
    assert repaired_turns(turns.limit(0)).collect() == []
