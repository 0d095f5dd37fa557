"""Conversation repair against trying all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np

from sitrep.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
WHOLE = re.compile("(s?(ua)+)?")


def try_all(marks: list[str]) -> tuple[int, str]:
    """The cheapest edits by a search over all texts of roles, without tables."""
    short = lambda roles: roles if len(roles) < 2 else ("s" if roles == "s" else "x" + roles[-1])
    state = {"": (0, "")}
    allowed = lambda roles, new: re.fullmatch("s|s?(ua)*u|s?(ua)+", {"": "", "s": "s", "u": "u", "xu": "u", "xa": "ua"}[roles] + new)

    def add(into, roles, cost, letters):
        if roles not in into or (cost, letters) < into[roles]:
            into[roles] = cost, letters

    def insert(state):
        for _ in range(4):
            for roles, (cost, letters) in list(state.items()):
                for new in "ua":
                    if allowed(roles, new):
                        add(state, short(roles + new) if roles else new, cost + 2, letters + "I")
        return state

    state = insert(state)
    for mark in marks:
        after: dict[str, tuple[int, str]] = {}
        for roles, (cost, letters) in state.items():
            add(after, roles, cost + 3, letters + "D")
            if mark != "-":
                cut = mark.endswith("!")
                for new in {mark[0], "u", "a"} - {"?"}:
                    if allowed(roles, new):
                        kept = new == mark[0]
                        add(after, short(roles + new) if roles else new, cost + cut + (0 if kept else 2), letters + ("K" if kept else "R"))
        state = insert(after)
    return min(v for roles, v in state.items() if roles in ("", "xa"))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(4)
    cases = [list(c) for n in range(4) for c in product(turn_repair.MARKS, repeat=n)]
    cases += [rng.choices(turn_repair.MARKS, k=rng.randint(4, 14)) for _ in range(1500)]
    for marks in cases:
        numbers = np.array([turn_repair.MARKS.index(m) for m in marks], np.int64)
        assert turn_repair.cheapest_edits(numbers) == try_all(marks), marks


def conversation(rng: random.Random) -> list[tuple]:
    texts = ["Hi.", "Hi.", "cut off", "", " \n", "Why?", "so\x85", "Oui !  ", "x" * 3000 + "."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    return [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice([*texts, None])) for _ in range(rng.randint(1, 9))]


def expected_report(turns: list[tuple]) -> tuple:
    """Faults, cost and digest of turns in their final order."""
    seen, marks, faults = set(), [], [0, 0, 0]
    for _, role, text in turns:
        body = (text or "").rstrip(" \t\n\x0b\x0c\r")
        fault = 0 if not body else 1 if (role or "", text) in seen else 2 if body[-1] not in ".!?" else None
        seen.add((role or "", text))
        if fault is not None:
            faults[fault] += 1
        initial = (role or "?")[0]
        marks.append("-" if fault in (0, 1) else (initial if initial in "sua" else "?") + "!" * (fault == 2))
    initials = [(role or "")[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t, _, _ in turns if t is not None}
    cost, audit = try_all(marks)
    lines, rest, last = [], iter(turns), ""
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(rest)[1:]
        if letter in "IR":
            role = "assistant" if last == "u" else "user"
        if letter != "D":
            lines.append(f"{role}:{text or ''}")
            last = role[0]
    assert WHOLE.fullmatch("".join(line[0] for line in lines))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports_as_by_hand(spark):
    rng = random.Random(9)
    made = {i: conversation(rng) for i in range(150)}
    made[150] = [(i, "user" if i % 2 else "assistant", f"turn {i}.") for i in range(3001)]
    rows = [(i, *turn, "own") for i, turns in made.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    hashes = {(r.role, r.text): r.h for r in turns.selectExpr("coalesce(role, '') role", "coalesce(text, '') text", "xxhash64(coalesce(role, ''), coalesce(text, '')) h").distinct().collect()}
    order = lambda t: (t[0] is not None, t[0] or 0, hashes[t[1] or "", t[2] or ""])
    named = spark.createDataFrame([(3,), (999,), (999,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_reports(turns, named).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got.pop(999) == empty
    assert got == {i: expected_report(sorted(turns, key=order)) for i, turns in made.items()}
    repaired: dict[int, list] = {}
    for r in sorted(turn_repair.repaired_turns(turns).collect()):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in repaired.items()} == {i: r[-1] for i, r in got.items() if r[-1] != empty[-1]}


def test_no_turns_no_reports(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_reports(none).count() == turn_repair.repaired_turns(none).count() == 0
    assert turn_repair.repair_reports(spark.createDataFrame([(None, None, None, None, None)], SCHEMA)).first()[1:4] == (0, 1, 0)
