"""Conversations whose turns are broken, repaired with the cheapest edits.

A repaired conversation alternates user and assistant turns, ends with an assistant's and may open with a system
turn. The cheapest edits follow from a cost for each of the four places a conversation can be
in: at the start, after the system turn, after a user's, after an assistant's. Turns are taken ``BLOCK``
at a time: the costs before any block, for any costs after it, are tabled once (the Four Russians'
method), so a conversation costs one lookup a block. Costs are stored less their smallest, which
leaves few different ones. The edits are then read off from the front, each block's inner costs
being worked out backward, and always by the first letter that keeps the total at its least.

One task reads a conversation in order, since its digest runs over all its turns. It passes twice:
first its turns' marks alone, a few bytes each, then their texts one by one. So the task's memory
does not grow with the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4
SPACES = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which place a turn of each role leads to, from each place it may follow.
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The place after a user's or assistant's turn that is added or given a new role: only one fits each place.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: What the edits can see of a turn: its role's initial and whether it is cut off; ``-`` must go.
MARKS = ["-", *(role + cut for role in "sua?" for cut in ("", "!"))]
Costs = tuple[int, int, int, int]


def _with_insertions(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[place]]) for place, cost in enumerate(costs)]
    return tuple(costs)


#: Least cost from each place when no turn is left.
AT_END = _with_insertions([0, 99, 99, 0])


def _choices(place: int, mark: str) -> list[tuple[str, int, int]]:
    """The edits that use up a turn at ``place``: letter, cost and the place after it."""
    found = [("D", DELETE, place)]
    if mark != "-":
        cut = TRUNCATED * mark.endswith("!")
        kept = STEPS.get(mark[0], {}).get(place)
        found += [("K", cut, kept)] * (kept is not None) + [("R", REROLE + cut, NEXT[place])]
    return found


@lru_cache(None)
def _before_turn(mark: str, after: Costs) -> Costs:
    """Least cost from each place before a turn, given those after it."""
    return _with_insertions([min(cost + after[to] for _, cost, to in _choices(place, mark)) for place in range(4)])


@lru_cache(None)
def _block_table() -> tuple[dict[Costs, int], list[Costs], np.ndarray, np.ndarray]:
    """For every normalised costs and block of marks: the costs before the block and what was taken off them.

    Starts from ``AT_END`` and follows single turns until no new costs turn up, then joins them to blocks.
    """
    numbers, found, steps = {AT_END: 0}, [AT_END], []
    for after in found:
        row = []
        for mark in MARKS:
            costs = _before_turn(mark, after)
            least = min(costs)
            costs = tuple(c - least for c in costs)
            if costs not in numbers:
                numbers[costs] = len(found)
                found.append(costs)
            row.append((numbers[costs], least))
        steps.append(row)
    steps = np.array(steps)
    ids, totals = np.arange(len(found))[:, None], np.zeros((len(found), 1), np.int64)
    for _ in range(BLOCK):  # each turn in front of the ones before: its mark varies slowest
        ids, totals = (np.moveaxis(steps[ids][..., k] + k * totals[..., None], -1, 1).reshape(len(found), -1) for k in (0, 1))
    return numbers, found, ids, totals


@lru_cache(200_000)
def _edit_block(place: int, marks: tuple[int, ...], after: Costs) -> tuple[str, int]:
    """The cheapest edits of some turns, of equal ones the first in ASCII order, and the place they lead to."""
    costs = [after]
    for mark in reversed(marks):
        costs.append(_before_turn(MARKS[mark], costs[-1]))
    letters = ""
    for mark in marks:
        here, then = costs.pop(), costs[-1]
        while True:
            edits = [(letter, to) for letter, cost, to in _choices(place, MARKS[mark]) if cost + then[to] == here[place]]
            if INSERT + here[NEXT[place]] == here[place]:
                edits.append(("I", NEXT[place]))
            letter, place = min(edits)
            letters += letter
            if letter != "I":
                break
    return letters, place


def cheapest_edits(marks: np.ndarray) -> tuple[int, str]:
    """Cost and letters (``K``\\ eep, ``R``\\ erole, ``D``\\ elete, ``I``\\ nsert) of the cheapest repair.

    ``marks`` are numbers in ``MARKS``. Of equally cheap repairs the one whose letters come first in ASCII order counts.
    """
    numbers, found, ids, totals = _block_table()
    n = len(marks) // BLOCK * BLOCK
    tail = tuple(marks[n:].tolist())
    after = AT_END
    for mark in reversed(tail):
        after = _before_turn(MARKS[mark], after)
    cost = min(after)
    state = numbers[tuple(c - cost for c in after)]
    codes = marks[:n].reshape(-1, BLOCK) @ len(MARKS) ** np.arange(BLOCK - 1, -1, -1)
    behind = []
    for code in codes[::-1].tolist():
        behind.append(state)
        cost, state = cost + int(totals[state, code]), int(ids[state, code])
    cost += found[state][START]
    letters, place = [], START
    for block, state in zip(marks[:n].reshape(-1, BLOCK).tolist(), reversed(behind)):
        edits, place = _edit_block(place, tuple(block), found[state])
        letters.append(edits)
    edits, place = _edit_block(place, tail, AT_END)
    return cost, "".join([*letters, edits, "I" * (AT_END[place] // INSERT)])


REPORT = [("gaps", "long"), ("blank", "long"), ("duplicate", "long"), ("truncated", "long"), ("illegal", "long"), ("cost", "long"), ("audit", "string")]
TURN = [("position", "long"), ("role", "string"), ("text", "string")]


class _Conversation:
    """One conversation on its way through a task: first marks, then texts."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.report = None

    def add_marks(self, rows: pa.RecordBatch) -> None:
        column = lambda name: rows.column(name).to_numpy(zero_copy_only=False)
        self.parts.append((column("initial"), column("last"), column("same"), rows.column("turn").cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)))

    def judge(self) -> tuple:
        """Count the faults and find the edits."""
        initial, last, same, turn = (np.concatenate(c) for c in zip(*self.parts)) if self.parts else [np.empty(0, object)] * 2 + [np.empty(0)] * 2
        self.parts = []
        blank = last == ""
        duplicate = np.ones(len(same), bool)
        duplicate[np.unique(same, return_index=True)[1]] = False
        duplicate &= ~blank
        truncated = ~blank & ~duplicate & ~np.isin(last, [".", "!", "?"])
        role = np.select([initial == "s", initial == "u", initial == "a"], [0, 1, 2], 3)
        marks = np.where(blank | duplicate, 0, 1 + 2 * role + truncated)
        legal = np.isin(3 * role[:-1] + role[1:], [1, 5, 7]) & (role[:-1] < 3) & (role[1:] < 3)
        turn = np.unique(turn[~np.isnan(turn)])
        gaps = int(turn[-1] - turn[0]) + 1 - len(turn) if len(turn) else 0
        cost, self.letters = cheapest_edits(marks) if len(marks) else (0, "")
        faults = (int(f.sum()) for f in (blank, duplicate, truncated, ~legal))
        self.report = (gaps, *faults, cost, self.letters)
        self.at, self.place, self.written, self.digest = 0, START, 0, hashlib.sha256()
        return self.report

    def _write(self, role: str, text: str) -> tuple[int, str, str]:
        self.digest.update(("\n" * (self.written > 0) + role + ":" + text).encode())
        self.written += 1
        return self.written - 1, role, text

    def insertions(self) -> Iterator[tuple[int, str, str]]:
        """The turns added before the next one."""
        while self.letters[self.at : self.at + 1] == "I":
            self.at, self.place = self.at + 1, NEXT[self.place]
            yield self._write(ROLE[self.place], "")

    def edit(self, role: str, text: str) -> Iterator[tuple[int, str, str]]:
        """What becomes of the next turn, after those added before it."""
        yield from self.insertions()
        letter, self.at = self.letters[self.at], self.at + 1
        if letter == "K":
            self.place = STEPS[role[:1]][self.place]
            yield self._write(role, text)
        elif letter == "R":
            self.place = NEXT[self.place]
            yield self._write(ROLE[self.place], text)


def _repair(turns: DataFrame, conversations: DataFrame | None, id_col: str, reports: bool) -> DataFrame:
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("same", F.xxhash64("role", "text"))
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    none = F.lit(None).cast("string")
    marks = rows.select("conv_id", F.lit(1).alias("pass"), "turn", "same", F.left("role", F.lit(1)).alias("initial"), last.alias("last"), none.alias("role"), none.alias("text"))
    texts = rows.select("conv_id", F.lit(2).alias("pass"), "turn", "same", none.alias("initial"), none.alias("last"), "role", "text")
    both = marks.unionByName(texts)
    if conversations is not None:
        named = conversations.select(F.col(id_col).alias("conv_id"), F.lit(0).alias("pass")).distinct()
        both = named.unionByName(both, allowMissingColumns=True).select(both.columns)
    fields = [*REPORT, ("repaired_sha256", "string")] if reports else TURN
    id_type = turns.schema[id_col].dataType.simpleString()
    schema = f"conv_id {id_type}, " + ", ".join(f"{name} {kind}" for name, kind in fields)
    arrow = {"long": pa.int64(), "string": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, made = None, None, []

        def batch_of(ids: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*made)) or [[]] * (1 + len(fields))
            types = [ids, *[arrow[kind] for _, kind in fields]]
            made.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *[n for n, _ in fields]])

        def finish() -> None:
            if conversation is not None:
                if conversation.report is None:
                    conversation.judge()
                rest = [(current[0], *turn) for turn in conversation.insertions()]
                made.extend([(current[0], *conversation.report, conversation.digest.hexdigest())] if reports else rest)

        kind = None
        for batch in batches:
            kind, ids, passes = batch.column("conv_id").type, batch.column("conv_id").to_pylist(), batch.column("pass").to_numpy()
            cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1] or passes[i] != passes[i - 1]), len(ids)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if conversation is None or (ids[start],) != current:
                    finish()
                    current, conversation = (ids[start],), _Conversation()
                part = batch.slice(start, end - start)
                if passes[start] == 1:
                    conversation.add_marks(part)
                elif passes[start] == 2:
                    if conversation.report is None:
                        conversation.judge()
                    for role, text in zip(part.column("role"), part.column("text")):
                        edited = list(conversation.edit(role.as_py(), text.as_py()))
                        if not reports:
                            made.extend((current[0], *turn) for turn in edited)
            yield batch_of(kind)
        finish()
        if made:
            yield batch_of(kind)

    order = [F.col("conv_id"), F.col("pass"), F.col("turn").asc_nulls_first(), F.col("same")]
    return both.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, schema)


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, its cheapest repair and a digest of the repaired turns.

    ``turns`` has ``turn``, ``role`` and ``text``. ``gaps`` counts turn numbers missing between the first and the last.
    A turn's first fault counts: ``blank`` (only white space), ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (doesn't end with ``.``, ``!`` or ``?``). ``illegal`` counts neighbours whose roles don't follow
    each other. Keeping a turn costs nothing, a new role 2, deleting 3 and adding an empty turn 2; blank and duplicate turns
    must go, and truncated ones that stay cost 1. ``audit`` has the edits' initials, ``repaired_sha256`` the digest of the repaired
    ``role:text`` lines.

    Turns are taken by number, NULLs first, those with one number by a hash of role and text. A role
    goes by its first letter. NULL roles and texts count as empty. Turns without an id form one conversation. Ids in
    ``conversations`` that have no turns get a row of zeros and empty texts.
    """
    return _repair(turns, conversations, id_col, reports=True)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of every repaired conversation: ``conv_id, position, role, text``, by the rules of ``repair_reports``."""
    return _repair(turns, None, id_col, reports=False)
