"""Cheapest edits that turn damaged dialogues into well-formed ones.

A dialogue is well-formed when it is empty or alternates user and assistant, ends with the
assistant, and has at most one leading system turn.  Edits are letters: ``D`` delete a turn, ``I``
insert an empty one, ``K`` keep it, ``R`` give it the role that fits.

Turns of a dialogue depend on each other, so they pass through one task, in order and as a stream.
Every turn is sent twice: first a short mark without text, then, after all marks of its dialogue,
the turn.  A task holds a byte a turn and the edits, and no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, groupby
from math import inf, isqrt
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = {"u": "user", "a": "assistant"}

# Where a role's initial leads from: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
AFTER = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
WANTED = ["u", "u", "a", "u"]
DONE = (0, inf, inf, 0)
_INITIALS = " sua"
_BATCH = 8 << 20


class Edit(NamedTuple):
    letter: str
    initial: str
    cost: int


def _row_edits(code: int, state: int) -> list[tuple[Edit, int]]:
    """Edits of one turn in a state, with the state they lead to.  ``code``: fault and initial."""
    fault, initial = divmod(code, len(_INITIALS))
    edits = [(Edit(DELETE, "", DELETE_COST), state)]
    if fault in (BLANK, DUPLICATE):
        return edits
    kept = TRUNCATED_COST if fault == TRUNCATED else 0
    own, wanted = _INITIALS[initial], WANTED[state]
    if own in AFTER[state]:
        edits.append((Edit(KEEP, own, kept), AFTER[state][own]))
    return [*edits, (Edit(REROLE, wanted, REROLE_COST + kept), AFTER[state][wanted])]


_EDITS = [[_row_edits(code, state) for state in range(4)] for code in range(4 * len(_INITIALS))]


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Cheapest costs to the end per state, once turns may also be inserted first."""
    nothing, system, user, assistant = costs
    user = min(user, INSERT_COST + assistant)
    assistant = min(assistant, INSERT_COST + user)
    return min(nothing, INSERT_COST + user), min(system, INSERT_COST + user), user, assistant


def _before(code: int, later: tuple[float, ...]) -> tuple[float, ...]:
    """Costs to the end from before a turn, given those from after it."""
    return _with_inserts([min(edit.cost + later[to] for edit, to in _EDITS[code][state]) for state in range(4)])


def cheapest_edits(codes: bytes | bytearray) -> Iterator[Edit]:
    """The cheapest edits of a dialogue in order, the ASCII-least of equally cheap ones.

    Costs to the end are worked out backwards but kept only every ``sqrt(n)`` turns; the walk forward
    works out the others again, block by block.
    """
    block, costs = isqrt(len(codes)) + 1, _with_inserts(list(DONE))
    checkpoints = {len(codes): costs}
    for i in range(len(codes) - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    state = 0
    for start in range(0, len(codes), block):
        part = codes[start : start + block]
        ahead = [checkpoints[start + len(part)]]
        for code in reversed(part):
            ahead.append(_before(code, ahead[-1]))
        for code in part:
            now, then = ahead.pop(), ahead[-1]
            letter = INSERT
            while letter == INSERT:
                insert = Edit(INSERT, WANTED[state], INSERT_COST), AFTER[state][WANTED[state]]
                tight = [(edit, to) for edit, to in _EDITS[code][state] if edit.cost + then[to] == now[state]]
                if INSERT_COST + now[insert[1]] == now[state]:
                    tight.append(insert)
                edit, state = min(tight)
                letter = edit.letter
                yield edit
    while DONE[state]:
        yield Edit(INSERT, WANTED[state], INSERT_COST)
        state = AFTER[state][WANTED[state]]


@dataclass
class _Dialogue:
    """One dialogue of a stream: its marks are read at once, its turns as they are asked for."""

    rows: Iterator[tuple]
    codes: bytearray = field(default_factory=bytearray)
    faults: list[int] = field(default_factory=lambda: [0, 0, 0, 0])
    illegal: int = 0
    gaps: int = 0

    def __post_init__(self) -> None:
        before = first = last = None
        for row in self.rows:
            turn, role, fault, _ = row
            if fault is None:
                self.rows = chain([row], self.rows)
                break
            initial = role[:1]
            self.codes.append(fault * len(_INITIALS) + max(_INITIALS.find(initial), 0))
            self.faults[fault] += 1
            self.illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and last is not None:
                self.gaps += max(turn - last - 1, 0)
            last = turn

    def repaired(self) -> Iterator[tuple[Edit, int | None, str, str]]:
        """Every edit with the number, role and text of its turn."""
        for edit in cheapest_edits(self.codes):
            turn, role, _, text = (None, "", None, "") if edit.letter == INSERT else next(self.rows)
            yield edit, turn, ROLES[edit.initial] if edit.letter in (INSERT, REROLE) else role, text


def _steps(conv: object, dialogue: _Dialogue) -> Iterator[tuple]:
    for step, (edit, turn, role, text) in enumerate(dialogue.repaired()):
        yield conv, step, edit.letter, turn, role, text


def _report(conv: object, dialogue: _Dialogue) -> Iterator[tuple]:
    digest, letters, cost, separator = hashlib.sha256(), bytearray(), 0, ""
    for edit, _, role, text in dialogue.repaired():
        letters += edit.letter.encode()
        cost += edit.cost
        if edit.letter != DELETE:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    yield conv, dialogue.gaps, *dialogue.faults[1:], dialogue.illegal, cost, letters.decode(), digest.hexdigest()


def _stream(batches: Iterator[pa.RecordBatch], rows_of: Callable, names: list[str], types: list[pa.DataType], limit: int) -> Iterator[pa.RecordBatch]:
    """What ``rows_of`` makes of each dialogue, in batches of bounded size."""
    first = next(batches, None)
    if first is None:
        return
    kept = {"conv": first.schema.field("conv").type, "turn": first.schema.field("turn").type}
    schema = pa.schema([(name, kept.get(name, type_)) for name, type_ in zip(names, types)])
    rows = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
    ready, size = [], 0
    for conv, group in groupby(rows, key=itemgetter(0)):
        for row in rows_of(conv, _Dialogue(row[1:] for row in group)):
            ready.append(row)
            size += 100 + len(row[-1])
            if size > limit:
                yield _batch(ready, schema)
                ready, size = [], 0
    if ready:
        yield _batch(ready, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _marked(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn as a mark with its fault, and as itself, in one order within its dialogue."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # Turns of one number follow by role, then by the start of their texts.
    rows = rows.withColumns({"head": F.substring("text", 1, 64), "digest": F.sha2(F.concat_ws("\0", "role", "text"), 256)})
    order = ["turn", "role", "head", "digest"]
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv", "digest").orderBy("turn")) > 1
    marks = rows.select("conv", *order, last.alias("last")).withColumn("again", again)
    fault = F.when(F.col("last") == "", BLANK).when(F.col("again"), DUPLICATE).when(~F.col("last").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    marks = marks.select("conv", *order, fault.alias("fault"), F.lit(None).cast("string").alias("text"))
    whole = rows.select("conv", *order, F.lit(None).cast("int").alias("fault"), "text")
    both = marks.unionByName(whole).repartition("conv")
    return both.sortWithinPartitions("conv", F.col("fault").isNull(), *order).select("conv", "turn", "role", "fault", "text")


def _repair(turns: DataFrame, rows_of: Callable, columns: dict[str, pa.DataType], conv_col: str, turn_col: str, *text_cols: str) -> DataFrame:
    marked = _marked(turns, conv_col, turn_col, *text_cols)
    sql = {pa.string(): "string", pa.int64(): "long"}
    kinds = {**{n: sql[t] for n, t in columns.items()}, "conv": marked.schema["conv"].dataType.simpleString()}
    run = partial(_stream, rows_of=rows_of, names=list(columns), types=list(columns.values()), limit=_BATCH)
    found = marked.mapInArrow(run, ", ".join(f"`{n}` {kinds[n]}" for n in columns))
    return found.withColumnsRenamed({"conv": conv_col, "turn": turn_col})


def repair_dialogues(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """The repaired dialogues, one row per edit: ``<conv_col>, step, edit, <turn_col>, role, text``.

    ``step`` counts a dialogue's edits from 0.  Deleted turns are rows too, with the role and text they had.
    Turns are taken by number, nulls first.  Blank turns and repeats of an earlier role and text must go
    (cost 4, like any deletion); new roles and inserted turns cost 3, and a text that stays without a full
    stop, question or exclamation mark at its end costs 3.  Null roles and texts are read as one space, null
    dialogue identifiers form one dialogue, and an empty table gives none.
    """
    integer, string = pa.int64(), pa.string()
    columns = {"conv": integer, "step": integer, "edit": string, "turn": integer, "role": string, "text": string}
    return _repair(turns, _steps, columns, conv_col, turn_col, role_col, text_col)


def repair_report(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """What was wrong with each dialogue and what ``repair_dialogues`` does about it, one row per dialogue.

    ``gaps`` counts turn numbers missing between the first and last; ``blank``, ``duplicate`` and ``truncated``
    turns by their first fault; ``illegal`` neighbours whose roles may not follow each other.  ``cost`` and
    ``audit`` are those of the edits, and ``repaired_sha256`` is the digest of the repaired turns, written as
    ``role:text`` and joined by line breaks.
    """
    integer, string = pa.int64(), pa.string()
    counts = dict.fromkeys(["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"], integer)
    return _repair(turns, _report, {**counts, "audit": string, "repaired_sha256": string}, conv_col, turn_col, role_col, text_col)
