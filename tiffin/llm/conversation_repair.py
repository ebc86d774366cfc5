"""Repair of conversations whose turns are lost, empty, repeated, cut off or given to the wrong speaker.

A sound conversation is an optional system turn, followed by pairs of a user's
and an assistant's turn.  The cheapest edits that make a conversation sound are
found by weighted interval parsing.  A nonterminal of the grammar names the
places of this pattern at which a span of turns begins and ends; its rules join
two neighbouring spans that meet in one place, or edit a single turn.  Turns may
be inserted anywhere, so every cell already holds the cheapest insertions around
its span.  As spans that meet in one place always fit, each way to split a span
gives the same cell.  One split is therefore enough, and spans of 1, 2, 4, ...
turns are combined until one covers the conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Places of the pattern: 0 before all turns, 1 after a system turn, 2 after a user's, 3 after an assistant's.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
SPACE = " \t\n\v\f\r"

#: Cheapest (cost, edits) by the places where a span begins and ends.
Cell = dict[tuple[int, int], tuple[int, str]]


def _cheapest(found: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for places, edits in found:
        if places not in cell or edits < cell[places]:
            cell[places] = edits
    return cell


def _joined(left: Cell, right: Cell) -> Cell:
    return _cheapest(
        ((start, end), (cost + more, edits + further))
        for (start, middle), (cost, edits) in left.items()
        for (begin, end), (more, further) in right.items()
        if middle == begin
    )


def _insertions() -> Cell:
    """Cheapest runs of inserted turns between any two places."""
    one = {(place, after): (INSERT, "I") for (place, role), after in NEXT.items() if role != "s"}
    runs: Cell = {(place, place): (0, "") for place in range(4)}
    while (longer := _cheapest([*runs.items(), *_joined(runs, one).items()])) != runs:
        runs = longer
    return runs


def _turn(role: str, fault: str, inserted: Cell) -> Cell:
    """The cell of one turn, by the initial of its role and its fault (an initial, or a space)."""
    edits = [((place, place), (DELETE, "D")) for place in range(4)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for (place, follows), after in NEXT.items():
            if follows == role:
                edits.append(((place, after), (extra, "K")))
            if follows != "s":
                edits.append(((place, after), (extra + REROLE, "R")))
    return _joined(_joined(inserted, _cheapest(edits)), inserted)


def cheapest_edits(turns: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits (K keep, R change the role, D delete, I insert) that make a conversation sound.

    A turn is the initial of its role and of its fault: b blank, d duplicate, t
    truncated or a space.  Of equally cheap edits the least in ASCII order is taken.
    """
    inserted = _insertions()
    known = cache(lambda turn: _turn(*turn, inserted))
    cells = [known(turn) for turn in turns] or [inserted]
    while len(cells) > 1:
        pairs = [_joined(*cells[i : i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs) :]
    return min(cells[0][0, end] for end in ENDS if (0, end) in cells[0])


def _faults(turns: list[tuple[str, str]]) -> list[str]:
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        faults.append("b" if not text else "d" if turn in seen else " " if text[-1] in ".!?" else "t")
        seen.add(turn)
    return faults


def _repaired(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    place, left, result = 0, iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if place == 2 else "user"
        place = NEXT[place, role[:1]]
        result.append({"role": role, "text": text})
    return result


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conv_id: its faults, the cheapest repair, and the repaired turns.

    ``conversations`` has conv_id, turn, role and text; further columns aren't
    used.  Turns are taken in the order of turn (null first), role and text.  A row without
    role and text is no turn, and only names its conversation; otherwise a null
    counts as empty.  Repeated rows are duplicates.  Null is a conv_id like any other.

    blank, duplicate and truncated count turns by their first fault; illegal
    counts neighbours that don't follow each other in a sound conversation; gaps counts
    missing turn numbers.  ``repaired`` holds the turns after the edits
    in ``audit``.  A conversation is held whole by one task.
    """
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text")
    turns = F.when(F.col("role").isNotNull() | F.col("text").isNotNull(), turn)
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turns)).alias("turns"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = lru_cache(100_000)(cheapest_edits)
        for batch in batches:
            rows = []
            for turns in batch.column("turns").to_pylist():
                said = [(t["role"] or "", t["text"] or "") for t in turns]
                numbers = {t["turn"] for t in turns} - {None}
                faults, initials = _faults(said), [role[:1] for role, _ in said]
                cost, audit = parsed(tuple(zip(initials, faults, strict=True)))
                rows.append(
                    {
                        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                        "blank": faults.count("b"),
                        "duplicate": faults.count("d"),
                        "truncated": faults.count("t"),
                        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                        "cost": cost,
                        "audit": audit,
                        "repaired": _repaired(said, audit),
                    }
                )
            columns = pa.array(rows, result).flatten()
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *result.names])

    turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
    result = pa.struct({name: pa.int64() for name in counts} | {"audit": pa.string(), "repaired": pa.list_(turn_type)})
    kind = conversations.schema["conv_id"].dataType.simpleString()
    longs = ", ".join(f"{name} bigint" for name in counts)
    return whole.mapInArrow(run, f"conv_id {kind}, {longs}, audit string, repaired array<struct<role: string, text: string>>")
