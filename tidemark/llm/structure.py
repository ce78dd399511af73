"""Repairing the structure of logged conversations at the least cost.

A sound conversation is a system turn or none, then user and assistant turns in turn. Each
logged turn is kept, given another role or deleted, and empty turns may be inserted. Four
states tell what a repaired conversation so far ends with: nothing, a system, a user or an
assistant turn.

The cheapest edits are found by divide and conquer. Costs of reaching each state are carried
forward from a stretch's beginning and backward from its end. Where they meet in the middle,
the state with the least sum is one that a cheapest repair passes, and both halves are
solved by themselves. So no table of all turns and states is ever held. Of equally cheap
repairs, the one whose edits come first in ASCII order is taken: with the costs, the order
of the edits that lead to each state is carried forward.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import WORD
from tidemark.operators.running import running_sum
from tidemark.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that an inserted or reassigned one makes after each state.
NEXT = (USER, USER, ASSISTANT, USER)
LEGAL = ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
# What a truncated turn costs more, unless it is deleted.
UNFINISHED = 3
# A state this much dearer than the best is on no cheapest way to a later user or assistant turn.
HOPELESS = 20

# A turn is written as one letter for its role's initial and its fault.
LETTERS = "ABCDEFGHIJKLMNOP"
END = "Z"


def _steps(role: int, fault: int) -> list[dict[int, tuple[int, str]]]:
    """The least cost and edits that lead over a turn, from each state to each other."""
    steps: list[dict[int, tuple[int, str]]] = []
    for state in range(4):
        found: dict[int, tuple[int, str]] = {}
        # A third inserted turn would only repeat the first.
        for inserted in ("", "I", "II"):
            ways = [("D", state)]
            if fault not in (BLANK, DUPLICATE):
                ways.append(("R", NEXT[state]))
                if role == NEXT[state] or (role == SYSTEM and state == START):
                    ways.append(("K", role))
            for edit, end in ways:
                cost = len(inserted) * COSTS["I"] + COSTS[edit] + UNFINISHED * (fault == TRUNCATED and edit != "D")
                found[end] = min(found.get(end, (cost, inserted + edit)), (cost, inserted + edit))
            state = NEXT[state]
        steps.append(found)
    return steps


STEPS = {LETTERS[4 * role + fault]: _steps(role, fault) for role in range(4) for fault in range(4)}
# A conversation may end with nothing or an assistant turn; else turns are inserted.
STEPS[END] = [{ASSISTANT: (COSTS["I"] * n, "I" * n)} for n in (0, 2, 1, 0)]


@lru_cache(1 << 16)
def forward(reached: tuple, turn: str, early: bool) -> tuple:
    """Carry each state's cost, and the order of the edits that lead there, over one turn.

    ``early`` tells that the stretch ends before any user or assistant turn.
    """
    found: dict[int, tuple[int, int, str]] = {}
    for state, entry in enumerate(reached):
        for end, (cost, edits) in STEPS[turn][state].items() if entry else ():
            way = (entry[0] + cost, entry[1], edits)
            if not early or end in (START, SYSTEM):
                found[end] = min(found.get(end, way), way)
    least = min(way[0] for way in found.values())
    order = sorted(found, key=lambda end: found[end][1:])
    return tuple((found[end][0] - least, order.index(end)) if end in found and (early or found[end][0] - least < HOPELESS) else None for end in range(4))


@lru_cache(1 << 16)
def backward(left: tuple, turn: str) -> tuple:
    """Carry the cost from each state to a stretch's end backward over one turn."""
    costs = [min((cost + left[end] for end, (cost, _) in STEPS[turn][state].items() if left[end] is not None), default=None) for state in range(4)]
    least = min(cost for cost in costs if cost is not None)
    return tuple(None if cost is None else cost - least for cost in costs)


def cheapest(turns: str, low: int, high: int, start: int, end: int) -> Iterator[str]:
    """The edits of each of the turns from ``low`` to ``high`` in the cheapest way from ``start`` to ``end``."""
    if high - low == 1:
        yield STEPS[turns[low]][start][end][1]
        return
    middle, early = (low + high) // 2, end in (START, SYSTEM)
    reached = tuple((0, 0) if state == start else None for state in range(4))
    for at in range(low, middle):
        reached = forward(reached, turns[at], early)
    left = tuple(0 if state == end else None for state in range(4))
    for at in reversed(range(middle, high)):
        left = backward(left, turns[at])
    meeting = [(reached[s][0] + left[s], reached[s][1], s) for s in range(4) if reached[s] is not None and left[s] is not None]
    crossing = min(meeting)[2]
    yield from cheapest(turns, low, middle, start, crossing)
    yield from cheapest(turns, middle, high, crossing, end)


def audit(turns: str) -> str:
    """The initials of the cheapest edits that make a conversation sound, in order."""
    return "".join(cheapest(turns + END, 0, len(turns) + 1, START, ASSISTANT))


def outcomes(turns: str, edits: str) -> Iterator[tuple[int, str, int]]:
    """For each edit the number of the logged turn it concerns, or for an inserted one follows, and the state after it."""
    place, state = 0, START
    for edit in edits:
        place += edit != "I"
        if edit == "K":
            state = LETTERS.index(turns[place - 1]) // 4
        elif edit != "D":
            state = NEXT[state]
        yield place, edit, state


def measure(turns: str) -> tuple[int, int, int, int, int, str]:
    """Blank, duplicate, truncated and badly placed turns, and the cost and edits of the repair."""
    roles, faults = [LETTERS.index(t) // 4 for t in turns], [LETTERS.index(t) % 4 for t in turns]
    edits = audit(turns)
    unfinished = sum(fault == TRUNCATED and edit != "D" for fault, edit in zip(faults, edits.replace("I", ""), strict=True))
    cost = sum(cost * edits.count(edit) for edit, cost in COSTS.items()) + UNFINISHED * unfinished
    return (*(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), sum(pair not in LEGAL for pair in zip(roles, roles[1:])), cost, edits)


def find_faults(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Number the turns of every conversation and write each one's role and first fault as a letter.

    A turn is blank, or a duplicate of an earlier one, or truncated: its last character but
    spaces doesn't end a sentence. Turns are ordered by number, without one first, then role
    and text. Null roles and texts are empty. Rows without a conversation are left out.
    Returns ``conversation, turn, role, text, place, letter``.
    """
    rows = conversations.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    rows = rows.filter("conversation is not null")
    again = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn")) > 1
    ends = F.regexp_like("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z"))
    fault = F.when(~F.regexp_like("text", F.lit(WORD)), BLANK).when(F.col("again"), DUPLICATE).when(~ends, TRUNCATED).otherwise(SOUND)
    initial = F.greatest(F.locate("s", F.left("role", F.lit(1))) * SYSTEM, F.locate("u", F.left("role", F.lit(1))) * USER, F.locate("a", F.left("role", F.lit(1))) * ASSISTANT)
    rows = rows.withColumn("again", again).withColumn("letter", F.substring(F.lit(LETTERS), initial * 4 + fault + 1, F.lit(1)))
    # The beginning of a text and a hash order it without moving it.
    rows = rows.withColumns({"_one": F.lit(1), "_begin": F.left("text", F.lit(64)), "_hash": F.xxhash64("text")})
    placed = running_sum(rows, "conversation", ["turn", "role", "_begin", "_hash"], "_one", "place")
    return cut_lineage(placed.select("conversation", "turn", "role", "text", "place", "letter"))


def _gathered(turns: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Each conversation's letters in one string, put together from blocks of turns."""

    def joined(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(order, "letter")))
        return rows.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda part: part["letter"]), "").alias("letter"))

    blocks = joined(turns.select("conversation", "place", "letter", F.floor(F.col("place") / block).alias("block")), ["conversation", "block"], "place")
    return joined(blocks, ["conversation"], "block")


def summaries(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`find_faults`: what is wrong with it and what its repair takes.

    Columns: ``conversation``; ``gaps`` (numbers missing between its turns'); ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (turns, and neighbours in no legal order);
    ``cost`` and ``audit``, the initials of the edits: keep, rerole, delete, insert.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(letters) for letters in batch.column("letter").to_pylist()]
            columns = zip(*found, strict=True) if found else [[]] * 6
            types = [pa.int64()] * 5 + [pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("conversation"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)

    names = ["conversation", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind = turns.schema["conversation"].dataType.simpleString()
    counted = _gathered(turns).mapInArrow(run, f"conversation {kind}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint")
    gaps = turns.groupBy("conversation").agg(missing.alias("gaps"))
    return gaps.join(counted, "conversation").select("conversation", "gaps", *names[1:])


def repaired(turns: DataFrame) -> DataFrame:
    """The turns of every conversation of :func:`find_faults` after its repair: ``conversation, position, edit, role, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, letters in zip(batch.column("conversation"), batch.column("letter").to_pylist(), strict=True):
                done = [(position, *edit) for position, edit in enumerate(outcomes(letters, audit(letters))) if edit[1] != "D"]
                positions, places, edits, states = zip(*done, strict=True) if done else [[]] * 4
                roles = [{USER: "user", ASSISTANT: "assistant"}[s] if e != "K" else None for e, s in zip(edits, states, strict=True)]
                places = [p if e != "I" else None for p, e in zip(places, edits, strict=True)]
                columns = [pa.array([name.as_py()] * len(done), name.type), pa.array(positions, pa.int64()), pa.array(places, pa.int64()), pa.array(edits, pa.string()), pa.array(roles, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["conversation", "position", "place", "edit", "new_role"])

    kind = turns.schema["conversation"].dataType.simpleString()
    edits = _gathered(turns).mapInArrow(run, f"conversation {kind}, position bigint, place bigint, edit string, new_role string")
    joined = edits.join(turns.select("conversation", "place", "role", "text"), ["conversation", "place"], "left")
    return joined.select("conversation", "position", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def text_hashes(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation of :func:`repaired`, written as lines of ``role:text``.

    A task reads its conversations turn by turn and holds none of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("conversation").type, []
            for row, line in zip(batch.column("conversation").to_pylist(), batch.column("line"), strict=True):
                if digest is None or row != name:
                    if digest is not None:
                        done.append((name, digest.hexdigest()))
                    name, digest = row, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])], ["conversation", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name], kind), pa.array([digest.hexdigest()])], ["conversation", "sha256"])

    lines = turns.select("conversation", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conversation").sortWithinPartitions("conversation", "position").select("conversation", "line")
    return ordered.mapInArrow(run, f"conversation {turns.schema['conversation'].dataType.simpleString()}, sha256 string")
