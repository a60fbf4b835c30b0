"""Repairs the structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Edits keep a turn, give it another role, delete
it or insert an empty one; the cheapest sequence of edits is found by a
depth-first branch-and-bound search.

Turns go through Spark in order of conversation and turn, and a task sees them
one after the other. It holds a few bytes for every turn of the conversation at
hand, never its texts, so a conversation may hold a large share of all turns.

Columns read: ``conv_id``, ``turn``, ``role``, ``text``; others are ignored. Turns
are ordered by ``turn``, null first, and turns with equal numbers by role and a
hash of the text. A null text is a blank one, and a null or empty role fits
nowhere. Rows with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Cost of every edit; a truncated turn that stays costs extra.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 2, 5, 0, 1, 5
BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
#: What may follow: after nothing, a system turn, a user turn and an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The user or assistant turn that an edit can produce in each place.
MADE = [USER, USER, ASSISTANT, USER]
COMPLETE = (NOTHING, ASSISTANT)
NEVER = 2**40
PLAN = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
#: Rows of an output batch.
BATCH_ROWS = 1_000


def _turn_edits(place: int, initial: str, extra: int) -> list[tuple[str, int, int]]:
    """The edits of one turn: letter, cost and next place. A turn without an initial must go."""
    edits = [("D", DELETE, place)]
    if initial:
        if initial in AFTER[place]:
            edits.append(("K", KEEP + extra, AFTER[place][initial]))
        edits.append(("R", REROLE + extra, MADE[place]))
    return edits


#: Letter of a turn by its role's initial (``?``: a role that fits nowhere), whole and truncated; ``-`` must go.
LETTERS = {"": "--", "s": "sS", "u": "uU", "a": "aA", "?": "?!"}
EDITS = {
    (place, ord(letter)): _turn_edits(place, initial, extra)
    for initial, letters in LETTERS.items()
    for letter, extra in zip(letters, (0, TRUNCATED))
    for place in range(4)
}


def _lower_bounds(turns: bytearray) -> array:
    """The least cost of repairing what follows, for every turn and place."""
    bounds = array("q", bytes(8 * 4 * (len(turns) + 1)))
    for i in range(len(turns), -1, -1):
        if i == len(turns):
            least = [0 if place in COMPLETE else NEVER for place in range(4)]
        else:
            later, turn = bounds[4 * i + 4 : 4 * i + 8], turns[i]
            least = [min(cost + later[to] for _, cost, to in EDITS[place, turn]) for place in range(4)]
        # An inserted turn changes the place only; more than two in a row are never cheaper.
        for _ in range(2):
            least = [min(least[place], INSERT + least[MADE[place]]) for place in range(4)]
        bounds[4 * i : 4 * i + 4] = array("q", least)
    return bounds


def cheapest_repair(turns: bytearray) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones, the first in ASCII order.

    ``turns`` has one of ``LETTERS`` for each turn.

    Edits are tried in ASCII order, so the first repair that reaches a cost is the
    one to keep. A branch is left when its cost and the lower bound of the rest
    exceed the best known total, or when its turn and place were reached before
    at no higher cost.
    """
    bounds = _lower_bounds(turns)
    reached = array("q", [NEVER]) * len(bounds)
    best, audit, path = bounds[NOTHING], None, bytearray()
    stack = [(0, NOTHING, 0, 0, "")]
    while stack:
        i, place, cost, depth, edit = stack.pop()
        node = 4 * i + place
        if cost + bounds[node] > best or reached[node] <= cost or (audit is not None and cost + bounds[node] == best):
            continue
        reached[node] = cost
        del path[max(depth - 1, 0) :]
        path += edit.encode()
        if i == len(turns) and place in COMPLETE:
            best, audit = cost, path.decode()
            continue
        options = [("I", i, INSERT, MADE[place])]
        if i < len(turns):
            options += [(letter, i + 1, price, to) for letter, price, to in EDITS[place, turns[i]]]
        for letter, nxt, price, to in sorted(options, reverse=True):
            stack.append((nxt, to, cost + price, depth + 1, letter))
    return best, audit


def _plan(turns: Iterable[tuple]) -> tuple:
    """Counts of the faults of one conversation and its cheapest repair."""
    letters, faults = bytearray(), {"blank": 0, "duplicate": 0, "truncated": 0}
    first = last = before = None
    distinct = illegal = 0
    for _, turn, initial, fault in turns:
        if turn is not None and turn != last:
            first, last, distinct = (turn if first is None else first), turn, distinct + 1
        if letters and f"{before or ''}{initial or ''}" not in ("su", "ua", "au"):
            illegal += 1
        before = initial
        if fault:
            faults[fault] += 1
        kind = "" if fault in ("blank", "duplicate") else initial if initial and initial in "sua" else "?"
        letters += LETTERS[kind][fault == "truncated"].encode()
    gaps = last - first + 1 - distinct if distinct else 0
    return (gaps, *faults.values(), illegal, *cheapest_repair(letters))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _in_order(turns: DataFrame, first: str, last: str) -> DataFrame:
    """Each conversation's rows one after the other in one partition, sorted; two columns rank before and after the turns."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", first, "turn", "role", "digest", last)


def _digest():
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults and the cheapest edits that repair it.

    A turn's first fault counts: ``blank``, ``duplicate`` (role and text were seen
    before in the conversation) or ``truncated`` (the text does not end a
    sentence). ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose
    roles do not follow each other. ``audit`` has a letter for each edit: keep,
    rerole, delete, insert.
    """
    ending = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1))
    narrow = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", _digest(), ending.alias("ending"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = F.when(F.col("ending") == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
    fault = fault.when(~F.lit(SENTENCE_ENDS).contains(F.col("ending")), "truncated")
    # Of equal turns with equal numbers, the one that is no duplicate comes first.
    faulty = narrow.withColumn("fault", fault).withColumns({"all": F.lit(0), "copy": F.coalesce(F.col("fault") == "duplicate", F.lit(False))})
    ordered = _in_order(faulty, "all", "copy").select("conv_id", "turn", F.left("role", F.lit(1)), "fault")
    schema = StructType.fromDDL(PLAN.format(id=turns.schema["conv_id"].dataType.simpleString()))
    arrow = to_arrow_schema(schema)

    def plan(batches):
        return _batches(((conv_id, *_plan(rows)) for conv_id, rows in groupby(_rows(batches), itemgetter(0))), arrow)

    return ordered.mapInArrow(plan, schema)


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired turns of one conversation, whose plan comes first."""
    audit, place, position = next(rows)[3], NOTHING, 0
    for edit in audit or "":
        role, text = None, ""
        if edit != "I":
            _, role, text, _ = next(rows)
        if edit == "D":
            continue
        if edit == "K":
            place = AFTER[place][role[0]]
        else:
            place = MADE[place]
            role = "user" if place == USER else "assistant"
        yield position, role, text
        position += 1
    for _ in rows:
        pass


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``conv_id``, ``position`` from 0, ``role``, ``text``.

    A conversation's turns follow each other in order within one partition.
    """
    # Sorted before the turns, the plan reaches the task just when it is needed.
    given = turns.select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), "role", _digest(), "text", F.lit(None).cast("string").alias("audit"))
    guides = plans.select("conv_id", F.lit(0).alias("kind"), "audit")
    ordered = _in_order(given.unionByName(guides, allowMissingColumns=True), "kind", "kind").select("conv_id", "role", "text", "audit")
    schema = StructType.fromDDL(f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long, role string, text string")
    arrow = to_arrow_schema(schema)

    def apply(batches):
        return _batches(((c, *turn) for c, rows in groupby(_rows(batches), itemgetter(0)) for turn in _apply(rows)), arrow)

    return ordered.mapInArrow(apply, schema)
