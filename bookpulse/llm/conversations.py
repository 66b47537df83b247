"""Repairing the structure of conversations with as few edits as possible.

A conversation that can be trained on is empty, or starts with a system turn
or none and then goes from user to assistant and back, ending with the
assistant. While a conversation is read, it is thus in one of four states:
nothing yet, after the system, after the user, after the assistant.

Damaged conversations are repaired by keeping, relabelling, deleting and
inserting turns at the lowest cost. The edits are found by divide and
conquer (Hirschberg): the costs of reaching each state in the middle from
the beginning, and of going on from each to the end, meet there; the cheapest
state is where the repair crosses the middle, and both halves are solved in
the same way. No table of costs is kept, so memory is linear. Of equally cheap
repairs, the one whose edits come first in the alphabet is chosen; costs carry
the rank of their edits along for that.

The same scheme runs across the cluster. Long conversations are cut into
parts; each part is reduced to the costs between its four states before and
after. The crossings between parts are found from those, then each part is
solved on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.staging import Staging

NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state that a kept turn leads to, by the first letter of its role and the state before.
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Roles that may follow each other, by their first letters.
LEGAL = ("su", "ua", "au")
BLANKS = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")
#: States that cost so much more than others are never worth reaching, at edit costs of up to ``MAX_COST``:
#: a few edits lead from any state to whatever another can go on to.
IMPOSSIBLE = 255
MAX_COST = 20
#: Bits of a turn's place that tell the turns of a part apart, the parts of a file, and the files.
PART_BITS = (16, 17, 30)
#: Rows that are sent back to Spark at once.
BATCH_ROWS = 10_000
#: Characters of equally placed turns that are compared to order them.
BEGINNING = 64


@dataclass(frozen=True)
class EditCosts:
    """What edits cost, ``MAX_COST`` each at most; keeping a turn is free.

    A truncated turn that isn't deleted adds ``truncated``.
    """

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if not all(0 <= cost <= MAX_COST for cost in astuple(self)):
            raise ValueError(f"costs must lie between 0 and {MAX_COST}")


def turned(state: int) -> int:
    """The state after a turn that is given the role which fits."""
    return ASSISTANT if state == USER else USER


def edits_of(kind: str, costs: EditCosts) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits of one turn, turns inserted before it included, between two states: cost and letters.

    ``kind`` is the first letter of the role, then ``t`` if the turn is
    truncated or ``d`` if it must be deleted; ``end`` is the end of the
    conversation, where turns can be inserted but none is left to edit.
    """
    ways: dict[tuple[int, int], list[tuple[int, str]]] = {}
    extra = costs.truncated if kind[1:] == "t" else 0
    for before in STATES:
        state = before
        for inserted in range(3):
            paid, letters = inserted * costs.insert, "I" * inserted
            if kind == "end":
                options = [(state, 0, "")]
            else:
                options = [(state, costs.delete, "D")]
                if kind[1:] != "d":
                    options.append((turned(state), costs.rerole + extra, "R"))
                    options += [(KEPT[kind[0]][state], extra, "K")] if state in KEPT.get(kind[0], ()) else []
            for after, cost, letter in options:
                ways.setdefault((before, after), []).append((paid + cost, letters + letter))
            state = turned(state)
    return {states: min(found) for states, found in ways.items()}


def grid(ways: dict[tuple[int, int], tuple]) -> bytes:
    """Costs between the states before and after (16 bytes), and the ranks of the edits from each state before.

    ``ways`` has a cost and something that sorts like the edits. Only
    differences between costs matter, so the lowest becomes 0.
    """
    least = min(cost for cost, _ in ways.values())
    cells = bytearray([IMPOSSIBLE] * 16 + [0] * 16)
    for before in STATES:
        order = sorted((edits, after) for (start, after), (_, edits) in ways.items() if start == before)
        for rank, (_, after) in enumerate(order):
            cells[4 * before + after] = min(ways[before, after][0] - least, IMPOSSIBLE)
            cells[16 + 4 * before + after] = rank
    return bytes(cells)


def crossing(first: bytes, second: bytes, before: int, after: int) -> tuple[int, int, int] | None:
    """The best state between two stretches: cost, rank of the edits before it, and the state."""
    ways = [
        (first[4 * before + state] + second[4 * state + after], first[16 + 4 * before + state], state)
        for state in STATES
        if first[4 * before + state] != IMPOSSIBLE != second[4 * state + after]
    ]
    return min(ways, default=None)


@lru_cache(maxsize=1 << 16)
def joined(first: bytes, second: bytes) -> bytes:
    """The grid of two stretches, one after the other."""
    ways = {}
    for before in STATES:
        for after in STATES:
            if best := crossing(first, second, before, after):
                cost, rank, state = best
                ways[before, after] = cost, (rank, second[16 + 4 * state + after])
    return grid(ways)


def path(steps: list[bytes], before: int, after: int) -> list[int]:
    """The state after each step of the best way between two states."""
    if len(steps) == 1:
        return [after]
    middle = len(steps) // 2
    halves = steps[:middle], steps[middle:]
    state = crossing(*(reduce(joined, half) for half in halves), before, after)[2]
    return path(halves[0], before, state) + path(halves[1], state, after)


def ordered_turns(turns: DataFrame, staging: Staging) -> DataFrame:
    """The turns of all conversations with their ``place``, a number that grows along each conversation.

    Turns are dealt into files by ranges, so one conversation may fill many.
    """
    rows = turns.select(
        "conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    ).select("*", F.left("text", F.lit(BEGINNING)).alias("start"), F.xxhash64("text").alias("hash"))
    # copies can be very many, so what tells them apart is only where they were read
    rows = rows.withColumn("read", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "role", "start", "hash", "read"]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return staging.write(
        ranges.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place"))
    )


def faults(ordered: DataFrame) -> DataFrame:
    """The first fault of each turn, if any: conv_id, place, role, fault."""
    said = F.rtrim("text", F.lit(BLANKS))
    same = ["conv_id", "role", F.sha2("text", 256)]
    firsts = ordered.groupBy(*same).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    looks = ordered.select(
        "conv_id", "place", "role", (said == "").alias("blank"), F.right(said, F.lit(1)).isin(*SENTENCE_ENDS).alias("ends")
    )
    fault = F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("ends"), "truncated")
    return looks.join(firsts, "place", "left").select("conv_id", "place", "role", fault.alias("fault"))


def _per_part(find: Callable[[dict], Iterator[tuple]], fields: list[tuple[str, pa.DataType]]) -> Callable:
    """Turn a function that makes rows of one part into one for batches of parts."""
    schema = pa.schema(fields)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for at in range(batch.num_rows):
                rows += find(batch.slice(at, 1).to_pylist()[0])
                if len(rows) >= BATCH_ROWS:
                    yield as_batch(rows)
                    rows = []
        yield as_batch(rows)

    return run


def _edits(steps: DataFrame, bits: tuple[int, ...], costs: EditCosts, staging: Staging) -> DataFrame:
    """The states before and after each step of all conversations, and the edits of steps that are turns.

    ``steps`` has conv_id, place and step, which is the kind of a turn or
    the grid of a stretch. Returns conv_id, place, before, edits, after.
    """
    kinds = {kind.encode(): edits_of(kind, costs) for kind in ("end", *(r + f for r in "sua-" for f in ("", "t", "d")))}
    grids = {kind: grid(ways) for kind, ways in kinds.items()}

    def whole(part: dict) -> Iterator[tuple]:
        steps = [grids.get(step["step"], step["step"]) for step in part["steps"]]
        yield part["conv_id"], part["part"], reduce(joined, steps)

    def solved(part: dict) -> Iterator[tuple]:
        steps = [grids.get(step["step"], step["step"]) for step in part["steps"]]
        before, after = part["before"], part["after"]
        if after is None:  # the conversation ends here, in a state in which it may
            total = reduce(joined, steps)
            after = min((total[end], total[16 + end], end) for end in (NOTHING, ASSISTANT))[2]
        for step, state in zip(part["steps"], path(steps, before, after)):
            letters = kinds[step["step"]][before, state][1] if step["step"] in kinds else None
            yield part["conv_id"], step["place"], before, letters, state
            before = state

    parts = steps.groupBy("conv_id", F.shiftrightunsigned("place", bits[0]).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("place", "step"))).alias("steps")
    )
    key = [("conv_id", pa.int64()), ("place", pa.int64())]
    if len(bits) == 1:
        parts = parts.select("*", F.lit(NOTHING).alias("before"), F.lit(None).cast("int").alias("after"))
    else:
        parts = staging.write(parts)
        stretches = parts.mapInArrow(_per_part(whole, [*key, ("step", pa.binary())]), "conv_id long, place long, step binary")
        around = _edits(stretches, bits[1:], costs, staging).withColumnRenamed("conv_id", "of")
        same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("place"))
        parts = parts.join(around, same).select("conv_id", "steps", "before", "after")
    fields = [*key, ("before", pa.int32()), ("edits", pa.string()), ("after", pa.int32())]
    return parts.mapInArrow(_per_part(solved, fields), "conv_id long, place long, before int, edits string, after int")


def repair(turns: DataFrame, costs: EditCosts = EditCosts(), part_bits: tuple[int, ...] = PART_BITS) -> DataFrame:
    """Every turn of the conversations with its fault and its edit, and the turns that are inserted.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns go by ``turn``, nulls first; where several share one, by role and
    text. A null role or text counts as one space, and a null ``conv_id`` is
    a conversation like any other. An empty table gives an empty result.

    A turn's fault is the first of: blank (white space only), duplicate
    (role and text are those of an earlier turn) and truncated (it doesn't
    end with a full stop, exclamation or question mark). Blank and duplicate
    turns are always deleted.

    Columns: conv_id, place and nth (their order), turn, old_role, fault, edit
    (K for keep, R for another role, D for delete, I for insert), and role and
    text after the repair, null for deleted turns.
    """
    staging = Staging(turns.sparkSession, "conversations")
    ordered = ordered_turns(turns, staging)
    found = staging.write(faults(ordered))
    letter = F.left("role", F.lit(1))
    kind = F.concat(
        F.when(letter.isin(*KEPT), letter).otherwise("-"),
        F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "d").otherwise(""),
    )
    ends = found.groupBy("conv_id").agg((F.max("place") + 1).alias("place"), F.lit("end").alias("step"))
    steps = found.select("conv_id", "place", kind.alias("step")).unionByName(ends)
    edits = _edits(steps.withColumn("step", F.col("step").cast("binary")), part_bits, costs, staging)

    edits = edits.select("conv_id", "place", "before", F.posexplode(F.split("edits", "")).alias("nth", "edit")).where("edit != ''")
    # turns given a role alternate, from the state before on
    fitting = F.when((F.col("before") == USER) == (F.col("nth") % 2 == 0), "assistant").otherwise("user")
    known = ordered.join(found.select("place", "fault"), "place").withColumnRenamed("conv_id", "of")
    own = F.when(F.col("edit") != "I", F.col("place"))  # inserted turns have no row of their own
    return (
        edits.select("conv_id", "place", "nth", "edit", fitting.alias("fitting"), own.alias("own"))
        .join(known.withColumnRenamed("place", "own"), "own", "left")
        .select(
            "conv_id",
            "place",
            "nth",
            "turn",
            F.col("role").alias("old_role"),
            "fault",
            "edit",
            F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") != "D", F.col("fitting")).alias("role"),
            F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text")).alias("text"),
        )
    )


class _Summary:
    """What is counted while the turns of one conversation go by."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: list[int] = []  # first and last
        self.different = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit = bytearray()
        self.text = hashlib.sha256()
        self.kept = 0
        self.last_letter: str | None = None

    def add(self, row: dict, costs: EditCosts) -> None:
        edit = row["edit"]
        self.audit += edit.encode()
        self.cost += {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}[edit]
        if edit != "I":
            self._count(row)
            self.cost += costs.truncated if row["fault"] == "truncated" and edit != "D" else 0
        if edit != "D":
            self.text.update(("\n" * bool(self.kept) + f"{row['role']}:{row['text']}").encode())
            self.kept += 1

    def _count(self, row: dict) -> None:
        if row["fault"]:
            self.faults[row["fault"]] += 1
        turn, letter = row["turn"], row["old_role"][:1]
        if turn is not None and self.turns[1:] != [turn]:
            self.turns = [self.turns[0] if self.turns else turn, turn]
            self.different += 1
        if self.last_letter is not None and self.last_letter + letter not in LEGAL:
            self.illegal += 1
        self.last_letter = letter

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.different if self.turns else 0
        counts = (gaps, *self.faults.values(), self.illegal, self.cost)
        return self.conv_id, *counts, self.audit.decode(), self.text.hexdigest()


def summarise(repaired: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """One row for each conversation of a ``repair``.

    A digest of a whole conversation can only be taken in its order, so the
    turns of each go past one task, which holds a letter for each.

    Columns: conv_id; gaps (numbers missing between the first and the last
    ``turn``); blank, duplicate and truncated turns; illegal (neighbours
    whose roles may not follow each other, before the repair); cost; audit
    (the letters of the edits) and repaired_sha256 (of ``role:text`` lines).
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema(
        [("conv_id", pa.int64()), *((name, pa.int64()) for name in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current.conv_id != row["conv_id"]:
                    done += [current.row()] if current else []
                    current = _Summary(row["conv_id"])
                current.add(row, costs)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(current.row(), schema)], schema=schema)

    columns = ", ".join(["conv_id long", *(f"{name} long" for name in counts), "audit string", "repaired_sha256 string"])
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "nth").mapInArrow(run, columns)
