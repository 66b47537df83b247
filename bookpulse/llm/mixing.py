"""Interleaving sources so that every stretch of the result holds them by target weight.

Each source's documents are dealt into blocks of equal size, and the blocks
are scheduled like the tasks of a fair processor (Pfair): block ``k`` of a
source with weight ``w`` is released at slot ``floor(k / w)`` and due by slot
``ceil((k + 1) / w)``, and each slot goes to the released block that is due
first. So after any number of slots, a source has had less than one block
more or less than its weight entitles it to. Weights are exact fractions and
the schedule covers every block, so that holds however long the mixture is.

No document is dropped or repeated to meet a weight. When a source has run
out, its slots stay empty and the others keep their proportions.

The schedule has a row for each block. It is made on the driver, a part at a
time; documents are only touched by DataFrame operations.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.staging import Staging

BLOCK_ROWS = 64
#: Blocks that are scheduled before they are written.
SCHEDULE_ROWS = 1_000_000
#: Weights are gathered on the driver, so the number of sources is checked.
MAX_SOURCES = 1_000_000
#: Rows that are numbered together.
RUN_ROWS = 2_000


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Weight of each source by its number of documents to a power: source, weight.

    A power below 1 raises small sources and holds down large ones.
    """
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def earliest_deadline_first(shares: list[Fraction], blocks: list[int], slot: int = 0) -> Iterator[tuple[int, int, int]]:
    """Index of the source, block and slot of every block, by slot.

    ``shares`` add up to 1 at most; ``blocks`` says how many each source has.
    """
    waiting = [(slot, source, 0) for source, n in enumerate(blocks) if n]
    first, released = slot, []
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            due = first - (-(block + 1) * shares[source].denominator // shares[source].numerator)
            heapq.heappush(released, (due, source, block))
        _, source, block = heapq.heappop(released)
        yield source, block, slot
        slot += 1
        if block + 1 < blocks[source]:
            release = first + (block + 1) * shares[source].denominator // shares[source].numerator
            heapq.heappush(waiting, (release, source, block + 1))


def _all_slots(weights: list[float | None], blocks: list[int]) -> Iterator[tuple[int, int, int]]:
    """As ``earliest_deadline_first``; sources without a positive weight take turns after all others."""
    exact = [Fraction(str(weight)) if weight is not None and weight > 0 else Fraction(0) for weight in weights]
    slot = -1
    for chosen in ([i for i, w in enumerate(exact) if w], [i for i, w in enumerate(exact) if not w]):
        parts = [exact[i] or Fraction(1) for i in chosen]
        total = sum(parts)
        # thirds and the like, which a float only comes near to, become exact again
        shares = [(part / total).limit_denominator(10**12) or part / total for part in parts]
        for source, block, slot in earliest_deadline_first(shares, [blocks[i] for i in chosen], slot + 1):
            yield chosen[source], block, slot


def schedule(docs: DataFrame, weights: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The slot of each block of documents: source, block, slot."""
    weight_of = {row["source"]: row["weight"] for row in weights.select("source", "weight").limit(MAX_SOURCES + 1).collect()}
    if len(weight_of) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
    rows_of = dict(map(tuple, docs.groupBy("source").count().limit(len(weight_of) + 1).collect()))
    if not rows_of.keys() <= weight_of.keys():
        raise ValueError("a source has no weight")
    sources = pa.array(weight_of)
    slots = _all_slots(list(weight_of.values()), [-(-rows_of.get(source, 0) // block_rows) for source in weight_of])
    staging, kind, parts = Staging(docs.sparkSession, "mixing"), docs.schema["source"].dataType, []
    while not parts or rows:
        rows = list(islice(slots, SCHEDULE_ROWS))
        of, block, slot = (pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ((), (), ())))
        part = docs.sparkSession.createDataFrame(pa.table({"source": sources.take(of), "block": block, "slot": slot}))
        parts.append(staging.write(part.withColumn("source", F.col("source").cast(kind))))
    return reduce(DataFrame.union, parts)


def placed(docs: DataFrame, slots: DataFrame, block_rows: int, run_rows: int = RUN_ROWS) -> DataFrame:
    """Number each source's documents from 0 in a shuffled order: row, number, block, slot.

    ``docs`` has the columns doc_id, source and row, which holds the rest;
    ``slots`` is their ``schedule``.

    The order is that of a hash of ``doc_id``. Hashes are cut into ranges
    that hold few rows each, however large the source: rows are numbered
    within a range, from where the counts of earlier ranges end. Each range
    brings the slots of its own blocks along.
    """
    runs = max(1, docs.count() // run_rows)
    dealt = docs.withColumn("hash", F.xxhash64("doc_id")).withColumn(
        "run", F.floor((F.shiftrightunsigned("hash", 32) * runs) / F.lit(1 << 32)).cast("long")
    )
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("source", "run")
        .count()
        .select(
            F.col("source").alias("of_source"),
            F.col("run").alias("of_run"),
            F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"),
            "count",
        )
    )
    first_block, last_block = (F.floor(row / block_rows) for row in (F.col("start"), F.col("start") + F.col("count") - 1))
    with_slots = (
        starts.withColumn("of_block", F.explode(F.sequence(first_block, last_block)))
        .join(slots, F.col("of_source").eqNullSafe(F.col("source")) & (F.col("of_block") == F.col("block")))
        .groupBy("of_source", "of_run", "start")
        .agg(F.array_sort(F.collect_list(F.struct("block", "slot"))).alias("blocks"))
    )
    in_run = F.row_number().over(Window.partitionBy("source", "run").orderBy("hash", "doc_id"))
    return (
        dealt.withColumn("in_run", in_run)
        .join(with_slots, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("run") == F.col("of_run")))
        .select("row", "start", "blocks", (F.col("start") + F.col("in_run") - 1).alias("number"))
        .withColumn("at", F.get("blocks", (F.floor(F.col("number") / block_rows) - first_block).cast("int")))
        .select("row", "number", "at.block", "at.slot")
    )


def mix(docs: DataFrame, weights: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give every document its slot and its position in the mixture.

    ``docs`` needs the columns doc_id and source and keeps all others;
    ``weights`` (source, weight) names every source of ``docs``, and
    documents of a source that it lacks are an error. A null source is a
    source like any other. Sources of weight 0, null or less come after all
    others. Repeated rows get a place each. An empty table
    gives an empty result. Columns of ``docs`` named like those added are
    replaced.

    Adds ``block`` (number of the block within its source), ``slot`` and
    ``position``. Sorting by ``position`` gives the mixture; positions have
    gaps where a source has run out or its last block is not full.
    """
    whole_rows = docs.drop("block", "slot", "position").select("doc_id", "source", F.struct("*").alias("row"))
    position = F.col("slot") * block_rows + F.col("number") % block_rows
    return placed(whole_rows, schedule(docs, weights, block_rows), block_rows).select(
        "row.*", "block", "slot", position.alias("position")
    )


def in_mixed_order(docs: DataFrame, weights: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The documents with the columns they have, sorted by their position in the mixture.

    Written to files, each file holds one stretch of the mixture.
    """
    mixed = mix(docs, weights, block_rows)
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select(*docs.columns)
