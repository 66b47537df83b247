"""Exact deduplication with frequent texts split off before the shuffle.

A Misra-Gries summary of each partition finds the digests that repeat most.
Their winners are counted exactly, broadcast, and decide their copies where
those are stored, so the largest groups never meet in one task. All other
digests are grouped by an ordinary shuffle of 40 bytes a row; texts never
leave the partition they are read in.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.staging import Staging, ascii_lower, text_or_empty

#: Counters of a Misra-Gries summary; at most one more digest is broadcast.
SUMMARY_SIZE = 1024


def merge_counts(counts: dict[bytes, int], more: dict[bytes, int], size: int) -> dict[bytes, int]:
    """Add up two Misra-Gries summaries and shrink the sum to ``size`` counters.

    Subtracting the largest count that has to go from all others keeps the
    promise of the summary: a count is too low by at most 1/(size + 1) of the
    rows seen, so whatever is more frequent than that is still there.
    """
    total = dict(counts)
    for key, n in more.items():
        total[key] = total.get(key, 0) + n
    if len(total) <= size:
        return total
    surplus = sorted(total.values(), reverse=True)[size]
    return {key: n - surplus for key, n in total.items() if n > surplus}


def frequent_digests(digests: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """At most ``size + 1`` digests, among them each that has 2/(size + 1) of all rows or more."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            found = pc.value_counts(batch.column(0))
            counts = merge_counts(counts, dict(zip(found.field(0).to_pylist(), found.field(1).to_pylist())), size)
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(counts.keys(), pa.binary()), "seen": pa.array(counts.values(), pa.int64())}
        )

    rows = digests.count()
    return (
        digests.select("digest")
        .mapInArrow(summarise, "digest binary, seen long")
        .groupBy("digest")
        .agg(F.sum("seen").alias("seen"))
        # the counts add up to the rows at most, so no more than size + 1 can reach this
        .where((F.col("seen") > 1) & (F.col("seen") >= rows / (size + 1)))
        .select("digest")
    )


def exact_duplicates(docs: DataFrame, summary_size: int = SUMMARY_SIZE) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal if they are identical after lower-casing A-Z; null counts
    as empty, and empty texts form a group like any other. The row with the
    largest ``doc_id`` stays. Rows that repeat a ``doc_id`` share its
    decision; a null ``doc_id`` never wins against another and stays only in
    a group that has no other. Columns besides ``doc_id`` and ``text`` are not
    read. An empty table gives an empty result.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    staging = Staging(docs.sparkSession, "exact-dedup")
    digests = staging.write(
        docs.select("doc_id", F.unhex(F.sha2(ascii_lower(text_or_empty()), 256)).alias("digest"))
    )
    group = (F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    frequent = F.broadcast(frequent_digests(digests, summary_size))
    winners = F.broadcast(staging.write(digests.join(frequent, "digest", "left_semi").groupBy("digest").agg(*group)))
    others = digests.join(winners, "digest", "left_anti")
    repeated = others.groupBy("digest").agg(*group).where("group_size > 1")
    decided = digests.join(winners, "digest").unionByName(
        others.join(repeated, "digest", "left").withColumns(
            {
                "keep_id": F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")),
                "group_size": F.coalesce("group_size", F.lit(1)),
            }
        )
    )
    return decided.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


#: DuckDB statement of what ``exact_duplicates`` returns for the ``documents`` table.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
