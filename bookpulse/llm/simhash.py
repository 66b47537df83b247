"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are looked up by multi-index hashing. Each is cut into two
segments of 32 bits, and a table lists the fingerprints by each segment. Of
two fingerprints at most r bits apart, one segment differs in at most r / 2,
so each fingerprint looks up all codes of that small Hamming ball, segment by
segment, and complete distances are verified on what the table returns.

Where very many fingerprints share a segment, the table lists them by the
codes around their other segment too, and lookups go on to the codes around
theirs until the two meet. Such a code lies near a bounded number of
fingerprints, so no lookup returns many, however crowded the segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.components import connected_components
from bookpulse.llm.staging import Staging, text_or_empty

SHINGLE_SEED = 42
#: Shingles whose bits are counted at once.
COUNTED = 100_000
SEGMENT_BITS = 32
#: A segment that more fingerprints share is looked up together with the other one.
CROWDED = 64
#: Balls around a segment have 529 codes at this distance, and ten times as many beyond it.
MAX_BITS = 4


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, A-Z lower-cased.

    Words are what ASCII white space separates. A text with fewer words than
    a shingle takes is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    spans = zip(starts, ends[shingle_words - 1 :] or ends[-1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start : end - 1], SHINGLE_SEED) for start, end in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), COUNTED):
        part = hashes[first : first + COUNTED].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every document; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(compute, "doc_id long, fingerprint long")


def ball(radius: int) -> Column:
    """All changes of at most ``radius`` bits to a segment, as an array of numbers to XOR with."""
    bits = [1 << bit for bit in range(SEGMENT_BITS)]
    changes = [sum(chosen) for size in range(radius + 1) for chosen in combinations(bits, size)]
    return F.array(*(F.lit(change).cast("long") for change in changes))


def near_links(codes: DataFrame, max_bits: int, staging: Staging) -> DataFrame:
    """All pairs of distinct fingerprints at most ``max_bits`` apart: fingerprint, other (the larger).

    Lookups have many times the rows that Spark expects of them, and the tables
    grow with the documents, so all are joined by merging, never broadcast.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    high = F.shiftrightunsigned("fingerprint", SEGMENT_BITS)
    halves = F.array(
        F.struct(F.lit(0).alias("segment"), low.alias("code"), high.alias("rest")),
        F.struct(F.lit(1).alias("segment"), high.alias("code"), low.alias("rest")),
    )
    table = codes.select("fingerprint", F.inline(halves))
    sizes = table.groupBy("segment", "code").agg((F.count("*") > CROWDED).alias("crowded"))
    table = staging.write(table.join(sizes.hint("merge"), ["segment", "code"]))

    lookups = table.select("segment", "code", "rest", "fingerprint", F.explode(ball(max_bits // 2)).alias("change"))
    lookups = lookups.withColumn("code", F.col("code").bitwiseXOR(F.col("change"))).hint("merge")
    listed = table.withColumnRenamed("fingerprint", "other")
    direct = lookups.join(listed.where("not crowded").drop("rest"), ["segment", "code"])

    # the table goes ``around`` bits towards the lookup, which goes the rest of the way
    around = (max_bits + 1) // 2
    further = listed.where("crowded").select("segment", "code", "other", "rest", F.explode(ball(around)).alias("step"))
    left = F.lit(max_bits - around) - F.bit_count("change")
    # crowded codes are few, so the codes around them are listed, not those around every fingerprint
    crowded = table.where("crowded").select("segment", "code").distinct()
    beside = crowded.select("*", F.explode(ball(max_bits // 2)).alias("change"))
    beside = beside.withColumn("own", F.col("code").bitwiseXOR(F.col("change"))).hint("merge")
    onward = (
        table.select("segment", F.col("code").alias("own"), "rest", "fingerprint")
        .join(beside, ["segment", "own"])
        .select("*", F.explode(ball(max_bits - around)).alias("step"))
        .where(F.bit_count("step") <= F.greatest(left, F.lit(0)))
    )
    meeting = F.col("rest").bitwiseXOR(F.col("step"))
    further = further.withColumn("rest", meeting).hint("merge")
    met = onward.withColumn("rest", meeting).join(further, ["segment", "code", "rest"])

    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = direct.select("fingerprint", "other").union(met.select("fingerprint", "other"))
    return pairs.where(F.col("fingerprint") < F.col("other")).where(distance <= max_bits).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits (0 to 4)
    are linked, and whatever links connect is a group, named by its smallest
    ``doc_id``. Null, empty and blank texts have fingerprint 0 and are linked
    like others. A null ``doc_id`` names no group unless it has no other.
    Repeated rows each get their row; other columns are not read; an empty
    table gives an empty result.

    Columns: doc_id, fingerprint (long), component_id.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    staging = Staging(docs.sparkSession, "simhash")
    marked = staging.write(fingerprints(docs, shingle_words))
    codes = staging.write(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = near_links(codes, max_bits, staging)
    for end in ("fingerprint", "other"):
        named = codes.select(F.col("fingerprint").alias(end), F.col("first_id").alias(f"{end}_id"))
        links = links.join(named.hint("merge"), end)
    groups = connected_components(links.select("fingerprint_id", "other_id"), staging)
    named = codes.join(groups.hint("merge"), F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without those that have a near duplicate of smaller ``doc_id`` in their group.

    All columns are kept. Rows that repeat the ``doc_id`` that stays all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)
