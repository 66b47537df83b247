"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors, each lane modulo 2**16. So the order of
paragraphs doesn't matter, and a paragraph is inserted or deleted by adding
or subtracting its vector (``add``, ``subtract``) without reading the rest. A
vector has two parts:

* ``IDENTITY_LANES`` lanes hashed from the whole paragraph, which tell
  multisets of paragraphs apart.
* ``LIKENESS_LANES`` lanes to each of which every piece of three words in the
  paragraph adds 1 or -1, as the bits of its hash say. A piece starts at every
  word (the last two are shorter), so an edit changes only the pieces around
  it. The sums of two
  documents are the closer, the more pieces they share, which is what
  ``likeness`` estimates, with a standard error of about a tenth.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY_LANES = 16
LIKENESS_LANES = 128
#: Matches a word; its group is the piece that starts there.
PIECE = r"(?=(\S++(?:\s++\S++){0,2}+))\S++"
#: The lowest bit of either half of a 64-bit number: one sum counts both.
HALVES = (1 << 32) + 1
LOW_HALF = (1 << 32) - 1


def _lane(value: Column) -> Column:
    """A sum modulo 2**16, as a signed number."""
    return (F.pmod(value + (1 << 15), F.lit(1 << 16)) - (1 << 15)).cast("short")


def add(left: Column, right: Column) -> Column:
    """Fingerprint of all paragraphs of two documents together."""
    return F.zip_with(left, right, lambda a, b: _lane(a.cast("long") + b))


def subtract(left: Column, right: Column) -> Column:
    """Fingerprint of a document without the paragraphs of another that it contains."""
    return F.zip_with(left, right, lambda a, b: _lane(a.cast("long") - b))


def _energy(lanes: Column) -> Column:
    """Sum of squares of the likeness lanes."""
    likeness_lanes = F.slice(lanes, IDENTITY_LANES + 1, LIKENESS_LANES)
    return F.aggregate(likeness_lanes, F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of pieces that two documents have in common, 0 to 1.

    1 if the fingerprints are equal, and below 1 if they are not.
    """
    size = _energy(left) + _energy(right)
    estimate = 1 - _energy(subtract(left, right)) / F.when(size > 0, size)
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(estimate, F.lit(0.999))))


def as_text(lanes: Column) -> Column:
    """A fingerprint as four hexadecimal digits for each lane."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.right(F.hex(x + (1 << 16)), F.lit(4))), ""))


def fingerprint(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprint of the texts of each key, as an array of lanes.

    Paragraphs are what line feeds separate; blank ones count too. Null and
    empty texts consist of one empty paragraph. Texts that share a key are
    fingerprinted as one document. Sums begin where a text is stored, so of a
    text of any length one row goes on.

    Columns: the keys, fingerprint.
    """
    wholes, halves = range(IDENTITY_LANES // 4), range(32)
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("paragraph"))
    pieces = paragraphs.select(
        *keys,
        *(F.xxhash64(F.lit(seed), "paragraph").alias(f"whole{seed}") for seed in wholes),
        F.posexplode_outer(F.regexp_extract_all("paragraph", F.lit(PIECE), F.lit(1))).alias("at", "piece"),
    )
    seeds = range(LIKENESS_LANES // 64)
    bits = pieces.withColumns({f"bits{seed}": F.xxhash64(F.lit(seed), "piece") for seed in seeds})
    sums = {"n": F.count("piece")}
    for seed in wholes:
        for part in range(4):
            value = F.shiftrightunsigned(f"whole{seed}", 16 * part).bitwiseAND(F.lit(0xFFFF))
            sums[f"whole{seed}_{part}"] = F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, value).otherwise(0))
    for seed in seeds:
        for shift in halves:
            both = F.shiftright(f"bits{seed}", shift).bitwiseAND(F.lit(HALVES))
            sums[f"bits{seed}_{shift}"] = F.sum(F.when(F.col("piece").isNotNull(), both).otherwise(0))
    summed = bits.groupBy(*keys).agg(*(value.alias(name) for name, value in sums.items()))

    identity = F.array(*(F.col(f"whole{seed}_{part}") for seed in wholes for part in range(4)))
    counted = F.array(*(F.col(f"bits{seed}_{shift}") for seed in seeds for shift in halves))
    ones = F.concat(
        F.transform(counted, lambda x: x.bitwiseAND(F.lit(LOW_HALF))),
        F.transform(counted, lambda x: F.shiftrightunsigned(x, 32)),
    )
    lanes = F.concat(identity, F.transform(ones, lambda x: 2 * x - F.col("n")))
    return summed.select(*keys, F.transform(lanes, _lane).alias("fingerprint"))
