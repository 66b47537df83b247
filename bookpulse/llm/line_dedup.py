"""Removing lines that repeat an earlier line of the corpus, exactly or but for a few edits.

Two lines are near if a few edits turn one into the other, wherever these lie:
single characters that are replaced, added or removed. How many are allowed
grows with the length of the line.

Near lines are found by a segment-partition join. A line is cut into one
segment more than edits are allowed, so one segment stays whole. Half of the
segments are counted from the start and half from the end. The first whole
one of its half has exactly one edit for each segment before it, so it is
looked up only as far from its own place as these can move it. What is looked
up is the smallest hash of the short pieces of a segment, which mostly stays
the same from one place to the next.

Most lines that share a key are not near. Each key comes with an outline of
its line, a few counts of characters, and only lines whose outlines are as
close as the edits allow are fetched. They are compared by counts of their
characters and three-character pieces and then by their edits. Very many
lines under one key are compared block by block, so no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.chunks import in_parts
from bookpulse.llm.staging import Staging, text_or_empty

#: Edits allowed in a long line, enough for a changed word.
MAX_EDITS = 8
#: A line may have one edit for so many characters; shorter ones are near others by chance.
CHARS_PER_EDIT = 12
#: Lines of nothing else are blank and stay.
BLANKS = " \t\r\f\v\u00a0\u3000"
#: Lines that share a key are compared in blocks of about so many.
GROUP_LINES = 1000
#: Pieces of a segment have at least so many characters, if the segment has, and at most ``SPARE`` fewer than it.
PIECE = 12
SPARE = 16
#: Counters for the characters of a line and for its three-character pieces.
LETTERS = 32
COUNTERS = 256
#: Odd numbers that spread hashes over 64 bits.
BASE = 0x9E3779B97F4A7C15
SPREAD = 0xD6E8FEB86659FD93

#: The lowest bits of a key tell those of the first and the last segment from the others.
FIRST, LAST, KINDS = 1, 2, 3

MEMBERS = "key long, doc_id long, at int, line string"


def _shared_run(left: str, at: int, right: str, to: int) -> int:
    """How many characters from ``at`` and ``to`` on are the same."""
    start, step, growing = at, 1, True
    while step:
        if at + step <= len(left) and right.startswith(left[at : at + step], to):
            at, to = at + step, to + step
            step = 2 * step if growing else step >> 1
        else:
            step, growing = step >> 1, False
    return at - start


def within_edits(left: str, right: str, limit: int) -> bool:
    """Whether at most ``limit`` edits turn one text into the other.

    For each number of edits and each difference between the positions in
    both texts, only the furthest position that can be reached counts.
    """
    goal = len(left) - len(right)
    if abs(goal) > limit:
        return False
    reached: dict[int, int] = {}
    for edits in range(limit + 1):
        before, reached = reached, {}
        spare = limit - edits
        for ahead in range(max(-edits, goal - spare), min(edits, goal + spare) + 1):
            at = 0
            if edits:
                at = max(before.get(ahead, -2) + 1, before.get(ahead - 1, -2) + 1, before.get(ahead + 1, -2))
                at = min(at, len(left), len(right) + ahead)
            if at < max(0, ahead):
                continue
            at += _shared_run(left, at, right, at - ahead)
            if ahead == goal and at == len(left):
                return True
            reached[ahead] = at
    return False


def _classes(lengths: np.ndarray) -> np.ndarray:
    """Shortest length whose lines are cut as those of each length are.

    These are multiples of ``CHARS_PER_EDIT`` while each allows one edit more
    and later the lengths of which only two leading binary digits aren't zero.
    """
    unit = np.frexp(np.maximum(lengths, 8))[1] - 2
    return np.where(lengths < 8 * CHARS_PER_EDIT, lengths // CHARS_PER_EDIT * CHARS_PER_EDIT, lengths >> unit << unit)


def _cuts(classes: np.ndarray, max_edits: int) -> np.ndarray:
    """Edits allowed for lines of each class, at most, and the width of their segments: one row each."""
    most = np.where(classes < 8 * CHARS_PER_EDIT, classes, classes * 3 // 2)
    edits = np.minimum(max_edits, most // CHARS_PER_EDIT)
    return np.stack([edits, classes // (edits + 1)])


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit spread over the others."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(SPREAD)
    return hashes ^ hashes >> np.uint64(32)


def segment_keys(lines: list[str], max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lines, one line after the other, and how many each has; two lines that are near have one in common.

    The longer line of a pair decides where segments lie, so a line is also
    looked up as its longer partners are cut. Segments of one width lie at
    the same places in all lines, counted from the nearer end.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(np.uint64)
    # a piece's hash is a polynomial of its characters, the difference of two sums moved to exponent zero
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * _powers(BASE, len(codes)))])
    back = _powers(pow(BASE, -1, 1 << 64), len(codes))
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = np.cumsum(lengths)
    longest = _classes(lengths + np.minimum(max_edits, lengths // (CHARS_PER_EDIT - 1)))
    own_edits, own_width = _cuts(_classes(lengths), max_edits)
    longest_edits, longest_width = _cuts(longest, max_edits)
    # the edits that are left must make up for all that the line is shorter
    longest_spare = longest_edits - np.maximum(0, longest - lengths)
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for width in np.union1d(own_width, longest_width).tolist():
        edits = np.maximum(own_edits * (own_width == width), longest_edits * (longest_width == width))
        spare = np.maximum(own_edits * (own_width == width), longest_spare * (longest_width == width))
        piece = width - min(max(width - PIECE, 0), SPARE)
        for segment in range(edits.max() + 1):
            moved, from_end = segment >> 1, segment & 1
            members = np.flatnonzero(edits >= max(segment, 1))
            if from_end:
                first = ends[members] - (moved + 1) * width
            else:
                first = ends[members] - lengths[members] + moved * width
            if not len(members):
                continue
            # a row for each place of a piece, a column for each line
            at = np.arange(-moved, moved + width - piece + 1)[:, None] + first
            smallest = _mixed((sums.take(at + piece) - sums.take(at)) * back.take(at))
            span = 1
            while span < width - piece + 1:
                step = min(span, width - piece + 1 - span)
                smallest, span = np.minimum(smallest[:-step], smallest[step:]), span + step
            outwards = np.arange(-moved, moved + 1)[:, None] * (-1 if from_end else 1)
            new = outwards <= spare[members] - moved
            new[1:] &= (smallest[1:] != smallest[:-1]) | ~new[:-1]
            owners.append(members[new.nonzero()[1]])
            found = smallest[new] * np.uint64(BASE) + np.uint64(xxhash.xxh3_64_intdigest(f"{width} {segment}"))
            keys.append(found & np.uint64(~KINDS % (1 << 64)) | np.uint64(0 if moved else LAST if from_end else FIRST))
    owner = np.concatenate(owners)
    by_line = np.concatenate(keys).view(np.int64)[np.argsort(owner, kind="stable")]
    return by_line, np.bincount(owner, minlength=len(lines))


def outlines(lines: list[str], max_edits: int) -> np.ndarray:
    """Eight bytes for each line that tell most lines apart that aren't near: seven counts of characters, and its edits."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    counter = np.repeat(np.arange(len(lines)) * 8, lengths) + codes % 7
    counts = np.bincount(counter, minlength=len(lines) * 8).reshape(len(lines), 8)
    counts[:, 7] = np.minimum(np.minimum(max_edits, lengths // CHARS_PER_EDIT), 127)
    return counts.astype(np.uint8).view(np.int64).ravel()


def _one_way(apart: np.ndarray) -> np.ndarray:
    """Sum of what is above zero in each row, or of what is below it, whichever is more."""
    return (np.abs(apart).sum(axis=1, dtype=np.int32) + np.abs(apart.sum(axis=1, dtype=np.int32))) >> 1


def may_be_near(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether the outlines (rows of eight bytes) of two lines allow that these are near."""
    # counts start again after 255, so more edits than a signed byte holds can't be judged
    apart = (left[:, :7] - right[:, :7]).view(np.int8).astype(np.int16)
    edits = np.maximum(left[:, 7], right[:, 7])
    return (_one_way(apart) <= edits) | (edits == 127)


def _distinct_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    """The earliest place of each different line that isn't blank: line (a hash), place, outline, keys.

    Short lines have no keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, size=1 << 20):
            found: dict[str, tuple] = {}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for at, line in enumerate(text.split("\n")):
                    if line.strip(BLANKS) and (line not in found or (doc_id, at) < found[line]):
                        found[line] = (doc_id, at)
            docs, places = zip(*found.values()) if found else ((), ())
            keys, counts = segment_keys(list(found), max_edits)
            numbers = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(numbers.view(np.int64)),
                    pa.array(docs, pa.int64()),
                    pa.array(places, pa.int32()),
                    pa.array(outlines(list(found), max_edits)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(keys)),
                ],
                names=["line", "doc_id", "at", "outline", "keys"],
            )

    lines = texts.mapInArrow(run, "line long, doc_id long, at int, outline long, keys array<long>")
    return lines.groupBy("line").agg(F.min(F.struct("doc_id", "at", "outline", "keys")).alias("first")).select("line", "first.*")


def _in_blocks(met: DataFrame) -> DataFrame:
    """A key for each pair of blocks in place of a key that very many lines share: key, doc_id, at."""
    blocks = F.ceil(F.col("n") / GROUP_LINES)
    own = F.pmod(F.xxhash64("doc_id", "at"), blocks)
    few = met.where(blocks == 1).select("key", "doc_id", "at")
    many = met.where(blocks > 1).select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    key = pair.bitwiseAND(F.lit(~KINDS)).bitwiseOR(F.col("key").bitwiseAND(F.lit(KINDS)))
    return few.union(many.select(key.alias("key"), "doc_id", "at"))


def _with_lines(texts: DataFrame, met: DataFrame) -> DataFrame:
    """The lines at the places that share a key, under each of their keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, size=1 << 20):
            rows = []
            for doc_id, text, places, keys in zip(*(column.to_pylist() for column in batch.columns)):
                lines = text.split("\n")
                rows.extend((key, doc_id, at, lines[at]) for at, key in zip(places, keys))
            columns = zip(*rows) if rows else [()] * 4
            types = (pa.int64(), pa.int64(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, types)], names=["key", "doc_id", "at", "line"])

    wanted = met.groupBy("doc_id").agg(F.collect_list(F.struct("at", "key")).alias("wanted"))
    found = texts.join(wanted, "doc_id").select("doc_id", "text", "wanted.at", "wanted.key")
    return found.mapInArrow(run, MEMBERS)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of batches that are sorted by key, cut only where the key changes."""
    rest = None
    for batch in in_parts(batches, size=1 << 20):
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        keys = batch.column(0).to_numpy()
        others = np.flatnonzero(keys != keys[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None:
        yield rest


def _piece_counts(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How many characters, and how many three-character pieces, of each line fall to each counter.

    An edit adds and removes one character at most, and three pieces.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    owner = np.repeat(np.arange(len(lines)), lengths)
    single = np.bincount(owner * LETTERS + codes % LETTERS, minlength=len(lines) * LETTERS)
    inside = owner[2:] == owner[:-2]
    pieces = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    counter = (pieces * np.uint32(0xC2B2AE3D) >> np.uint32(16)) % COUNTERS
    counts = np.bincount(owner[2:][inside] * COUNTERS + counter[inside], minlength=len(lines) * COUNTERS)
    return single.reshape(-1, LETTERS).astype(np.int16), counts.reshape(-1, COUNTERS).astype(np.int16)


def _near_an_earlier(members: DataFrame, max_edits: int) -> DataFrame:
    """Lines that are near an earlier line with the same key: doc_id, at."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            keys, lines = batch.column(0).to_numpy(), batch.column(3).to_pylist()
            letters, pieces = _piece_counts(lines)
            lengths = np.fromiter(map(len, lines), np.int64, len(lines))
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            before = np.arange(len(keys)) - np.repeat(starts, np.diff([*starts, len(keys)]))
            near, kinds = np.zeros(len(keys), bool), (keys & KINDS).tolist()
            width = _cuts(_classes(lengths), max_edits)[1]
            back, left = 1, np.flatnonzero(before)
            while len(left):  # compare each line with the one so many rows before it
                longer = np.maximum(lengths[left], lengths[left - back])
                limits = np.minimum(max_edits, longer // CHARS_PER_EDIT)
                widths = np.where(lengths[left] == longer, width[left], width[left - back])
                alike = _one_way(letters[left] - letters[left - back]) <= limits
                likely = left[alike]
                alike[alike] = _one_way(pieces[likely] - pieces[likely - back]) <= 3 * limits[alike]
                for at, whole, limit in zip(*(column[alike].tolist() for column in (left, widths, limits))):
                    line, other = lines[at], lines[at - back]
                    kind = kinds[at]
                    if kind != FIRST and line[:whole] == other[:whole]:
                        continue  # compared under the key of the first segment
                    if not kind and line[-whole:] == other[-whole:]:
                        continue  # compared under the key of the last segment
                    # equal lines are one row that the table repeats
                    near[at] = line != other and within_edits(line, other, limit)
                back += 1
                left = left[(before[left] >= back) & ~near[left]]
            yield batch.select(["doc_id", "at"]).filter(pa.array(near))

    grouped = members.repartition("key").sortWithinPartitions("key", "doc_id", "at")
    return grouped.mapInArrow(run, "doc_id long, at int")


def _with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those that may be near another with the same key: key, doc_id, at.

    Near lines share many keys, so the new key stands for the lines that are
    left of a group, and those of equal groups become one. Groups that may go
    on in another batch, and large ones, stay as they are.
    """
    for batch in filter(len, batches):
        keys = batch.column(0).to_numpy()
        shared = np.ones(len(keys), bool)
        shared[1:-1] = (keys[1:-1] == keys[:-2]) | (keys[1:-1] == keys[2:])
        batch = batch.filter(pa.array(shared))
        keys, docs, places, lines = (column.to_numpy() for column in batch.columns)
        lines = lines.view(np.uint8).reshape(-1, 8)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff([*starts, len(keys)])
        whole = sizes > GROUP_LINES
        whole[[0, -1]] = True
        stay = np.repeat(whole, sizes)
        before = np.where(stay, 0, np.arange(len(keys)) - np.repeat(starts, sizes))
        back, left = 1, np.flatnonzero(before)
        while len(left):  # compare each row with the one so many rows before it
            alike = left[may_be_near(lines[left], lines[left - back])]
            stay[alike] = stay[alike - back] = True
            back += 1
            left = left[before[left] >= back]
        numbers = _mixed(docs.view(np.uint64) * np.uint64(BASE) + places.astype(np.uint64))
        together = np.repeat(np.add.reduceat(numbers * stay, starts).view(np.int64), sizes)
        keys = np.where(np.repeat(whole, sizes), keys, together & ~KINDS | keys & KINDS)
        found = pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns[1:3]], names=["key", "doc_id", "at"])
        yield found.filter(pa.array(stay))


def _shared_keys(lines: DataFrame, staging: Staging) -> DataFrame:
    """Keys under which several lines may be near, with the places of these: key, doc_id, at."""
    keyed = lines.select(F.explode("keys").alias("key"), "doc_id", "at", "outline")
    by_key = keyed.repartition("key").sortWithinPartitions("key")
    partners = staging.write(by_key.mapInArrow(_with_partners, "key long, doc_id long, at int").distinct())
    shared = partners.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = staging.write(_in_blocks(partners.join(shared, "key")))
    staging.drop(partners)
    return met


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The documents without lines that repeat an earlier line, exactly or nearly.

    Nearly means that at most ``max_edits`` characters, anywhere in the line,
    were replaced, added or removed; of a line's length, each
    ``CHARS_PER_EDIT`` characters allow one, so the shortest lines go only if
    they repeat one exactly. Earlier is a smaller ``doc_id``, or the same and
    further up; lines are judged as given, not on what is left. Blank lines
    stay. A document may end up empty, but none is dropped. Null texts become
    empty. Documents without a ``doc_id`` stay as they are and aren't
    compared; rows that repeat one must be equal and count as one document.
    An empty table gives an empty result.

    Keeps all columns, with the new ``text``, and adds n_lines and n_removed
    (in place of columns of that name).
    """
    staging = Staging(docs.sparkSession, "line-dedup")
    texts = docs.where("doc_id is not null").select("doc_id", text_or_empty().alias("text"))
    lines = staging.write(_distinct_lines(texts, max_edits))
    met = _shared_keys(lines, staging)
    places = staging.write(lines.select("doc_id", "at"))
    staging.drop(lines)
    near = staging.write(_near_an_earlier(_with_lines(texts, met), max_edits).distinct())
    staging.drop(met)
    stay = places.join(near, ["doc_id", "at"], "left_anti")
    stay = staging.write(stay.groupBy(F.col("doc_id").alias("of")).agg(F.array_sort(F.collect_list("at")).alias("stay")))

    others = [name for name in docs.columns if name not in ("text", "n_lines", "n_removed")]
    split = docs.select(F.struct(*others).alias("row"), "doc_id", F.split(text_or_empty(), "\n").alias("lines"))
    chosen = F.coalesce("stay", F.array().cast("array<int>"))
    kept = F.filter(
        "lines",
        lambda line, at: (F.btrim(line, F.lit(BLANKS)) == "") | F.array_contains(chosen, at) | F.col("doc_id").isNull(),
    )
    return (
        split.join(stay, F.col("doc_id") == F.col("of"), "left")
        .withColumn("kept", kept)
        .select(
            "row.*",
            F.array_join("kept", "\n").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
        )
    )
