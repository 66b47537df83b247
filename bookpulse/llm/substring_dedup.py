"""Removing passages that repeat anywhere in the corpus, by difference-cover anchors.

A passage of ``window`` words repeats if the same words in the same order
start earlier: in a document of smaller ``doc_id``, or before it in the same
document. Hashing every window of the corpus would move more data than the
corpus has, so repeats are found in two steps.

1. Anchors: shorter runs of words are hashed only where their position modulo
   a period belongs to a difference cover. Whatever the positions of two equal
   windows, some offset below the period takes both to cover positions, so
   they share an aligned anchor. Anchors that occur once rule out their
   surroundings.
2. Extension: whole windows are hashed only around repeated anchors, and the
   earliest of each is kept.

A task sends one row for all copies of a run that it meets together, so a
passage in a third of all documents doesn't gather in one task. Equality is
that of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.chunks import in_parts
from bookpulse.llm.staging import Staging, text_or_empty

#: Period and positions: every difference modulo the period is one between two of the positions.
DIFFERENCE_COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
MULTIPLIER = 0x9E3779B97F4A7C15
RUNS = "key long, is_copy boolean, has_copy boolean, doc_id long, at int"


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word, words being what ASCII white space separates."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, from hashes of runs half as wide."""
    if len(words) < width:
        return words[:0]
    if width == 1:
        return words
    half = width // 2
    left, right = run_hashes(words, width - half), run_hashes(words, half)
    count = len(words) - width + 1
    shifted = right[width - half : width - half + count]
    return left[:count] * np.uint64(pow(MULTIPLIER, half, 1 << 64)) + (shifted ^ (shifted >> np.uint64(29)))


def period_for(window: int) -> int:
    """The longest period that leaves an anchor a third of the window."""
    return max(period for period in DIFFERENCE_COVERS if 3 * period <= 2 * window or period == 1)


def _runs(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Rows for the hashed runs of some documents, given as (doc_id, hashes, positions).

    The earliest of equal runs stands for them in the comparison with other
    tasks (``has_copy`` if there are more). The others are known to be copies
    and get a key of their own, so they spread out.
    """
    keys = np.concatenate([hashes for _, hashes, _ in found] or [np.empty(0, np.uint64)])
    places = np.concatenate([at for _, _, at in found] or [np.empty(0, np.int64)]).astype(np.int32)
    docs = np.repeat(np.array([doc for doc, _, _ in found], np.int64), [len(at) for _, _, at in found])
    order = np.lexsort((places, docs, keys))
    keys, places, docs = keys[order], places[order], docs[order]
    same_key = keys[1:] == keys[:-1]
    # the same place again is a row that the table repeats, no copy
    new = np.append(True, ~(same_key & (docs[1:] == docs[:-1]) & (places[1:] == places[:-1])))[: len(keys)]
    keys, places, docs = keys[new], places[new], docs[new]
    is_copy = np.append(False, keys[1:] == keys[:-1])[: len(keys)]
    has_copy = np.append(is_copy[1:], False)[: len(keys)]
    spread = (docs.astype(np.uint64) << np.uint64(24)) + places.astype(np.uint64)
    return pa.RecordBatch.from_pydict(
        {
            "key": np.where(is_copy, spread, keys).view(np.int64),
            "is_copy": is_copy,
            "has_copy": has_copy,
            "doc_id": docs,
            "at": places,
        }
    )


def _hashed(texts: DataFrame, choose: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Runs that ``choose`` takes from each document, given its word hashes and its marks, if any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = []
            for doc_id, text, *marks in zip(*(column.to_pylist() for column in batch.columns[:2]), *batch.columns[2:]):
                found.append((doc_id, *choose(word_hashes(text), *(mark.values.to_numpy() for mark in marks))))
            yield _runs(found)

    return texts.mapInArrow(run, RUNS)


def _places(runs: DataFrame) -> DataFrame:
    """Positions by document: doc_id, places."""
    return runs.groupBy("doc_id").agg(F.collect_list("at").alias("places"))


def repeated_starts(docs: DataFrame, window: int, staging: Staging) -> DataFrame:
    """Where windows start whose words also start earlier: doc_id, places."""
    period = period_for(window)
    cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    texts = docs.where("doc_id is not null").select("doc_id", text_or_empty().cast("binary").alias("text"))

    def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = run_hashes(words, window - period + 1) if len(words) >= window else words[:0]
        at = np.flatnonzero(np.resize(cover, len(hashes)))
        return hashes[at], at

    def windows(words: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = run_hashes(words, window)
        seen = np.cumsum(np.bincount(repeated + 1, minlength=len(words) + period))
        at = np.flatnonzero(seen[period : period + len(hashes)] > seen[: len(hashes)])
        return hashes[at], at

    same = Window.partitionBy("key", "is_copy")
    repeated = _hashed(texts, anchors).withColumn("n", F.count("*").over(same)).where("is_copy or has_copy or n > 1")
    marked = staging.write(_places(repeated))
    first = F.min(F.struct("doc_id", "at")).over(same)
    later = _hashed(texts.join(marked, "doc_id"), windows).withColumn("first", first)
    return staging.write(_places(later.where("is_copy or first != struct(doc_id, at)")))


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each document without the words of passages that occur earlier in the corpus.

    A word goes if any window of ``window`` consecutive words that covers it
    starts earlier elsewhere, judged on the texts as given. Words are what
    ASCII white space separates; kept words are joined by one space. Null and
    empty texts have no words, and texts shorter than a window stay whole.
    Documents without a ``doc_id`` stay whole too and aren't compared. Rows
    that repeat a ``doc_id`` must be equal; they count as one document. Other
    columns are not read; an empty table gives an empty result.

    Columns: doc_id, n_words, n_removed, kept_text.
    """
    staging = Staging(docs.sparkSession, "substring-dedup")
    starts = repeated_starts(docs, window, staging)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = text.split()
                if not places.is_valid:
                    rows.append((len(words), 0, b" ".join(words)))
                    continue
                edges = np.bincount(places.values.to_numpy(), minlength=len(words) + 1)
                covering = np.cumsum(edges)
                covering[window:] -= covering[:-window].copy()
                kept = [words[at] for at in np.flatnonzero(covering[: len(words)] == 0).tolist()]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n_words, n_removed, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    return texts.join(starts, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string"
    )
