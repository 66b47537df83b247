"""Byte-level BPE over columns of tokens, inside Spark's tasks.

A word starts as one token for each of its bytes. A step looks neighbouring
tokens up in the merge table and contracts the leftmost pair of minimum rank
in every word at once, until no word has a pair left to merge. Long words are
merged by a recursive DuckDB query, which takes fewer steps. Spark deals out
the documents; each task encodes the words it hasn't met before. Decoding
strings the vocabulary's bytes together in order.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.chunks import ChunkEncoder, in_parts
from bookpulse.llm.staging import text_or_empty

#: Split pattern that belongs to the vocabulary: contractions, letters, digits, other signs, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Bytes from which a word counts as long, and words or pieces of text that a worker remembers.
LONG_WORD, KNOWN_WORDS = 64, 400_000

#: Merges in words that would take as many steps as they have bytes. Here a step merges the pair of minimum
#: rank wherever it stands in the word, and in a run of overlapping pairs each second. That comes to the
#: same: tokens that a merge forms can't take part in a pair of lower rank. ``left_over`` marks the tokens
#: of a word without pairs, which takes no further step.
MERGE_LONG_WORDS = """
WITH RECURSIVE parts AS (
    SELECT word, pos, token, false AS left_over FROM bytes
    UNION ALL
    SELECT word, pos, CASE WHEN merges THEN best ELSE token END, best IS NULL
    FROM (
        SELECT *, coalesce(lag(merges) OVER in_order, false) AS merged_into_previous
        FROM (
            SELECT *, coalesce(
                merged = best AND (n - coalesce(max(n) FILTER (merged IS DISTINCT FROM best) OVER in_order, 0)) % 2 = 1,
                false) AS merges
            FROM (
                SELECT word, pos, token, n, merged, min(merged) OVER (PARTITION BY word) AS best
                FROM (
                    SELECT word, pos, token, row_number() OVER in_order AS n, lead(token) OVER in_order AS next_token
                    FROM parts WHERE NOT left_over
                    WINDOW in_order AS (PARTITION BY word ORDER BY pos)
                ) LEFT JOIN merges ON token = first AND next_token = second
            )
            WINDOW in_order AS (PARTITION BY word ORDER BY pos)
        )
        WINDOW in_order AS (PARTITION BY word ORDER BY pos)
    )
    WHERE NOT merged_into_previous
)
SELECT word, token FROM parts WHERE left_over ORDER BY word, pos
"""

@dataclass(frozen=True)
class Vocabulary:
    """Tokens with their ranks, as text: a token in base64, a space and its rank on each line."""

    definition: str

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="ascii") as file:
            return cls(file.read())

    def ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(str.split, self.definition.splitlines())}


class Session:
    """A DuckDB session for one task at a time, with tables made of columns."""

    def __init__(self) -> None:
        self._session = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})

    def create(self, name: str, columns: dict) -> None:
        self._session.register("given", pa.table(columns))
        self._session.execute(f"CREATE TABLE {name} AS FROM given")
        self._session.unregister("given")

    def query(self, sql: str, name: str, columns: dict) -> pa.Table:
        """Result of a query over a table that exists only for it."""
        self._session.register(name, pa.table(columns))
        found = self._session.sql(sql).to_arrow_table()
        self._session.unregister(name)
        return found


class Merges:
    """The pairs of tokens that can be merged, and the merging of many words at once."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, first: np.ndarray, second: np.ndarray, merged: np.ndarray):
        pairs = self._pairs(first, second)
        order = np.argsort(pairs)
        self._known, self._merged = pairs[order], merged[order]

    @staticmethod
    def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) << 32 | second

    def _of(self, words: np.ndarray, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the tokens at these places and their next ones in the same word merge into."""
        after = np.minimum(at + 1, len(tokens) - 1)
        pairs = self._pairs(tokens[at], tokens[after])
        found = np.minimum(np.searchsorted(self._known, pairs), len(self._known) - 1)
        possible = (self._known[found] == pairs) & (words[at] == words[after]) & (after > at)
        return np.where(possible, self._merged[found], self.NONE)

    def merge(self, words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The given tokens of all words (numbers in ascending order) after all merges, in order."""
        done = []
        merged = self._of(words, tokens, np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            best = np.minimum.reduceat(merged.astype(np.int64) << 32 | np.arange(len(tokens)), starts)
            goes_on = best >> 32 < self.NONE
            at = best[goes_on] & 0xFFFFFFFF
            tokens[at] = merged[at]
            stay = np.repeat(goes_on, np.diff(starts, append=len(tokens)))
            done.append((words[~stay], tokens[~stay]))
            stay[at + 1] = False
            at = (np.cumsum(stay) - 1)[at]
            words, tokens, merged = words[stay], tokens[stay], merged[stay]
            changed = np.concatenate([at, at[at > 0] - 1])
            merged[changed] = self._of(words, tokens, changed)
        words, tokens = (np.concatenate(parts) for parts in zip(*done)) if done else (words, tokens)
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]


class Encoder:
    """Encodes texts, and remembers the words that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = ranks = vocabulary.ranks()
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self._split = regex.compile(PATTERN).findall
        self._words: dict[str, bytes] = {}
        merges = [
            (first, second, rank)
            for token, rank in ranks.items()
            for at in range(1, len(token))
            if (first := ranks.get(token[:at])) is not None and (second := ranks.get(token[at:])) is not None
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        self._merges = Merges(*columns)
        self._session = Session()
        self._session.create("merges", dict(zip(("first", "second", "merged"), columns)))
        self.encode = ChunkEncoder(self._encode_chunks, KNOWN_WORDS)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        cut = [self._split(chunk) for chunk in chunks]
        if len(self._words) > KNOWN_WORDS:
            self._words = {}
        known = self._words
        new = list({word for words in cut for word in words if word not in known})
        texts = [word.encode() for word in new]
        long = [len(text) > LONG_WORD for text in texts]
        for merge, are_long in ((self._merges.merge, False), (self._merge_long, True)):
            chosen = [at for at, is_long in enumerate(long) if is_long == are_long]
            known.update(zip([new[at] for at in chosen], self._merge(merge, [texts[at] for at in chosen])))
        return [b"".join([known[word] for word in words]) for words in cut]

    def _merge_long(self, words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = {"word": words, "pos": np.arange(len(words), dtype=np.int32), "token": tokens}
        merged = self._session.query(MERGE_LONG_WORDS, "bytes", parts)
        return merged["word"].to_numpy(), merged["token"].to_numpy()

    def _merge(self, merge: Callable[..., tuple[np.ndarray, np.ndarray]], words: list[bytes]) -> list[bytes]:
        """Token ids of each word; one that is a token itself isn't taken apart."""
        whole = [self._ranks.get(word) for word in words]
        rest = [word for word, token in zip(words, whole) if token is None]
        if not rest:
            return [token.to_bytes(4, "little") for token in whole]
        numbers = np.repeat(np.arange(len(rest), dtype=np.int32), [len(word) for word in rest])
        of_word, tokens = merge(numbers, self._of_byte[np.frombuffer(b"".join(rest), np.uint8)])
        ids = tokens.astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(of_word, minlength=len(rest)))
        found = (ids[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()))
        return [next(found) if token is None else token.to_bytes(4, "little") for token in whole]


class Decoder:
    """Turns token ids back into bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._bytes_of = {rank: token for token, rank in vocabulary.ranks().items()}

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """Texts of lists of token ids, given and returned as bytes."""
        return [b"".join(map(self._bytes_of.__getitem__, np.frombuffer(text, "<u4").tolist())) for text in texts]


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> Encoder:
    """The Python worker's own encoder, which stays for later tasks."""
    return Encoder(vocabulary)


@lru_cache(maxsize=1)
def decoder(vocabulary: Vocabulary) -> Decoder:
    """The Python worker's own decoder, which stays for later tasks."""
    return Decoder(vocabulary)


def encode(docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token ids of every document: doc_id, token_ids.

    The ids are little-endian unsigned 32-bit integers, end to end, without
    special tokens. Null and empty texts have none. Repeated rows and null
    ids of documents pass through, and so do the columns to ``keep``; others
    are not read. Rows stay in their order. With ``decode_again``, ``decoded`` has what the ids decode to, found in the
    same pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            tokens = encoder(shared.value).encode(batch.column(1).to_pylist())
            columns = {"doc_id": batch.column(0), "token_ids": pa.array(tokens, pa.binary())}
            if decode_again:
                columns["decoded"] = pa.array(decoder(shared.value).decode(tokens), pa.binary())
            columns |= {name: batch.column(at) for at, name in enumerate(keep, start=2)}
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, token_ids binary" + ", decoded binary" * decode_again
    schema += "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select("doc_id", text_or_empty().alias("text"), *keep).mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts, as UTF-8 bytes, of token ids as ``encode`` returns them: doc_id, decoded."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = decoder(shared.value).decode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "decoded": pa.array(texts, pa.binary())})

    return tokens.select("doc_id", F.coalesce("token_ids", F.lit(b"")).alias("token_ids")).mapInArrow(
        run, "doc_id long, decoded binary"
    )
