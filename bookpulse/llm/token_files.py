"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in the order of their ids and written end to end as
sequences of one fixed length, with a mask that is false where the last
sequence of a file is filled up. Arrow's file format with fixed-size lists
lets a training job map a file into memory and take any sequence from it
without copying or parsing (``TokenFile``). Beside each sequence stands which
documents begin in it, so whole documents can be read back as well.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.llm.chunks import ChunkEncoder, in_parts
from bookpulse.llm.staging import Staging, text_or_empty

SEQUENCE_LENGTH = 1024
SEQUENCES_PER_BATCH = 512
#: Pieces of text that the tokenizer gets as one string.
JOINED_PIECES = 256

#: How byte-level vocabularies write a space.
SPACE = "\u0120"

STARTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32()), ("n_tokens", pa.int64())]))
FILES_SCHEMA = "shard int, path string, n_docs long, n_tokens long"


def file_schema(ids: pa.DataType, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)), ("starts", STARTS)])


class SequenceWriter:
    """Writes documents' token ids end to end into the sequences of one file."""

    def __init__(self, sink, ids: np.dtype, length: int):
        self._ids, self._length = ids, length
        self._schema = file_schema(pa.from_numpy_dtype(ids), length)
        self._file = pa.ipc.new_file(sink, self._schema)
        self._waiting: list[np.ndarray] = []
        self._size = 0
        self._starts: list[dict] = []
        self.n_docs = self.n_tokens = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        self._starts.append({"doc_id": doc_id, "at": self._size, "n_tokens": len(tokens)})
        self._waiting.append(tokens.astype(self._ids))
        self._size += len(tokens)
        self.n_docs += 1
        self.n_tokens += len(tokens)
        while self._size >= self._length * SEQUENCES_PER_BATCH:
            self._flush(self._length * SEQUENCES_PER_BATCH)

    def close(self) -> None:
        if self._size:
            self._flush(self._size)
        self._file.close()

    def _flush(self, size: int) -> None:
        tokens = np.concatenate(self._waiting)
        rows = -(-size // self._length)
        filled = np.zeros(rows * self._length, self._ids)
        filled[:size] = tokens[:size]
        here = [x for x in self._starts if x["at"] < size]
        firsts = np.searchsorted([x["at"] // self._length for x in here], np.arange(rows + 1))
        starts = pa.ListArray.from_arrays(
            pa.array(firsts, pa.int32()),
            pa.array([x | {"at": x["at"] % self._length} for x in here], STARTS.value_type),
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
            for values in (filled, np.arange(len(filled)) < size)
        ]
        self._file.write_batch(pa.record_batch([*columns, starts], schema=self._schema))
        self._waiting = [tokens[size:]]
        self._size -= size
        self._starts = [x | {"at": x["at"] - size} for x in self._starts[len(here) :]]


class TokenFile:
    """Random access to the sequences of one file."""

    def __init__(self, path: str):
        files, inside = fs.FileSystem.from_uri(path)
        local = isinstance(files, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(inside) if local else files.open_input_file(inside))

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._file.get_batch, range(self._file.num_record_batches))

    def sequence(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of a sequence; the ids are a view of the file."""
        batch, row = divmod(index, SEQUENCES_PER_BATCH)
        ids, mask, _ = self._file.get_batch(batch).columns
        return ids[row].values.to_numpy(), mask[row].values.to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's id and token ids, in order."""
        doc_id, missing, parts = None, 0, []
        for batch in self.batches():
            tokens, length = batch.column(0).flatten().to_numpy(), batch.schema.field(0).type.list_size
            if missing:
                parts.append(tokens[:missing])
                missing -= len(parts[-1])
                if not missing:
                    yield doc_id, np.concatenate(parts)
            for row, starts in enumerate(batch.column(2).to_pylist()):
                for start in starts:
                    at = row * length + start["at"]
                    parts = [tokens[at : at + start["n_tokens"]]]
                    doc_id, missing = start["doc_id"], start["n_tokens"] - len(parts[0])
                    if not missing:
                        yield doc_id, parts[0]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer of the ``tokenizers`` library by its JSON text, which goes to the tasks."""

    definition: str
    end_id: int = 0

    @classmethod
    def read(cls, path: str, end_id: int = 0) -> Tokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id)


@lru_cache(maxsize=1)
def encoder(tokenizer: Tokenizer) -> tuple[ChunkEncoder, np.dtype]:
    """Encodes texts to 32-bit ids; also the smallest type that holds every id.

    It stays in the Python worker, so later tasks find the pieces it knows.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's cores are Spark's to share out
    from tokenizers import Tokenizer as Library

    library = Library.from_str(tokenizer.definition)
    library.encode_special_tokens = True  # such strings in a text are ordinary text

    def encode(texts: list[str]) -> list[bytes]:
        found = library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    starts_piece = np.zeros(max(library.get_vocab().values()) + 1, bool)
    starts_piece[[number for token, number in library.get_vocab().items() if token.startswith(SPACE)]] = True

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        """Encode pieces strung together; each begins with the only token of it that has a space in front.

        White space after that space could join what comes before, so such pieces are encoded apart.
        """
        apart = [piece for piece in pieces if not piece[1:2].strip()]
        found = dict(zip(apart, encode(apart)))
        joined = [piece for piece in pieces if piece not in found] if apart else pieces
        groups = ["".join(joined[at : at + JOINED_PIECES]) for at in range(0, len(joined), JOINED_PIECES)]
        ids = b"".join(encode(groups))
        starts = (4 * np.flatnonzero(starts_piece[np.frombuffer(ids, "<u4")])).tolist()
        parts = (ids[start:end] for start, end in zip(starts, [*starts[1:], len(ids)]))
        return [found[piece] if piece in found else next(parts) for piece in pieces]

    return ChunkEncoder(encode, 1_500_000, encode_pieces), np.dtype("<u2" if library.get_vocab_size() <= 1 << 16 else "<u4")



def write_token_files(docs: DataFrame, tokenizer: Tokenizer, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode all documents in the order of ``doc_id`` and write them as sequences.

    Each document ends with the tokenizer's end id; null texts are empty, so
    they consist of that id alone. A null ``doc_id`` comes first, and rows
    that repeat an id stand side by side in any order. An empty table gives
    no files or files without sequences. Files lie in the shared folder of
    ``spark.checkpoint.dir`` until the application ends. A task that runs
    again writes a new file, and only files of finished tasks are returned.

    Returns a row per file, in order of its documents: shard, path, n_docs,
    n_tokens.
    """
    staging = Staging(docs.sparkSession, "token-files")
    folder = staging.new_folder()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ids = encoder(shared.value)
        end = np.array([shared.value.end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.arrow"
        files, inside = fs.FileSystem.from_uri(path)
        files.create_dir(os.path.dirname(inside), recursive=True)
        with files.open_output_stream(inside) as sink:
            writer = SequenceWriter(sink, ids, length)
            for batch in in_parts(batches):
                doc_ids, texts = (column.to_pylist() for column in batch.columns)
                for doc_id, tokens in zip(doc_ids, encode(texts)):
                    writer.add(doc_id, np.frombuffer(tokens + end, "<u4"))
            writer.close()
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "path": path, "n_docs": writer.n_docs, "n_tokens": writer.n_tokens}],
            pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
        )

    ordered = docs.select("doc_id", text_or_empty().alias("text")).repartitionByRange("doc_id")
    return staging.write(ordered.sortWithinPartitions("doc_id").mapInArrow(write, FILES_SCHEMA))


def read_token_documents(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start, token_ids.

    ``start`` counts the ids of all documents before it, over all files;
    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows: list[tuple] = []
                size = 0
                for doc_id, tokens in TokenFile(path).documents():
                    rows.append((doc_id, start, tokens.astype("<u4").tobytes()))
                    start += len(tokens)
                    size += len(tokens)
                    if size > 1_000_000:
                        yield as_batch(rows)
                        rows, size = [], 0
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"doc_id": pa.int64(), "start": pa.int64(), "token_ids": pa.binary()}
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds)
        )

    # one row per file, so the window over all of them is small
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("shard", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    each_alone = placed.repartitionByRange(max(1, files.count()), "shard").select("path", "start")
    return each_alone.mapInArrow(read, "doc_id long, start long, token_ids binary")
