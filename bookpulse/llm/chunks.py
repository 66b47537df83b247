"""Cutting texts where a byte-level tokenizer always cuts them.

The split pattern of byte-level BPE lets a token begin with one space but
never go on after one, so a text can be cut before a space and its pieces
encoded apart. The exception is a space in the middle or at the end of a
longer run of white space; ``can_cut`` finds it. Corpora repeat their words,
so most pieces have been encoded before.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa

#: White space, a space, then more white space or the end: all one token.
INSIDE_RUN = re.compile(r"\s (?:\s|\Z)")


def can_cut(text: str) -> bool:
    """Whether every space of ``text`` starts a new token."""
    return INSIDE_RUN.search(text) is None


class ChunkEncoder:
    """Encodes texts piece by piece and remembers what pieces encode to.

    ``encode`` takes a list of strings and returns the bytes of the token ids
    of each; ``encode_pieces`` may do the same faster for strings whose only
    space is their first character. What is remembered is bounded by
    ``capacity`` pieces; beyond it the memory starts afresh.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[bytes]],
        capacity: int = 600_000,
        encode_pieces: Callable[[list[str]], list[bytes]] | None = None,
    ):
        self._encode = encode
        self._encode_pieces = encode_pieces or encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Token-id bytes of each text, in order."""
        cut = [text.split(" ") if can_cut(text) else [text] for text in texts]
        heads = self._encode([pieces[0] for pieces in cut])
        rest = [pieces[1:] for pieces in cut]
        self._learn(set().union(*rest))
        known = self._known.__getitem__
        return [head + b"".join(map(known, pieces)) for head, pieces in zip(heads, rest)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode those of ``pieces``, which all follow a space, that are not known yet."""
        new = list(pieces.difference(self._known))
        if len(self._known) + len(new) > self._capacity:
            self._known, new = {}, list(pieces)
        self._known.update(zip(new, self._encode_pieces([" " + piece for piece in new])))


def in_parts(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in order, in batches of about so many bytes, one row at least.

    Spark fills batches by rows, so those of long texts are large; what a task
    makes of a text should not exist for all of them at once.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
