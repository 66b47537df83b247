"""License notices in texts, by phrase and by likeness to known notices.

Texts are cut into blocks, and a block carries a notice if it contains at
least a given share of the notice's different words. That is an exact
set-similarity join of all blocks with the notices. Words are ordered by how
many documents of the corpus have them, rarest first, and

* by the prefix filter, a block can only match a notice if it has one of the
  notice's first (rarest) words: as many as may be missing, and one more;
* by the length filter, it must have enough different words;
* by the positional filter, the notice's words from the first shared one on
  must suffice.

Only blocks that pass are compared in full. Notices are few and go to every
task; texts stay where they are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.staging import text_or_empty

#: Labels of phrases that name a license outright.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices that common licenses ask to be put on a work: label, text, and the words that name the license.
#: A notice without its naming words is another license's or none.
NOTICES = (
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Licensed under the MIT License", "mit license"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "deal charge",
    ),
    ("isc", "Released under the ISC License", "isc license"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "fee purpose",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license"),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "apache",
    ),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general"),
    ("gpl", "Released under the GPL License", "gpl"),
    (
        "gpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "gnu general",
    ),
    (
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "gnu lesser",
    ),
    ("lgpl", "Released under the LGPL License", "lgpl"),
    (
        "agpl",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "gnu affero",
    ),
    ("agpl", "Released under the AGPL License", "agpl"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "redistribution binary",
    ),
    ("bsd", "Released under the BSD License", "bsd license"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla",
    ),
    (
        "cc0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "waived copyright",
    ),
    ("cc0", "Released under CC0 1.0 Universal", "cc0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "commons attribution"),
    (
        "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "commons attribution sharealike",
    ),
    (
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "commons attribution noncommercial",
    ),
    (
        "cc-by-nd",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "commons attribution noderivatives",
    ),
    (
        "cc-by-nc-sa",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "commons attribution noncommercial sharealike",
    ),
    (
        "cc-by-nc-nd",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "commons attribution noncommercial noderivatives",
    ),
    ("cc-by", "Licensed under CC BY 4.0", "cc by"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0", "cc by nc sa"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0", "cc by nc nd"),
    ("reserved", "All rights reserved", "rights reserved"),
)
CONTAINMENT = 0.8
#: A notice's words stand within a stretch at most so many times as long as the notice.
STRETCH = 2
#: Texts are cut into blocks of at least so many words that overlap by half.
BLOCK_WORDS = 64

#: Lower-case ASCII letters, digits and whatever isn't ASCII, in UTF-8.
find_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall

PLACE = pa.struct([("label", pa.string()), ("at", pa.int64()), ("containment", pa.float64())])
FOUND = "doc_id long, n_words long, phrases {0}, notices {0}".format("array<struct<label:string,at:long,containment:double>>")


@dataclass(frozen=True)
class Notice:
    """A notice's different words, the rarest first, how many of them a block must have, and which in any case."""

    label: str
    words: tuple[bytes, ...]
    needed: int
    naming: frozenset[bytes]
    longest: int

    def shared(self, block: set[bytes], first: int) -> frozenset[bytes]:
        """Its words in a block, given the position of the first; none if they are too few."""
        if len(block) < self.needed or len(self.words) - first < self.needed or not self.naming <= block:
            return frozenset()
        words = block.intersection(self.words[first:])
        return frozenset(words) if len(words) >= self.needed else frozenset()


class NoticeIndex:
    """The notices by the words of their prefixes."""

    def __init__(self, notices: list[tuple[str, str, str]], frequency: dict[bytes, int], containment: float):
        self._by_word: dict[bytes, list[tuple[int, Notice]]] = {}
        for label, text, naming in notices:
            in_order = find_words(text.lower().encode())
            words = sorted(set(in_order), key=lambda word: (frequency.get(word, 0), word))
            # the small amount keeps a product like 0.8 * 5 from being rounded up past 4
            needed = max(1, math.ceil(containment * len(words) - 1e-9))
            notice = Notice(label, tuple(words), needed, frozenset(naming.encode().split()), STRETCH * len(in_order))
            for at, word in enumerate(words[: len(words) - notice.needed + 1]):
                self._by_word.setdefault(word, []).append((at, notice))

    def may_match(self, words: set[bytes]) -> bool:
        return not self._by_word.keys().isdisjoint(words)

    def matches(self, block: list[bytes]) -> Iterator[tuple[str, float]]:
        """Label and containment of each notice that the block has.

        Its words must stand close together, not all over the block. Licenses
        of a family share most of their notices. So a notice must
        have a place, among those where its words stand closest together,
        where they aren't only a part of another's, and no other has the same
        words there as a larger share of its own.
        """
        for notice, shared in self._found(set(block)).items():
            places = [place for place in _closest(block, shared) if len(place) <= notice.longest + 2]
            if any(self._is_best(notice, shared, place) for place in places):
                yield notice.label, len(shared) / len(notice.words)

    def _is_best(self, notice: Notice, shared: frozenset[bytes], place: list[bytes]) -> bool:
        return not any(
            shared < words or (shared == words and len(other.words) < len(notice.words))
            for other, words in self._found(set(place)).items()
        )

    def _found(self, words: set[bytes]) -> dict[Notice, frozenset[bytes]]:
        """The notices that a set of words has enough of, with the words shared."""
        first: dict[Notice, int] = {}
        for word in self._by_word.keys() & words:
            for at, notice in self._by_word[word]:
                first[notice] = min(at, first.get(notice, at))
        return {notice: shared for notice, at in first.items() if (shared := notice.shared(words, at))}


def _closest(block: list[bytes], wanted: frozenset[bytes]) -> list[list[bytes]]:
    """The shortest runs of the block that have all wanted words, each with a word more on either side."""
    last: dict[bytes, int] = {}  # where each word was last, the longest ago first
    runs = []
    for at, word in enumerate(block):
        if word in wanted:
            last.pop(word, None)
            last[word] = at
            if len(last) == len(wanted):
                runs.append((at - next(iter(last.values())), at))
    shortest = min(runs)[0]
    return [block[max(0, at - length - 1) : at + 2] for length, at in runs if length == shortest]


def _blocks(words: list[bytes], overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of a text's words, each with the number of words before it.

    Whatever isn't longer than the overlap is whole in one of them.
    """
    for start in range(0, max(1, len(words) - overlap), overlap):
        yield start, words[start : start + 2 * overlap]


def _phrase_places(words: list[bytes], phrases: dict[tuple[bytes, ...], str]) -> list[dict]:
    found = []
    for phrase, label in phrases.items():
        at = -1
        while True:
            try:
                at = words.index(phrase[0], at + 1)
            except ValueError:
                break
            if tuple(words[at : at + len(phrase)]) == phrase:
                found.append({"label": label, "at": at, "containment": 1.0})
    return found


def word_frequency(texts: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many of all documents each of the given words occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(words.intersection(find_words(text.as_py().lower())))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())}
        )

    counts = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counts.collect()}  # a row for each of the notices' words


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: tuple[tuple[str, str, str], ...] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Where each document names a license or carries a license notice.

    A-Z is lower-cased; words are runs of letters, digits and non-ASCII
    characters. ``phrases`` are found wherever their words stand one after
    another. ``notices`` (label, text, naming words) are found in blocks of ``BLOCK_WORDS``
    words, or twice the longest notice. Both may run across lines. Null and empty
    texts have no words and no places. Repeated rows get a row each; columns
    besides doc_id and text are not read.

    Columns: doc_id, n_words, and the arrays phrases and notices of label,
    ``at`` (words before the phrase or block) and containment.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    notice_words = {word for _, text, _ in notices for word in find_words(text.lower().encode())}
    index = NoticeIndex(list(notices), word_frequency(texts, notice_words), containment)
    overlap = max([BLOCK_WORDS // 2, *(len(find_words(text.lower().encode())) for _, text, _ in notices)])
    wanted = {tuple(find_words(phrase.encode())): label for phrase, label in phrases.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py().lower()
                words = find_words(text)
                different = set(words)
                named = _phrase_places(words, {p: label for p, label in wanted.items() if different.issuperset(p)})
                carried = []
                if index.may_match(different):
                    carried = [
                        {"label": label, "at": at, "containment": share}
                        for at, block in _blocks(words, overlap)
                        for label, share in index.matches(block)
                    ]
                rows.append((len(words), named, carried))
            n_words, named, carried = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n_words, pa.int64()),
                    pa.array(named, pa.list_(PLACE)),
                    pa.array(carried, pa.list_(PLACE)),
                ],
                names=["doc_id", "n_words", "phrases", "notices"],
            )

    return texts.mapInArrow(scan, FOUND)
