"""Which languages a text is written in, word by word.

A word's script says which languages it may belong to at all. Among those,
each gets a score from the letter triples of the word, by how common they are
in texts of that language. Single words are often ambiguous, so a text is
labelled as a whole: Viterbi finds the labels with the highest total score,
where every change of language from word to word costs a penalty. That marks
the spans of mixed texts, and a text's language is the one with most letters.

The model is counted from all given texts and has a fixed size for each
language, so it goes to every task.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode ranges of scripts: name, first and last code point.
SCRIPTS = (
    ("Latin", 0x0041, 0x024F),
    ("Greek", 0x0370, 0x03FF),
    ("Cyrillic", 0x0400, 0x052F),
    ("Armenian", 0x0530, 0x058F),
    ("Hebrew", 0x0590, 0x05FF),
    ("Arabic", 0x0600, 0x077F),
    ("Devanagari", 0x0900, 0x097F),
    ("Bengali", 0x0980, 0x09FF),
    ("Gurmukhi", 0x0A00, 0x0A7F),
    ("Gujarati", 0x0A80, 0x0AFF),
    ("Tamil", 0x0B80, 0x0BFF),
    ("Telugu", 0x0C00, 0x0C7F),
    ("Kannada", 0x0C80, 0x0CFF),
    ("Malayalam", 0x0D00, 0x0D7F),
    ("Thai", 0x0E00, 0x0E7F),
    ("Georgian", 0x10A0, 0x10FF),
    ("Ethiopic", 0x1200, 0x137F),
    ("Latin", 0x1E00, 0x1EFF),
    ("Greek", 0x1F00, 0x1FFF),
    ("Kana", 0x3040, 0x30FF),
    ("Han", 0x3400, 0x4DBF),
    ("Han", 0x4E00, 0x9FFF),
    ("Hangul", 0xAC00, 0xD7AF),
    ("Han", 0x20000, 0x323AF),
)
#: Number of each script from 2 on; 0 is no letter, 1 a letter of any other script.
SCRIPT_NUMBERS = {name: number for number, name in enumerate(dict.fromkeys(name for name, *_ in SCRIPTS), start=2)}
KINDS = len(SCRIPT_NUMBERS) + 2

#: Letter triples are hashed into so many numbers.
TRIPLES = 1 << 14
#: Languages that a model may have, which bounds its size (64 KB each).
MAX_LANGUAGES = 1_000
#: A language uses a script if at least this share of its letters is in it.
SCRIPT_SHARE = 0.01
#: What a change of language costs, in natural logarithms of likelihood.
SWITCH_PENALTY = 12.0
#: A single word counts for no more than this.
WORD_LIMIT = 6.0
CHARS_AT_ONCE = 1 << 19

UNKNOWN = "und"
TEXTS_AT_ONCE = 256
SPANS = pa.list_(
    pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("letters", pa.int64())])
)


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point: 0 for no letter, else its script. Marks count as letters."""
    kinds = np.array([unicodedata.category(chr(code))[0] in "LM" for code in range(0x110000)], np.uint8)
    for name, first, last in SCRIPTS:
        kinds[first : last + 1] *= SCRIPT_NUMBERS[name]
    return kinds


def _pieces(text: str) -> Iterator[np.ndarray]:
    """The lower-cased code points of a text, a part at a time, cut between words unless a word is as long as a part."""
    start = 0
    while start < len(text):
        end = min(len(text), start + CHARS_AT_ONCE)
        if end < len(text):
            gap = text.rfind(" ", start, end)
            end = gap if gap > start else end
        yield np.frombuffer(text[start:end].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        start = end


@dataclass(frozen=True)
class Words:
    """The words of a piece of text: where their triples start, their lengths and scripts, and all triples."""

    starts: np.ndarray
    lengths: np.ndarray
    kinds: np.ndarray
    triples: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> Words:
        kinds = _kinds()[codes]
        letters = kinds > 0
        edges = np.flatnonzero(np.diff(letters, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        # a triple for each letter, with its neighbours; around a word there is nothing
        padded = np.concatenate([[0], np.where(letters, codes, 0), [0]]).astype(np.uint32)
        mixed = (padded[:-2] * np.uint32(0x9E3779B1)) ^ (padded[1:-1] * np.uint32(0x85EBCA77)) ^ (padded[2:] * np.uint32(0xC2B2AE3D))
        triples = ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(18))[letters]
        lengths = ends - starts
        return cls(np.cumsum(lengths) - lengths, lengths, kinds[starts], triples)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    #: Logarithm of each triple's share in each language: triples x languages.
    scores: np.ndarray
    #: Which languages use which script: scripts x languages.
    uses: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of each word in each language, relative to the best; languages of other scripts get the lowest."""
        total = np.add.reduceat(self.scores[words.triples], words.starts, axis=0)
        may_be = self.uses[words.kinds]
        may_be = may_be | ~may_be.any(axis=1, keepdims=True)  # no language is known to use the script
        total[~may_be] = -np.inf
        return np.maximum(total - total.max(axis=1, keepdims=True), -WORD_LIMIT)


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels of all words with the highest sum of scores, less a penalty for each change.

    Most texts have one language. It is the answer without a search if no
    stretch of words gains half a penalty under any other label.
    """
    best = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(scores - scores[:, best : best + 1], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gains, axis=0), 0)
    if (gains - lowest).max(initial=0) <= penalty / 2:
        return np.full(len(scores), best)
    reached, came_from = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(reached)
        leader, floor = reached.index(top), top - penalty
        came_from.append([label if value >= floor else leader for label, value in enumerate(reached)])
        reached = [max(value, floor) + own for value, own in zip(reached, row)]
    label = reached.index(max(reached))
    labels = np.empty(len(scores), np.int64)
    for at in range(len(scores) - 1, -1, -1):
        labels[at] = label
        label = came_from[at][label]
    return labels


def find_spans(text: str, model: Model, penalty: float = SWITCH_PENALTY) -> list[dict]:
    """Stretches of one language: lang, first_word (from 0), words and letters."""
    if not model.languages:
        return []
    pieces = [(model.word_scores(words), words.lengths) for words in map(Words.of, _pieces(text)) if len(words.starts)]
    if not pieces:
        return []
    labels = best_labels(np.concatenate([scores for scores, _ in pieces]), penalty)
    letters = np.concatenate([lengths for _, lengths in pieces])
    starts = np.flatnonzero(np.diff(labels, prepend=-1))
    return [
        {"lang": model.languages[labels[start]], "first_word": int(start), "words": int(words), "letters": int(n)}
        for start, words, n in zip(starts, np.diff(starts, append=len(labels)), np.add.reduceat(letters, starts))
    ]


def main_language(spans: list[dict]) -> tuple[str, float]:
    """The language with most letters and its share of them."""
    letters: Counter[str] = Counter()
    for span in spans:
        letters[span["lang"]] += span["letters"]
    if not letters:
        return UNKNOWN, 0.0
    lang = min(letters, key=lambda lang: (-letters[lang], lang))
    return lang, letters[lang] / letters.total()


def train(texts: DataFrame) -> Model:
    """Count the letter triples and scripts of each language in all ``texts`` (lang, text).

    Null texts and languages count for nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                own = counts.setdefault(lang.as_py(), np.zeros(TRIPLES + KINDS, np.int64))
                for words in map(Words.of, _pieces(text.as_py())):
                    own[:TRIPLES] += np.bincount(words.triples, minlength=TRIPLES)
                    own[TRIPLES:] += np.bincount(words.kinds, words.lengths, minlength=KINDS).astype(np.int64)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(own[used], pa.int64())],
                names=["lang", "feature", "n"],
            )

    known = texts.where("lang is not null and text is not null").select("lang", "text")
    totals = known.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    languages = sorted(row["lang"] for row in known.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    found = totals.toArrow()
    counts = np.zeros((TRIPLES + KINDS, len(languages)))
    columns = np.searchsorted(languages, found["lang"].to_numpy())
    counts[found["feature"].to_numpy(), columns] = found["n"].to_numpy()
    shares = (counts[:TRIPLES] + 0.5) / (counts[:TRIPLES].sum(axis=0) + 0.5 * TRIPLES)
    scripts = counts[TRIPLES:]
    return Model(languages, np.log(shares).astype(np.float32), scripts > SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0)))


def identify(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The languages of every document.

    ``docs`` has doc_id and text; other columns are not read. Texts that are
    null or have no letter have no spans, the language ``und`` and score 0.
    Repeated rows get a row each; an empty table gives an empty result.

    Columns: doc_id, lang (with most letters; the first in the alphabet if
    several have), score (its share of the letters) and spans, an array of
    lang, first_word, words and letters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                spans = [find_spans(text.as_py(), model, penalty) for text in part.column(1)]
                langs, scores = zip(*map(main_language, spans))
                columns = [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, SPANS)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "score", "spans"])

    spans = "array<struct<lang:string,first_word:long,words:long,letters:long>>"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id long, lang string, score double, spans {spans}")
