"""A small corpus of made-up rows with all that is awkward about documents."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, key long, line long, n long"


def sentence(chance: random.Random, words: int) -> str:
    return " ".join("".join(chance.choices("abcdeéß", k=chance.randint(1, 6))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Copies, near copies, shared passages, blanks, a long text and odd characters."""
    chance = random.Random(7)
    base = [sentence(chance, n) for n in (3, 30, 60, 200)]
    passage = sentence(chance, 25)
    texts: list[str | None] = [None, "", "  \n\t ", "\n\n", *base, *base, base[1].upper(), base[2].replace("a", "A")]
    texts += [base[3].replace(" ", "  ", 3), base[2] + "!", base[2][:-1], "x" + base[1]]
    texts += [f"{sentence(chance, 8)}\n{passage}\n{sentence(chance, 9)}" for _ in range(5)]
    texts += [passage + " " + passage, "a" * 3000, "= " * 500, sentence(chance, 20_000), "  x \u0085 \x1c漢字 <|endoftext|>"]
    texts += [f"This form has number {n} on its only line" for n in range(60)]
    return texts


def rows_of(texts: list[str | None]) -> list[tuple]:
    """One row for each text, with columns whose names the operations may want to use themselves."""
    sources = ["web", "web", "web", None, "books"]
    return [(i, text, None, sources[i % 5], -1, "r", i, i, i) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str]:
    return {i: text or "" for i, text in enumerate(odd_texts())}


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows_of(odd_texts()), COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
