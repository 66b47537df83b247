"""Language identification: held-out accuracy, spans of mixed texts, and the search for the best labels."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from bookpulse.llm.languages import best_labels, identify, train
from bookpulse.llm.queries import text_languages

#: Made-up sentences in three languages and two scripts.
SAMPLES = {
    "de": "Der Hund und die Katze gehen nicht durch das Fenster, weil es heute regnet und stürmt.",
    "en": "The dog and the cat do not go through the window because it is raining with thunder today.",
    "ru": "Собака и кошка не выходят через окно, потому что сегодня идёт дождь.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SAMPLES.items(), ("en", None), (None, "Hello there")]
    return train(spark.createDataFrame(rows, "lang string, text string"))


def test_best_labels_equal_brute_force():
    chance = random.Random(2)
    for _ in range(200):
        scores = np.array([[chance.choice([0, -1, -2, -3]) for _ in range(3)] for _ in range(6)], np.float32)

        def value(labels) -> float:
            return scores[range(6), labels].sum() - 1.5 * sum(a != b for a, b in zip(labels, labels[1:]))

        assert value(list(best_labels(scores, 1.5))) == max(value(labels) for labels in product(range(3), repeat=6))


def test_spans_of_mixed_texts(spark, model):
    mixed = f"{SAMPLES['en']} {SAMPLES['ru']} {SAMPLES['de']}"
    texts = [mixed, SAMPLES["de"].upper(), None, "", "12 + 3 = 15 !?", "漢字", "x" * 3_000_000, SAMPLES["ru"] * 20_000]
    docs = spark.createDataFrame([(i, text, "??", [1]) for i, text in enumerate(texts)], "doc_id long, text string, lang string, spans array<int>")
    got = {row["doc_id"]: row for row in identify(docs, model).collect()}
    assert [(span["lang"], span["first_word"]) for span in got[0]["spans"]] == [("en", 0), ("ru", 18), ("de", 30)]
    assert (got[1]["lang"], got[1]["score"]) == ("de", 1.0)
    assert {(got[i]["lang"], got[i]["score"]) for i in (2, 3, 4)} == {("und", 0.0)}
    assert got[5]["lang"] in SAMPLES and got[6]["lang"] in SAMPLES
    assert got[7]["lang"] == "ru"
    assert not identify(docs.limit(0), model).collect()


def test_nothing_to_learn_from(spark):
    empty = train(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([(1, "Hello there")], "doc_id long, text string")
    assert identify(docs, empty).first()["lang"] == "und"


def test_held_out_accuracy(spark, data_root):
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = text_languages(spark, f"{data_root}/sf0.01").join(truth, "doc_id").where("held_out and lang is not null")
    right = [row["lang"] == row["lang_pred"] for row in got.collect()]
    assert len(right) > 200 and sum(right) / len(right) > 0.97
