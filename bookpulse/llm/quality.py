"""A text-quality classifier learned from trusted positives and unlabelled text.

Good texts are easy to vouch for, while no list of bad ones is complete. So
the model sees labelled positives and unlabelled web text only, and minimises
the non-negative unbiased risk of positive-unlabelled learning (nnPU): the
error on unlabelled text taken as negative, less the part that its positives
cause by the estimated class prior, is never allowed below zero.

A text is described over its whole length: by how often each of its byte
triples occurs, hashed into ``TRIPLES`` numbers, and by how many of its words
only repeat the word before. The model is linear, small, and
goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.staging import text_or_empty

TRIPLES = 1024
FEATURES = TRIPLES + 1
#: Texts of either kind, positive and unlabelled, that a model is fitted on at most.
SAMPLE_ROWS = 8_000
BYTES_AT_ONCE = 1 << 20
#: Shares of the positives that score less than where the class prior is estimated.
COUNTED_SHARES = (0.0, 0.05, 0.1, 0.15)
#: Adam steps over all texts, step size and weight decay.
STEPS, RATE, DECAY = 300, 0.01, 1e-2


def describe(text: bytes) -> np.ndarray:
    """Square roots of each hashed byte triple's share of the text and of the share of repeated words.

    All are zero for a text without any.
    """
    counts = np.zeros(TRIPLES, np.int64)
    for start in range(0, len(text), BYTES_AT_ONCE):
        part = np.frombuffer(text, np.uint8, offset=start, count=min(BYTES_AT_ONCE + 2, len(text) - start))
        part = part.astype(np.uint32)
        triples = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount(triples * np.uint32(2654435761) >> np.uint32(22), minlength=TRIPLES)
    words = text.split()
    repeated = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(np.append(counts / max(1, counts.sum()), repeated)).astype(np.float32)


@dataclass(frozen=True)
class Model:
    mean: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that texts are good, from their features."""
        return 1 / (1 + np.exp(-np.clip((features - self.mean) @ self.weights + self.bias, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative risk of a logistic model by Adam steps over all given texts.

    ``prior`` is the share of good texts among the unlabelled. Without texts
    of one kind there is nothing to learn, and every text scores the prior.
    """
    mean = unlabelled.mean(axis=0) if len(unlabelled) else np.zeros(FEATURES, np.float32)
    model = Model(mean, np.zeros(FEATURES), float(np.log(prior / (1 - prior))))
    if not len(positive) or not len(unlabelled):
        return model
    spread = unlabelled.std(axis=0) + np.float32(1e-3)
    good, mixed = ((x - mean) / spread for x in (positive, unlabelled))
    at = np.append(np.zeros(FEATURES), model.bias).astype(np.float32)
    speed, size = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, STEPS + 1):
        slope = _risk_slope(at, good, mixed, np.float32(prior)) + DECAY * np.append(at[:-1], 0)
        speed, size = 0.9 * speed + 0.1 * slope, 0.999 * size + 0.001 * slope**2
        step_size = RATE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
        at = at - step_size.astype(np.float32)
    model = Model(mean, at[:-1] / spread, float(at[-1]))
    for _ in range(60):  # shift the scores until they expect as many good texts as there are
        model = replace(model, bias=model.bias + 2 * (prior - float(model.score(unlabelled).mean())))
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the share of good texts among the unlabelled, without any known bad ones.

    Unlabelled texts reach any score at least as often as their good ones do.
    So the share of unlabelled texts above a score, divided by that of the
    positives, is never below the prior, and comes close to it where most good
    texts score as high and hardly any bad one. Half of the texts train the
    scores, the others are counted; a second model, trained with the first
    estimate, tells good and bad texts apart better.
    """
    prior = 0.5
    if len(positive) < 2 or len(unlabelled) < 2:
        return prior
    for _ in range(2):
        model = fit(positive[::2], unlabelled[::2], prior)
        good, mixed = model.score(positive[1::2]), model.score(unlabelled[1::2])
        above = [(mixed >= score).mean() / (good >= score).mean() for score in np.quantile(good, COUNTED_SHARES)]
        prior = float(np.clip(min(above), 0.01, 0.99))
    return prior


def _risk_slope(at: np.ndarray, good: np.ndarray, mixed: np.ndarray, prior: float) -> np.ndarray:
    """Gradient of the non-negative risk at some weights (the bias last), with logistic loss."""
    values = [x @ at[:-1] + at[-1] for x in (good, mixed)]
    on_good, on_mixed = (1 / (1 + np.exp(-x)) for x in values)
    of_good, of_mixed = -prior * on_good / len(good), on_mixed / len(mixed)
    # error on unlabelled texts taken as negative, less the part of the positives among them
    if np.logaddexp(0, values[1]).mean() < prior * np.logaddexp(0, values[0]).mean():
        of_good, of_mixed = -of_good, -of_mixed  # below zero the model overfits: step back from there
    else:
        of_good = of_good - prior * (1 - on_good) / len(good)
    return np.append(good.T @ of_good + mixed.T @ of_mixed, of_good.sum() + of_mixed.sum())


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def _sample_features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of at most ``SAMPLE_ROWS`` of the documents named by ``ids``, always the same ones."""
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    rows = _described(docs.join(F.broadcast(chosen), "doc_id", "left_semi")).orderBy("doc_id").toArrow()
    return np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, FEATURES)


def _described(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array([describe(text.as_py()).tobytes() for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), features], names=["doc_id", "features"])

    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, features binary")


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on documents that aren't held out.

    Positives are documents with ``quality`` 1 in ``labels`` (doc_id,
    quality), the unlabelled are any documents, and at most ``SAMPLE_ROWS``
    of each are used. Other labels are not looked at: the class prior is
    estimated from the texts, and is a half if there are too few.
    """
    positive = _sample_features(docs, labels.where(~is_held_out()).where("quality = 1").select("doc_id"))
    unlabelled = _sample_features(docs, docs.where(~is_held_out()).select("doc_id"))
    return fit(positive, unlabelled, estimate_prior(positive, unlabelled))


def score(text: Column, model: Model) -> Column:
    """Probability that a text is good.

    Only the text is looked at, all of it. Null and empty texts have no
    features and share one score.
    """

    @F.arrow_udf("double")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([float(model.score(describe(value.as_py()))) for value in texts], pa.float64())

    return of_texts(F.coalesce(text, F.lit("")).cast("binary"))


def drop_low_quality(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The documents whose text scores ``threshold`` or more, with all their columns."""
    return docs.where(score(F.col("text"), model) >= threshold)
