"""From raw documents to training tokens in five stages.

Low-quality texts go first, then repeated lines and near-duplicate documents;
what is left is put into a mixture of sources and encoded. Each stage works
on all that the one before it kept, and is written before the next begins, so
a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm import bpe, quality
from bookpulse.llm.line_dedup import drop_repeated_lines
from bookpulse.llm.mixing import in_mixed_order, tempered_weights
from bookpulse.llm.queries import QUALITY_THRESHOLD
from bookpulse.llm.simhash import drop_near_duplicates
from bookpulse.llm.staging import Staging, documents
from bookpulse.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.drop_low_quality(docs, model, QUALITY_THRESHOLD)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one has; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def different_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, sorted so that each stretch holds the sources by their weights."""
    return in_mixed_order(docs, tempered_weights(docs, power=0.5))


def written_position() -> Column:
    """A number that grows from row to row of a table in the order in which Spark wrote it.

    Spark rereads files in another order, but their names number them.
    """
    file_number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return F.shiftleft(file_number, 40) + F.col("_metadata.row_index")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document (32-bit little-endian) and the text that they decode to.

    ``docs`` is the written mixture. Sorting by ``position`` gives its order,
    in which the rows are written too.
    """
    vocabulary = bpe.Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    placed = docs.select("doc_id", "text", written_position().alias("position"))
    in_order = placed.repartitionByRange("position").sortWithinPartitions("position")
    return bpe.encode(in_order, vocabulary, decode_again=True, keep=("position",)).select(
        "doc_id",
        "position",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("quality", good_texts),
    ("line_dedup", fresh_lines),
    ("near_dedup", different_texts),
    ("mixing", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    staging = Staging(spark, "pipeline")
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        before, docs = docs, staging.write(stage(spark, docs, data_dir))
        if number:
            staging.drop(before)
    return docs
