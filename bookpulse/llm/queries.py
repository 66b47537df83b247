"""Each corpus operation applied to the whole stored ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm import bpe, languages, quality
from bookpulse.llm.clusters import cluster, with_inertia
from bookpulse.llm.edits import fingerprint_edits
from bookpulse.llm.exact_dedup import exact_duplicates
from bookpulse.llm.licenses import scan_licenses
from bookpulse.llm.line_dedup import drop_repeated_lines
from bookpulse.llm.mixing import mix, tempered_weights
from bookpulse.llm.simhash import near_duplicates
from bookpulse.llm.staging import documents
from bookpulse.llm.substring_dedup import drop_repeated_passages
from bookpulse.llm.token_files import Tokenizer, read_token_documents, write_token_files
from bookpulse.sources.tables import read_table

#: Texts that score less are taken as bad.
QUALITY_THRESHOLD = 0.3


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(documents(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as files of token sequences, then give each document's place and checksum in them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = write_token_files(documents(spark, data_dir), Tokenizer.read(f"{folder}/byte_bpe_50k.json"))
    return read_token_documents(spark, files).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document, and its group of near duplicates."""
    return near_duplicates(documents(spark, data_dir), shingle_words=3, max_bits=2).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive fingerprint of each document, compared with an edited copy's and the next document's."""
    return fingerprint_edits(documents(spark, data_dir))


def byte_pair_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document to byte-level BPE tokens, decode them again, and give digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.Vocabulary.read(f"{folder}/byte_bpe_50k.tiktoken")
    return bpe.encode(documents(spark, data_dir), vocabulary, decode_again=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document in a mixture of all sources, where large sources are held down."""
    docs = documents(spark, data_dir).select("doc_id", "source")
    return mix(docs, tempered_weights(docs, power=0.5))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    return drop_repeated_passages(documents(spark, data_dir), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document by a model learned from the ``labels`` that aren't held out."""
    docs = documents(spark, data_dir)
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", quality.score(F.col("text"), model).alias("score")).select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or whose notice it carries."""

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    phrases, notices = F.col("phrases"), F.col("notices")
    everything = F.concat(phrases, notices)
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["at"]).alias("first_word"),
        F.array_max(phrases["at"]).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(everything).alias("labels"),
        F.coalesce(F.array_max(everything["containment"]), F.lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document repeat an earlier line or nearly so, and a digest of what is left."""
    return drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, how far it is from the middle, and how wide the clusters are."""
    clustered = cluster(read_table(spark, data_dir, "embeddings"), k=40, rounds=5, dimensions=64, seed=2)
    return with_inertia(clustered).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, by a model counted from the languages of three quarters of them."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.train(docs.where(~held_out).select("lang", "text"))
    return (
        languages.identify(docs, model)
        .select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")
    )
