"""How fingerprints respond to an edit: each document against an edited copy and against its neighbour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.fingerprints import as_text, fingerprint, likeness
from bookpulse.llm.neighbours import with_next
from bookpulse.llm.staging import Staging, text_or_empty


def edited_texts(docs: DataFrame, following: DataFrame) -> DataFrame:
    """Each text and its copy whose last quarter gives way to the beginning of the next document.

    The next document sends only as much of its beginning as is needed.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    lengths = docs.select("doc_id", F.char_length(text_or_empty()).alias("n_chars"))
    wanted = following.join(lengths, "doc_id").select(
        F.col("doc_id").alias("to"), F.col("next").alias("doc_id"), F.floor(F.col("n_chars") / 4).cast("int").alias("n")
    )
    beginnings = texts.join(wanted, "doc_id").select(F.col("to").alias("doc_id"), "n", F.left("text", "n").alias("new"))
    kept = F.left("text", F.char_length("text") - F.col("n"))
    return texts.join(beginnings, "doc_id").select("doc_id", "text", F.concat(kept, "new").alias("edited"))


def version(n_chars: Column, edited_sha256: Column, text: Column) -> Column:
    return F.struct(
        n_chars.cast("long").alias("n_chars"),
        edited_sha256.cast("string").alias("edited_sha256"),
        text.alias("text"),
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited copy, and compare.

    The edited copy has the last quarter of the code points replaced by as
    many from the beginning of the next document in the order of ``doc_id``
    (all, if it has fewer); the first follows the last. Null texts count as
    empty. Rows without a ``doc_id`` have no place in the order and are left
    out, and ``doc_id`` must not repeat. An empty table gives an empty result.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.
    """
    staging = Staging(docs.sparkSession, "fingerprints")
    docs = docs.where("doc_id is not null")
    following = staging.write(with_next(docs, "doc_id", staging))
    versions = edited_texts(docs, following).select(
        "doc_id",
        F.inline(
            F.array(
                version(F.char_length("text"), F.lit(None), F.col("text")),
                version(F.lit(None), F.sha2("edited", 256), F.col("edited")),
            )
        ),
    )
    lanes = fingerprint(versions, ["doc_id", "n_chars", "edited_sha256"])
    edited = F.col("edited_sha256").isNotNull()
    marked = staging.write(
        lanes.groupBy("doc_id").agg(
            F.max("n_chars").alias("n_chars"),
            F.max("edited_sha256").alias("edited_sha256"),
            F.max(F.when(~edited, F.col("fingerprint"))).alias("fingerprint"),
            F.max(F.when(edited, F.col("fingerprint"))).alias("edited_fingerprint"),
        )
    )
    neighbour = marked.select(F.col("doc_id").alias("next"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        marked.join(following, "doc_id")
        .join(neighbour, "next")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("fingerprint")).alias("fingerprint"),
            as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )
