"""Fingerprints, mixing, quality, licenses and the pipeline over made-up rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookpulse.llm import quality
from bookpulse.llm.edits import fingerprint_edits
from bookpulse.llm.fingerprints import add, fingerprint, likeness, subtract
from bookpulse.llm.licenses import CONTAINMENT, NOTICES, NoticeIndex, find_words, scan_licenses
from bookpulse.llm.mixing import earliest_deadline_first, in_mixed_order, mix, tempered_weights


def lanes_of(spark, **texts: str) -> dict[str, list[int]]:
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    return {row.name: row.fingerprint for row in fingerprint(rows, ["name"]).collect()}


def test_fingerprints_add_up(spark):
    got = lanes_of(spark, one="a b c d\ne f", other="g\na b c d", both="g\na b c d\na b c d\ne f", turned="e f\na b c d", words="b a c d\ne f")
    assert got["one"] == got["turned"] != got["words"]
    row = spark.createDataFrame([got], "one array<short>, other array<short>, both array<short>")
    one, other, both = (F.col(name) for name in ("one", "other", "both"))
    checks = row.select(add(one, other) == both, subtract(both, other) == one, likeness(one, one) == 1.0, likeness(one, other) < 1.0)
    assert all(checks.first())


def test_fingerprints_of_a_word_more_or_less(spark):
    words = [f"word{i}" for i in range(300)]
    got = lanes_of(spark, whole=" ".join(words), less=" ".join(words[:5] + words[6:]), more=" ".join([*words[:5], "new", *words[5:]]))
    row = spark.createDataFrame([got], "whole array<short>, less array<short>, more array<short>")
    assert all(near > 0.9 for near in row.select(likeness(F.col("whole"), F.col("less")), likeness(F.col("whole"), F.col("more"))).first())


def test_fingerprints_of_edits(docs, texts):
    ids = sorted(texts)
    rows = {row.doc_id: row for row in fingerprint_edits(docs).collect()}
    assert set(rows) == set(ids)
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        n = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - n] + texts[following][:n]
        row = rows[i]
        assert (row.n_chars, row.edited_sha256) == (len(texts[i]), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.near_edited == 1.0) == (row.fingerprint == row.edited_fingerprint)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (texts[i] == texts[following]) <= (row.near_next == 1.0)
    long = [row for row in rows.values() if row.n_chars > 1000 and texts[row.doc_id][0] not in "a="]
    assert long and all(row.near_edited > 0.4 for row in long)


def test_mixture_keeps_to_the_weights(spark):
    sources = [("a", 3000), ("b", 1000), (None, 500), ("c", 1)]
    rows = [(f"{source}{i}", source, i) for source, n in sources for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, slots int").repartition(4)
    shares = {"a": 5, "b": 3, None: 1, "c": 1}
    weights = spark.createDataFrame([(source, share / 10) for source, share in shares.items()], "source string, weight double")
    placed = mix(docs, weights, block_rows=10)
    got = placed.orderBy("position").collect()
    assert {(row.doc_id, row.source, row.slots) for row in got} == set(rows) and len(got) == len(rows)
    had, blocks = dict.fromkeys(shares, 0), {}
    for row in got:
        assert blocks.setdefault(row.slot, (row.source, row.block)) == (row.source, row.block)
    for slot in range(90):  # all but the source of one document last so long
        source = blocks.get(slot, ("c",))[0]
        had[source] += 1
        assert all(abs(had[name] - (slot + 1) * share / 10) < 1 for name, share in shares.items())
    in_order = in_mixed_order(docs, weights, block_rows=10)
    assert in_order.columns == docs.columns
    assert [row.doc_id for row in in_order.collect()] == [row.doc_id for row in got]


@pytest.mark.parametrize("shares", [[Fraction(2, 3), Fraction(1, 3)], [Fraction(1, 3)] + [Fraction(2, 1500)] * 500])
def test_long_mixtures_keep_to_the_weights(shares):
    had = [0] * len(shares)
    for source, block, slot in earliest_deadline_first(shares, [int(9000 * share) for share in shares]):
        assert block == had[source]
        had[source] += 1
        if slot % 50 == 0:
            assert all(abs(n - (slot + 1) * share) < 1 for n, share in zip(had, shares))
    assert slot == 8999


def test_mixture_has_no_smallest_share(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 6000, "a").otherwise("b").alias("source"))
    weights = spark.createDataFrame([("a", 2), ("b", 1)], "source string, weight int")
    slots = mix(docs, weights, block_rows=1).select("source", "slot").collect()
    assert sorted(row.slot for row in slots) == list(range(9000))
    assert all(abs(sum(row.source == "a" and row.slot < end for row in slots) - end * 2 / 3) < 1 for end in (3000, 6001, 8999))


def test_mixture_of_little(docs, no_docs, spark):
    assert mix(no_docs, tempered_weights(no_docs)).count() == 0
    assert mix(docs, tempered_weights(docs)).select("doc_id").distinct().count() == docs.count()
    with pytest.raises(Exception, match="no weight"):
        mix(docs, spark.createDataFrame([("web", 1.0)], "source string, weight double")).collect()


@pytest.mark.parametrize("only_good", [False, True])
def test_quality_is_learned_without_negatives(spark, only_good):
    chance = random.Random(4)

    def text(good: bool) -> str:
        words = ("".join(chance.choices("etaoinshr", k=4)) for _ in range(60))
        return " ".join(word if good else f"{word.upper()}$$" for word in words)

    truth = {i: int(i % 3 > 0) for i in range(1500)}
    docs = spark.createDataFrame([(i, text(bool(good))) for i, good in truth.items()] + [(5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, good) for i, good in truth.items() if i % 2 and good >= only_good], "doc_id long, quality int")
    model = quality.train(docs, labels)
    held = docs.where(quality.is_held_out()).select("doc_id", quality.score(F.col("text"), model).alias("score")).collect()
    assert {row.doc_id for row in held} == {i for i in [*truth, 5000] if zlib.crc32(str(i).encode()) % 5 == 0}
    right = [(row.score >= 0.5) == truth[row.doc_id] for row in held if row.doc_id in truth]
    assert np.mean(right) > 0.95
    kept = quality.drop_low_quality(docs, model, 0.5)
    assert kept.columns == docs.columns and 900 < kept.count() < 1100


def test_quality_without_labels(spark, docs, no_docs):
    model = quality.train(no_docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {row.score for row in docs.select(quality.score(F.col("text"), model).alias("score")).collect()} == {0.5}


def test_licenses(spark, docs, no_docs):
    rows = [
        (1, "Under the MIT\nlicense or the mit-license, all of it"),
        (2, "word " * 100 + "Licensed under CC BY-NC 4.0. " + "word " * 100),
        (3, "The GNU general, public license"),
        (4, "licensed by the apache tribe under version control"),
        (5, "Licensed under the Apache License; Version 2"),
        (6, None),
    ]
    found = {row.doc_id: row for row in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    phrases = {i: [(place.label, place.at) for place in row.phrases] for i, row in found.items()}
    assert phrases == {1: [("mit", 2), ("mit", 6)], 2: [], 3: [("gpl", 2)], 4: [], 5: [("apache", 3)], 6: []}
    assert {place.label for place in found[2].notices} == {"cc-by-nc"}
    assert [(place.label, place.containment) for place in found[5].notices] == [("apache", 7 / 8)]
    assert not found[4].notices and found[6].n_words == 0
    assert scan_licenses(docs).count() == docs.count() and scan_licenses(no_docs).count() == 0


def notices_in(spark, *texts: str) -> list[set[str]]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [{place.label for place in row.notices} for row in scan_licenses(rows).orderBy("doc_id").collect()]


def test_notices_need_the_name_of_their_license(spark):
    texts = {
        "Released under the Apache License": set(),
        "This tool is released under the GPL license": {"gpl"},
        "The album was released in May under an exclusive license with the label": set(),
        "She went to MIT. The album was released in May and sold well until autumn, under an exclusive license": set(),
        "This is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa"},
        "Licensed under the terms set by the vendor, release 4.0": set(),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": {"isc"},
    }
    assert notices_in(spark, *texts) == list(texts.values())


def test_blocks_equal_an_unfiltered_join():
    """Prefix, length and positional filters lose no notice that a comparison with all of them finds."""
    chance = random.Random(8)
    words = sorted({word for _, text, _ in NOTICES for word in find_words(text.lower().encode())})
    index = NoticeIndex(list(NOTICES), {word: chance.randint(1, 99) for word in words}, CONTAINMENT)
    matched = 0
    for _ in range(3_000):
        _, text, _ = chance.choice(NOTICES)
        own = find_words(text.lower().encode())
        block = {word for word in own if chance.random() < 0.9} | set(chance.choices(words, k=chance.randint(0, 6)))
        expected = set()
        for label, other, naming in NOTICES:
            different = set(find_words(other.lower().encode()))
            if len(different & block) >= CONTAINMENT * len(different) - 1e-9 and set(naming.encode().split()) <= block:
                expected.add((label, len(different & block), len(different)))
        found = {(notice.label, len(shared), len(notice.words)) for notice, shared in index._found(block).items()}
        assert found == expected
        matched += len(found)
    assert matched > 2_000


def test_license_notices_across_lines(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    lgpl = "under the terms of the GNU Lesser General Public\nLicense as published by the Free Software\nFoundation"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."
    both = "Text: licensed under CC BY-SA 4.0\nCode: released under the MIT License"
    before = "word\n" * 50
    assert notices_in(spark, bsd, before + lgpl, mpl, both) == [{"bsd"}, {"lgpl"}, {"mpl"}, {"cc-by-sa", "mit"}]


def test_license_notices_of_one_family(spark):
    gpl = "under the terms of the GNU General Public License as published by the Free Software Foundation"
    by, by_sa = "Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0"
    found = notices_in(spark, by, by_sa, gpl, gpl.replace("General", "Lesser General"), f"{by}\n{by_sa}", f"{by_sa}\n{by}", f"{by_sa}\n{by_sa}")
    assert found == [{"cc-by"}, {"cc-by-sa"}, {"gpl"}, {"lgpl"}, {"cc-by", "cc-by-sa"}, {"cc-by", "cc-by-sa"}, {"cc-by-sa"}]


def test_pipeline(spark, docs, texts, scratch_dir):
    import corpus_pipeline

    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 100, 2)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), docs
    for name in list(stages)[:-1]:
        kept = stages[name](spark, kept, scratch_dir)
        assert kept.columns == docs.columns, name
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert rows and len({row.doc_id for row in rows}) == len(rows) < len(texts)
    assert all(4 * row.n_tokens == len(row.token_ids) for row in rows)


def test_pipeline_keeps_the_mixture(spark, scratch_dir):
    import corpus_pipeline

    # later files are larger, and Spark rereads the largest first
    mixed = spark.range(400).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', int(id * 5))").alias("text"))
    mixed.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.option("compression", "none").parquet(f"{scratch_dir}/mixed")
    corpus_pipeline.tokens(spark, spark.read.parquet(f"{scratch_dir}/mixed"), scratch_dir).write.parquet(f"{scratch_dir}/tokens")
    written = spark.read.parquet(f"{scratch_dir}/tokens")
    assert [row.doc_id for row in written.orderBy("position").collect()] == list(range(400))
    assert [row.doc_id for row in written.orderBy(corpus_pipeline.written_position()).collect()] == list(range(400))
