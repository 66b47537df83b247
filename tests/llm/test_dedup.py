"""Exact, near, passage and line deduplication against brute force over made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from bookpulse.llm import line_dedup, simhash
from bookpulse.llm.components import connected_components
from bookpulse.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, merge_counts
from bookpulse.llm.line_dedup import drop_repeated_lines, within_edits
from bookpulse.llm.simhash import drop_near_duplicates, near_duplicates, near_links
from bookpulse.llm.staging import Staging
from bookpulse.llm.substring_dedup import DIFFERENCE_COVERS, drop_repeated_passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile("[^\x20\x09-\x0d]+")


def collected(df, *columns) -> set[tuple]:
    return {tuple(row) for row in df.select(*columns).collect()}


def edit_distance(left: str, right: str) -> int:
    line = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        above, line = line, [i]
        for j, b in enumerate(right, 1):
            line.append(min(above[j] + 1, line[-1] + 1, above[j - 1] + (a != b)))
    return line[-1]


@pytest.mark.parametrize("summary_size", [1, 1024])
def test_exact_duplicates(docs, texts, summary_size):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[hashlib.sha256(text.translate(LOWER).encode()).hexdigest()].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids}
    got = exact_duplicates(docs, summary_size)
    assert collected(got, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_exact_duplicates_of_a_stored_corpus(spark, data_root):
    table = f"{data_root}/sf0.001/documents.parquet"
    expected = duckdb.sql(EXACT_DUPLICATES_SQL.replace("FROM documents", f"FROM '{table}'")).fetchall()
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert collected(exact_duplicates(spark.read.parquet(table)), *columns) == set(expected)


def test_counts_keep_what_is_frequent():
    chance, counts, true = random.Random(1), {}, defaultdict(int)
    for _ in range(50):
        part = defaultdict(int)
        for _ in range(40):
            part[chance.choice("aaaaabbbcdefghijklmnop")] += 1
        for key, n in part.items():
            true[key] += n
        counts = merge_counts(counts, part, 5)
        assert len(counts) <= 5
    assert all(true[key] - 2000 / 6 <= counts.get(key, 0) <= true[key] for key in true)


@pytest.mark.parametrize("max_bits", [0, 2])
def test_near_duplicates(docs, texts, max_bits):
    codes = {}
    for i, text in texts.items():
        words = WORDS.findall(text.translate(LOWER))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        codes[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in codes}
    for _ in codes:
        for i in codes:
            group[i] = min(group[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= max_bits)
    got = {row.doc_id: (row.fingerprint % (1 << 64), row.component_id) for row in near_duplicates(docs, 3, max_bits).collect()}
    assert got == {i: (codes[i], group[i]) for i in codes}
    kept = drop_near_duplicates(docs, 3, max_bits)
    assert kept.columns == docs.columns
    assert collected(kept, "doc_id") == {(i,) for i in set(group.values())}


def test_near_duplicates_refuse_large_distances(docs):
    with pytest.raises(ValueError):
        near_duplicates(docs, 3, 5)


@pytest.mark.parametrize("crowded", [0, 3, 64])
@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_links_of_fingerprints(spark, monkeypatch, max_bits, crowded):
    """All links, also where many fingerprints share a segment; some are negative as signed numbers."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    chance = random.Random(max_bits)
    codes = {0, -1, -(1 << 63), (1 << 63) - 1}
    for _ in range(3):
        centre = chance.getrandbits(64)
        for bits in [*range(7)] * 4:
            code = centre ^ sum(1 << bit for bit in chance.sample(range(64), bits))
            codes.add(code - (code >> 63 << 64))
        codes |= {(centre >> 33 << 32) + chance.getrandbits(4) for _ in range(8)}
    expected = {(a, b) for a in codes for b in codes if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    table = spark.createDataFrame([(code,) for code in codes], "fingerprint long")
    assert collected(near_links(table, max_bits, Staging(spark, "test")), "fingerprint", "other") == expected


def test_lookups_of_fingerprints_are_not_broadcast(spark):
    """However small the table of fingerprints is, its lookups may not fit on one machine."""
    links = near_links(spark.range(100).select(F.col("id").alias("fingerprint")), 2, Staging(spark, "test"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_all_codes_around_each_fingerprint_are_listed_once(spark):
    """They are the largest table; what finds crowded segments starts from these few segments."""
    links = near_links(spark.range(100).select(F.col("id").alias("fingerprint")), 2, Staging(spark, "test"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"fingerprint#[^\[\]]*\], false, \[change#", plan)) == 1


def test_near_duplicates_are_joined_by_merging(docs, capsys):
    drop_near_duplicates(docs).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(i, 500) for i in range(501, 540)] + [(7, 7), (None, 8)]
    links = spark.createDataFrame(chain, "a long, b long")
    got = collected(connected_components(links, Staging(spark, "test")), "node", "component")
    assert got == {(i, 100) for i in range(101, 161)} | {(i, 500) for i in range(501, 540)}


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_covers_have_every_difference(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [2, 5, 20])
def test_repeated_passages(docs, texts, window):
    seen, expected = set(), set()
    for i, text in sorted(texts.items()):
        words = WORDS.findall(text)
        gone: set[int] = set()
        for start in range(len(words) - window + 1):
            run = tuple(words[start : start + window])
            if run in seen:
                gone.update(range(start, start + window))
            seen.add(run)
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        expected.add((i, len(words), len(gone), kept))
    got = drop_repeated_passages(docs.unionByName(docs), window)  # repeated rows count as one document
    assert collected(got, "doc_id", "n_words", "n_removed", "kept_text") == expected


def test_edit_distance_within_a_band():
    chance = random.Random(2)
    for _ in range(3000):
        left, right = ("".join(chance.choices("ab漢", k=chance.randint(0, 7))) for _ in range(2))
        for limit in range(4):
            assert within_edits(left, right, limit) == (edit_distance(left, right) <= limit), (left, right, limit)
    for _ in range(300):
        left = "".join(chance.choices("ab漢", k=chance.randint(60, 90)))
        right = "".join(chance.choice(("", "a", char + "b")) if chance.random() < 0.1 else char for char in left)
        distance = edit_distance(left, right)
        assert [within_edits(left, right, limit) for limit in range(16)] == [distance <= limit for limit in range(16)]


def test_lines_of_repeated_rows(spark):
    line = "These words were made up to fill one line of the test"
    rows = [(1, line)] * 3 + [(2, line.replace("made", "mode") + "\nand more")] * 2
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.text) for row in got) == [(1, line)] * 3 + [(2, "and more")] * 2


def variants(chance: random.Random) -> list[str]:
    """Made-up lines with copies that differ in one place or in two, by more or less than is allowed."""
    lines = []
    for length in (14, 16, 18, 31, 33, 47, 49, 63, 66, 80, 97, 130, 131):
        line = "".join(chance.choices("ab c漢", k=length - 2))
        for _ in range(22):
            copy = f"<{line}>"
            for _ in range(chance.choice((1, 1, 1, 2))):
                at = chance.randint(0, len(copy))
                copy = copy[:at] + "".join(chance.choices("abx", k=chance.randint(0, 7))) + copy[at + chance.randint(0, 7) :]
            lines.append(copy)
    chance.shuffle(lines)
    return lines


@pytest.mark.parametrize("max_edits, group_lines", [(1, 1), (2, 32), (3, 1), (4, 1), (8, 1), (8, 32)])
def test_repeated_lines(spark, docs, texts, monkeypatch, max_edits, group_lines):
    """Also with so small groups that whatever shares a segment is split further."""
    monkeypatch.setattr(line_dedup, "GROUP_LINES", group_lines)
    lines = variants(random.Random(max_edits))
    more = {1000 + i: "\n".join(lines[7 * i : 7 * i + 7]) for i in range(len(lines) // 7 + 1)}
    extra = spark.createDataFrame(list(more.items()), "doc_id long, text string")
    everything, seen, expected = texts | more, [], set()
    for i, text in sorted(everything.items()):
        kept = []
        for line in text.split("\n"):
            if not line.strip() or not any(repeats(line, other, max_edits) for other in seen):
                kept.append(line)
            seen.append(line)
        expected.add((i, "\n".join(kept)))
    got = drop_repeated_lines(docs.unionByName(extra, allowMissingColumns=True), max_edits)
    assert collected(got, "doc_id", "text") == expected
    assert set(docs.columns) < set(got.columns)


def repeats(line: str, other: str, max_edits: int) -> bool:
    """Whether as many edits as the longer line allows, wherever they lie, turn one line into the other."""
    return line == other or within_edits(line, other, min(max_edits, max(len(line), len(other)) // 12))


def test_lines_with_edits_far_apart(spark):
    line = "These words were made up for a test, and they go on until the line is long enough for eight edits."
    other = line.replace("These", "Those").replace("test", "text").replace("until", "untill").replace("enough", "enouh")
    got = drop_repeated_lines(spark.createDataFrame([(1, line), (2, other)], "doc_id long, text string"))
    assert collected(got, "doc_id", "text") == {(1, line), (2, "")}


def test_near_lines_where_a_short_line_could_have_many_edits(spark):
    line = "A line made up for the test, and no"
    rows = [(1, line), (2, line.replace("made", "mode") + "w")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), max_edits=300)
    assert collected(got, "doc_id", "text") == {(1, line), (2, "")}


def test_near_lines_share_a_key_and_pass_the_outline():
    lines = sorted(set(variants(random.Random(5))))
    keys, counts = line_dedup.segment_keys(lines, 8)
    keys = [set(own.tolist()) for own in np.split(keys, np.cumsum(counts)[:-1])]
    outlines = line_dedup.outlines(lines, 8).view(np.uint8).reshape(-1, 8)
    near = [(i, j) for i, j in itertools.combinations(range(len(lines)), 2) if repeats(lines[i], lines[j], 8)]
    left, right = np.array([pair for pair in near if max(len(lines[i]) for i in pair) >= 12]).T
    assert all(keys[i] & keys[j] for i, j in zip(left, right))
    assert line_dedup.may_be_near(outlines[left], outlines[right]).all()


def test_near_lines_meet_under_few_keys():
    line = "These words were made up for a test, and they go on until the line is long enough for eight edits."
    lines = [line, line.replace("until", "untill"), line[:50] + "but end in quite another way, with many a buzzing fuzzy word."]
    keys, counts = line_dedup.segment_keys(lines, 8)
    assert len(set(keys.tolist())) < len(keys) - 10
    rows = sorted(zip(keys.tolist(), np.repeat(range(3), counts).tolist()))
    rows = [(-(1 << 63), 8), *rows, ((1 << 63) - 1, 9)]  # the first and the last group are never judged
    names = ["key", "doc_id", "at", "outline"]
    outlines = [*line_dedup.outlines(lines, 8).tolist(), *[0] * 7]
    columns = [[key for key, _ in rows], [of for _, of in rows], [0] * len(rows), [outlines[of] for _, of in rows]]
    batch = pa.RecordBatch.from_arrays([*map(pa.array, columns, [pa.int64(), pa.int64(), pa.int32(), pa.int64()])], names=names)
    (found,) = line_dedup._with_partners(iter([batch]))
    met = {(row["key"], row["doc_id"]) for row in found.to_pylist() if row["doc_id"] < 8}
    assert {of for _, of in met} == {0, 1}
    assert len(met) <= 6


def test_short_lines_that_repeat(spark):
    rows = [(1, "Home\n\nAbout us\n \t"), (2, "Home\n\nAbout me\n \t\nHome"), (3, "About us")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collected(got, "doc_id", "text") == {(1, rows[0][1]), (2, "\nAbout me\n \t"), (3, "")}


def test_empty_tables(no_docs):
    for operation in (exact_duplicates, near_duplicates, drop_near_duplicates, drop_repeated_passages, drop_repeated_lines):
        assert operation(no_docs).count() == 0


def test_documents_without_an_id(spark):
    rows = spark.createDataFrame([(None, "one two " * 20), (None, "one two " * 20), (3, "one two " * 20)], "doc_id long, text string")
    assert collected(exact_duplicates(rows), "doc_id", "kept") == {(None, False), (3, True)}
    assert collected(near_duplicates(rows), "doc_id", "component_id") == {(None, 3), (3, 3)}
    assert {n for i, n in collected(drop_repeated_passages(rows), "doc_id", "n_removed") if i is None} == {0}
    assert drop_repeated_lines(rows).where("n_removed > 0").count() == 0
