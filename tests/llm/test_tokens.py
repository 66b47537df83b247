"""Tokenizing against the reference libraries, and files that give back what was written."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from bookpulse.llm import bpe
from bookpulse.llm.token_files import (
    SEQUENCES_PER_BATCH,
    TokenFile,
    Tokenizer,
    encoder,
    read_token_documents,
    write_token_files,
)


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_encoding_equals_the_library_and_decodes_again(docs, texts, folder):
    vocabulary = bpe.Vocabulary.read(f"{folder}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks(), special_tokens={})
    tokens = bpe.encode(docs, vocabulary, decode_again=True)
    for row in tokens.collect():
        assert ids_of(row.token_ids) == library.encode_ordinary(texts[row.doc_id]), texts[row.doc_id][:50]
        assert bytes(row.decoded).decode() == texts[row.doc_id]
    apart = {row.doc_id: bytes(row.decoded).decode() for row in bpe.decode(tokens, vocabulary).collect()}
    assert apart == texts


def test_words_are_merged_by_rank():
    table = {(0, 1): 3, (1, 2): 4, (3, 3): 5, (0, 0): 6, (6, 0): 7, (4, 0): 2}  # a lower rank may come of a merge
    merges = bpe.Merges(*np.array([(*pair, merged) for pair, merged in table.items()], np.int32).T)
    chance = random.Random(5)
    words = [chance.choices(range(3), k=chance.randint(1, 12)) for _ in range(300)]
    numbers = np.repeat(np.arange(300, dtype=np.int32), [len(word) for word in words])
    of_word, tokens = merges.merge(numbers, np.array(sum(words, []), np.int32))
    for number, word in enumerate(words):
        while known := [(table[pair], at) for at, pair in enumerate(zip(word, word[1:])) if pair in table]:
            merged, at = min(known)
            word[at : at + 2] = [merged]
        assert tokens[of_word == number].tolist() == word


def test_pieces_are_encoded_together(folder):
    path = f"{folder}/byte_bpe_50k.json"
    library = Library.from_file(path)
    library.encode_special_tokens = True
    chance = random.Random(6)
    texts = ["".join(chance.choices("ab  \n\t\u3000\x1c\x85é1.'s", k=chance.randint(0, 30))) for _ in range(3000)]
    encode, _ = encoder(Tokenizer.read(path))
    assert [ids_of(ids) for ids in encode(texts)] == [library.encode(text, add_special_tokens=False).ids for text in texts]

    pieces = [f" {word}" for word in ("some", "made-up", "", "\n\n", "pieces", "\tand", "more\n")]
    together = encode._encode_pieces(pieces)
    assert [ids_of(ids) for ids in together] == [library.encode(piece, add_special_tokens=False).ids for piece in pieces]


@pytest.mark.parametrize("length", [7, 1024])
def test_token_files(spark, docs, texts, folder, length):
    path = f"{folder}/byte_bpe_50k.json"
    library = Library.from_file(path)
    library.encode_special_tokens = True
    files = write_token_files(docs, Tokenizer.read(path), length)
    got = {row.doc_id: (row.start, ids_of(row.token_ids)) for row in read_token_documents(spark, files).collect()}
    start, expected = 0, {}
    for i, text in sorted(texts.items()):
        expected[i] = (start, [*library.encode(text, add_special_tokens=False).ids, 0])
        start += len(expected[i][1])
    assert got == expected

    # Any sequence is there at once: together they hold the same ids, and the mask tells where they end.
    stream: list[int] = []
    for file in files.orderBy("shard").collect():
        opened = TokenFile(file.path)
        rows = [opened.sequence(index) for index in range(-(-file.n_tokens // length))]
        assert all(len(ids) == len(mask) == length for ids, mask in rows)
        assert all(mask.all() for _, mask in rows[:-1])
        stream += [token for ids, mask in rows for token in ids[mask].tolist()]
    assert stream == [token for _, tokens in expected.values() for token in tokens]
    assert length > 7 or start > SEQUENCES_PER_BATCH * length


def test_empty_tables(spark, no_docs, folder):
    vocabulary = bpe.Vocabulary.read(f"{folder}/byte_bpe_50k.tiktoken")
    assert bpe.encode(no_docs, vocabulary, decode_again=True).count() == 0
    files = write_token_files(no_docs, Tokenizer.read(f"{folder}/byte_bpe_50k.json"))
    assert read_token_documents(spark, files).count() == 0


def test_documents_without_an_id_come_first(spark, folder):
    docs = spark.createDataFrame([(2, "b"), (None, "a"), (2, "b")], "doc_id long, text string")
    files = write_token_files(docs, Tokenizer.read(f"{folder}/byte_bpe_50k.json"))
    got = read_token_documents(spark, files).orderBy("start").select("doc_id", "start", F.octet_length("token_ids"))
    assert [tuple(row) for row in got.collect()] == [(None, 0, 8), (2, 2, 8), (2, 4, 8)]
