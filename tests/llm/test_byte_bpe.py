"""Byte-level token ids against the ``tiktoken`` library, and exact round trips."""

import hashlib
import os
import random
import sys
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from durastream.llm import byte_bpe, jobs

ODD_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n and\tlines \r\n ",
    "It's what they'll've said: 'tis 3.14 or ½ of ٣٤ ...",
    "naïve Straße 東京都に住む人々 ความสุข 👩‍👩‍👧 é",
    " no break 　 spaces\x1c\x85",
    "<|endoftext|> is ordinary text",
    "aaaaaaaaaaaaaaaa" * 3000,
    "人" * 20_000 + " " * 999,
    "word " * 50_000,
]


@pytest.fixture(scope="module")
def ranks():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_text()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    rng = random.Random(5)
    letters = "abcdefghij  éßñ\t\n'.,0123456789人東ก😀"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i int, text string, ids string")
    coded = rows.select("i", byte_bpe.token_ids(rows["text"], ranks).alias("ids"))
    found = coded.select("i", "ids", byte_bpe.decoded(coded["ids"], ranks).alias("back")).orderBy("i").collect()
    assert len(found) == len(texts)
    for (_, ids, back), text in zip(found, texts, strict=True):
        assert ids == library.encode_ordinary(text or "")
        assert bytes(back).decode() == (text or "")


def test_a_round_trip_gives_ids_and_text(spark, ranks, library):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "i int, text string, ids string")
    coded = rows.select("i", byte_bpe.round_trip(rows["text"], ranks).alias("coded")).select("i", "coded.*")
    for (_, ids, back), text in zip(coded.orderBy("i").collect(), ODD_TEXTS, strict=True):
        assert ids == library.encode_ordinary(text or "")
        assert bytes(back).decode() == (text or "")


def test_the_job_calls_python_once(spark, tmp_path, capsys):
    spark.createDataFrame([(1, "some text")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    jobs.document_byte_token_ids(spark, str(tmp_path)).explain("simple")
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_every_character_is_split_as_by_the_library(ranks, library):
    texts = [f"a{chr(code)}1 {chr(code)}!" for code in range(1, sys.maxunicode + 1) if not 0xD800 <= code < 0xE000]
    found = byte_bpe.Encoder(ranks, byte_bpe.SPLIT_PATTERN).ids(texts)
    assert [text for text, ids in zip(texts, found, strict=True) if np.frombuffer(ids, np.int32).tolist() != library.encode_ordinary(text)] == []


@pytest.mark.parametrize("length", [2, 3, 17, 63, 64, 65, 400])
def test_matches_of_any_length(length, ranks, library):
    rng = random.Random(length)
    words = ["".join(rng.choices(letters, k=length)) for letters in ("ab", "etaoinsh", "éßabc", "人東") for _ in range(200)]
    found = byte_bpe.Encoder(ranks, byte_bpe.SPLIT_PATTERN).ids(words)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == [library.encode_ordinary(word) for word in words]


def test_an_empty_table_has_no_ids(spark, ranks):
    rows = spark.createDataFrame([], "text string")
    ids = rows.select(byte_bpe.token_ids(rows["text"], ranks).alias("ids"))
    assert ids.select(byte_bpe.decoded(ids["ids"], ranks)).collect() == []


def test_digests_of_whole_documents(spark, sf0001, library):
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.document_byte_token_ids(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
