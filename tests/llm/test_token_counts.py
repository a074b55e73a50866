"""Counts against the tokenizer library itself."""

import os
import random

import pytest
import sentencepiece

from starfold.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


ODD = ["", " ", "   ", "a  b", "  lead", "trail  ", "\t\n x", "<s>x</s> <unk> <0x41>", "▁x a▁▁ b", "ＡＢ① é", "日本語 текст 😀👍🏽", "a\x00b",
       "x" * 3000, "ab" * 5000, " ".join(["the"] * 30_000), " n　b​", " 😀", "  😀  😀"]


def test_counts_equal_the_library(spark, small, library):
    rng = random.Random(4)
    made_up = ["".join(rng.choice("ab  ▁thé.,\n日'<>1") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts = ODD + made_up + [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(-1, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in token_counts.count_tokens(df).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == {-1: 0, **{i: len(library.encode(t)) for i, t in enumerate(texts)}}
    assert all(r.n_bytes == len(texts[i].encode()) for i, r in got.items() if i >= 0)
    assert got[ODD.index("x" * 3000)].over_limit == (got[ODD.index("x" * 3000)].n_tokens > 4096)
    assert got[14].over_limit and not got[3].over_limit


def test_remembered_words_are_dropped_when_full(monkeypatch, library):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    with open(MODEL, "rb") as f:
        counter = token_counts.Counter(f.read())
    text = "one two three four five six one two three"
    assert counter.count(text) == len(library.encode(text)) and len(counter) <= 3


def test_repeated_rows_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "a b", 7), (1, "a b", 7), (None, "a b", 7)], "doc_id long, text string, doc long")
    assert sorted(r.n_tokens for r in token_counts.count_tokens(df).collect()) == [2, 2, 2]
    assert token_counts.count_tokens(df.limit(0)).count() == 0
