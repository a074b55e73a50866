"""Packing: exact token ids, whole documents, full use of sequences, valid bounds."""

import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
import tokenizers

from starfold.llm import packing
from starfold.llm.tokens import TokenIds

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  ", "a  b", "a   b", " x", "x ", "x  ", "x\n", "x\n y", "x \n y", "x\n  y", "x \n", "\n \n", "it's ' s 12 ３ ²x", "日本 語😀 é",
       "a<|endoftext|>b", "<|endoftext|>", "x" * 3000, "the " * 5000, "a b   c", "\x1c x\x1c ", "a\x85 b"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(FILE)


def made_up_texts():
    rng = random.Random(8)
    return ODD + ["".join(rng.choice("ab  the.,\n\t'sé12<|") for _ in range(rng.randint(0, 50))) for _ in range(3000)]


def test_ids_equal_the_library(library):
    with open(FILE, encoding="utf-8") as f:
        ids = TokenIds(f.read())
    for text in made_up_texts():
        assert np.frombuffer(ids.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_very_long_white_space_is_encoded(library):
    with open(FILE, encoding="utf-8") as f:
        ids = TokenIds(f.read())
    for text in ("a" + " " * 1_200_000 + "b", "\n" * 1_200_000, "a \n" + "\t" * 1_200_000):
        assert np.frombuffer(ids.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def check(rows, ids_of, capacity):
    """Every document is whole, every sequence gapless and within capacity."""
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    for doc, ids in ids_of.items():
        start = 0
        for i, (piece, at, length, crc) in enumerate(sorted(docs.pop(doc))):
            assert (piece, at) == (i, start) and (i == 0 or length == capacity)
            assert crc == zlib.crc32(np.array(ids[at:at + length], "<u4").tobytes())
            start += length
        assert start == len(ids)
    assert not docs
    return len(sequences)


def test_documents_are_whole_and_sequences_full(spark, small, library):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    rows = [*enumerate(texts), (-1, None)]
    ids_of = {i: (library.encode(t, add_special_tokens=False).ids if t else []) + [0] for i, t in rows}
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for partition in (50_000, 40):
        made = check(packing.pack_documents(df, partition=partition).collect(), ids_of, 2048)
        assert made <= -(-sum(map(len, ids_of.values())) // 2048) + 1


def fewest_bins(sizes, capacity):
    best = len(sizes)
    for where in product(range(len(sizes)), repeat=len(sizes)):
        fill = defaultdict(int)
        for s, w in zip(sizes, where):
            fill[w] += s
        if max(fill.values()) <= capacity:
            best = min(best, len(fill))
    return best


def test_lower_bound_never_exceeds_the_best_packing():
    rng = random.Random(1)
    for _ in range(60):
        capacity = rng.randint(5, 30)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 5))]
        best = fewest_bins(sizes, capacity)
        assert packing.lower_bound(np.bincount(sizes, minlength=capacity + 1)) <= best
        assert packing.best_fit_decreasing(np.array(sizes), capacity)[0].max() + 1 >= best
    # three items over half the capacity need three bins, though they would fill less than two
    assert packing.lower_bound(np.bincount([6, 6, 6], minlength=11)) == 3


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (None, None, 0)], "doc_id long, text string, row long")
    rows = packing.pack_documents(df).collect()
    assert sorted(r.length for r in rows) == [1, 3, 3] and len({r.sequence_id for r in rows}) == 1
    assert packing.pack_documents(df.limit(0)).count() == 0
