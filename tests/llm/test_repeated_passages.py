"""Passage removal against a plain comparison of every window."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from starfold.llm import repeated_passages


def expected(rows, length=50):
    texts = {d: (t or "").encode() for d, t in rows if d is not None}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - length + 1):
            first.setdefault(texts[d][i:i + length], d)
    out = {}
    for d, b in texts.items():
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if first[b[i:i + length]] < d:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(c for c, g in zip(b, gone) if not g)
        out[d] = (len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    """Invented letters with shared passages of many lengths, copies, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randint(1, 7)))
    pool = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)]
    rows = []
    for d in range(120):
        parts = []
        for _ in range(rng.randint(1, 6)):
            p = rng.choice(pool)
            a = rng.randrange(len(p))
            parts += [p[a:a + rng.randint(1, 140)], " ".join(word() for _ in range(rng.randint(0, 9)))]
        rows.append((d * 3, "".join(parts)))
    rows += [(1, None), (2, ""), (500, rows[7][1]), (501, rows[7][1]), (502, "x" * 400), (503, "x" * 90), (4, "y" * 49)]
    return rows


def test_matches_window_by_window_comparison(spark):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages.passage_digest(df).collect()}
    assert got == expected(rows)


def test_long_text_is_read_in_slices(spark, monkeypatch):
    rng = random.Random(1)
    long = "".join(rng.choice("abcdefgh ") for _ in range(repeated_passages.SLICE + 300_000))
    rows = [(1, long), (2, "new words " + long[repeated_passages.SLICE - 150:repeated_passages.SLICE + 200] + " end")]
    got = {r.doc_id: r for r in repeated_passages.passage_digest(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_removed, got[2].n_removed, got[2].n_spans) == (0, 350, 1)


def test_rows_without_id_empty_table_and_clashing_columns(spark):
    rows = [(None, "a" * 60, 1, "k"), (None, "a" * 60, 2, "k"), (5, "a" * 60, 3, "k"), (5, "a" * 60, 3, "k"), (6, "a" * 60, 3, "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, doc long, kept string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages.passage_digest(df).collect())
    assert got == [(0, 0), (0, 0), (5, 0), (5, 0), (6, 60)]
    assert repeated_passages.passage_digest(df.limit(0)).count() == 0


def test_texts_stay_valid_and_columns_unchanged(spark):
    shared = "é" * 40  # 80 bytes
    rows = [(1, "ab" + shared, "en", "s", 42), (2, shared + "ü end", "en", "s", 45), (3, "x" + shared[:30], "en", "s", 31), (4, shared, "en", "s", 40),
            (5, None, "en", "s", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = repeated_passages.without_repeats(df)
    assert kept.columns == df.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {1: ("ab" + shared, 42), 2: ("ü end", 5), 3: ("x", 1), 5: ("", 0)}


def test_segments_around_one_phrase_are_told_apart():
    # one anchor, segments whose hashes differ in one half only
    keys = np.array([1 << 40 | 7, 2 << 40 | 7, 1 << 40 | 8, 1 << 40 | 7], np.uint64)
    batches = [(keys[:3], [5, 6, 7]), (keys[3:], [9])]
    table = pa.table({"settled": [False, False], "keys": [k.tobytes() for k, _ in batches],
                      "docs": [np.array(d, np.int64).tobytes() for _, d in batches],
                      "anchors": [np.full(len(d), 3, np.uint32).tobytes() for _, d in batches]})
    found = repeated_passages._scan(True)(table).to_pylist()
    assert [r["doc"] for r in found if r["whole"]] == [9]
    assert sorted(r["doc"] for r in found if not r["whole"]) == [5, 6, 7]


def test_unique_text_around_a_common_phrase_stays(spark):
    phrase = "the phrase that all of them have"  # shorter than a repeat
    texts = [(i, f"{i * 7919:029d}{phrase}{i * 104729:029d}") for i in range(30_000)]
    rows = repeated_passages.passage_digest(spark.createDataFrame(texts, "doc_id long, text string").repartition(4))
    want = {d: n for d, (_, n, *_) in expected(texts).items() if n}
    assert {r.doc_id: r.n_removed for r in rows.where("n_removed > 0").collect()} == want
