"""Phrase mining against plain counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from starfold.llm import phrases


def expected(rows, least, top):
    f, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = [p for p, a in f.items() if a >= least and len(p) > 2]
    absorbed = {(p[0], *p[i:j]) for p in frequent for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) - 1 and 100 * f[p] >= 80 * f[(p[0], *p[i:j])]}
    best = defaultdict(list)
    for p in set(frequent) - absorbed:
        cuts = [(2000000 * f[p] // (f[p[:k + 1]] + f[(p[0], *p[k + 1:])]), k) for k in range(1, len(p) - 1)]
        score, k = min(cuts)
        best[p[0]].append((-score, -f[p], " ".join(p[1:]).encode(), f[p[:k + 1]], f[(p[0], *p[k + 1:])]))
    return {(lang, i + 1, phrase.decode(), -a, l, r, total[lang], -s)
            for lang, found in best.items() for i, (s, a, phrase, l, r) in enumerate(sorted(found)[:top])}


def invented_texts():
    rng = random.Random(11)
    words = ["New", "york", "the", "of", "É", "é", "big", "apple", "x-ray", "data"]
    return [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(rng.randint(0, 60))) + "San  Francisco bay area",
             rng.choice(["en", "EN", "de", None])) for _ in range(300)] + [(None, "en"), ("", None), ("...", "fr"), ("the " * 50_000, "fr")]


def test_phrases_equal_plain_counts(spark, monkeypatch):
    rows = invented_texts()
    df = spark.createDataFrame([(t, l, 1) for t, l in rows], "text string, lang string, words int").repartition(5)
    assert {tuple(r) for r in phrases.collocations(df, least=5, top=40).collect()} == expected(rows, 5, 40)
    monkeypatch.setattr(phrases, "FILTER_BITS", 64)  # every phrase passes the bitmap
    assert {tuple(r) for r in phrases.collocations(df, least=12, top=40).collect()} == expected(rows, 12, 40)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.concatenate([rng.integers(0, 1 << 40, 400_000), np.repeat(np.arange(500), 30)]).astype(np.uint64)
    rng.shuffle(keys)
    summary = phrases.Summary(least=30, room=1)
    for part in np.array_split(keys, 50):
        summary.add(*np.unique(part, return_counts=True))
    found = summary.frequent()
    assert set(range(500)) <= set(found.tolist()) and summary.missed < 30
    assert len(found) < 100_000


def test_a_task_sends_its_phrases_in_parts(monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 1 << 16)
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 1 << 40, 5_000))).encode() for _ in range(100)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 100, "text": texts})
    sent = {}
    for part in phrases._summaries((1, 2), 3)([batch]):
        sizes = [len(k) // 8 for k in part["keys"].to_pylist()]
        assert sum(sizes) < 700_000  # all phrases of the batch are a million
        for k, c in zip(part["keys"].to_pylist(), part["counts"].to_pylist()):
            for key, n in zip(np.frombuffer(k, np.uint64).tolist(), np.frombuffer(c, np.int64).tolist()):
                sent[key] = sent.get(key, 0) + n
    assert sum(sent.values()) == 100 * (5_000 + 4_999)


def test_tasks_get_long_texts_in_small_batches(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    summaries = phrases._summaries

    def counted(*args):
        summarise = summaries(*args)

        def run(batches):
            batches = list(batches)
            seen.add(len(batches))
            yield from summarise(iter(batches))

        return run

    monkeypatch.setattr(phrases, "_summaries", counted)
    docs = spark.range(0, 240, 1, 1).selectExpr("repeat(concat('a', id, ' '), 20000) AS text", "'en' AS lang")  # 22 MB
    phrases.frequent_phrases(docs)
    assert seen.value >= 2 * 5  # both summaries


def test_summaries_grow_in_number_with_the_texts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 100)
    assert phrases._default_buckets(spark.createDataFrame([("x" * 5_000,), (None,)], "text string")) == 50


def test_each_phrase_is_worded_once_however_many_tasks_hold_it(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    worded = phrases._worded

    def counted(batches):
        for batch in worded(batches):
            seen.add(len(batch))
            yield batch

    monkeypatch.setattr(phrases, "_worded", counted)
    docs = spark.range(0, 600, 1, 20).selectExpr("concat('Red fox jumps, ', id % 50) AS text", "'en' AS lang")
    found = {(r.phrase, r.n_found) for r in phrases.frequent_phrases(docs).collect()}
    assert found == {("", 2400), *((p, 600) for p in ("red", "fox", "jumps", "red fox", "fox jumps", "red fox jumps"))}
    assert seen.value == 6
