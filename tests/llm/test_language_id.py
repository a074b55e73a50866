"""Language identification: accuracy on held-out documents and odd rows."""

import random
import tracemalloc
import zlib

import numpy as np

from starfold.llm import language_id


def test_held_out_accuracy(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    rows = language_id.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    right = np.mean([r.lang == r.lang_pred for r in rows])
    print("accuracy", right, [(r.doc_id, r.lang, r.lang_pred, r.score) for r in rows if r.lang != r.lang_pred][:10])
    assert len(rows) > 200 and right > 0.97
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(i, "das ist ein haus und der hund", "de", 1) for i in range(9)] + [(i, "this is the house with a dog", "en", 1) for i in range(9)]
    rows += [(20, None, "en", 1), (21, "", None, 1), (22, "12 !? 34", "en", 1), (23, "THIS IS THE DOG", None, 1), (None, "der hund ist das", None, 1),
             (24, "the " * 100_000, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(df).collect() if r.doc_id is None or r.doc_id > 9}
    assert got == {20: "und", 21: "und", 22: "und", 23: "en", None: "de", 24: "en"}
    assert language_id.identify_languages(df.limit(0)).count() == 0


def test_profile_does_not_depend_on_the_group():
    texts = ["the quick fox", "", "über den Fluß", "the quick fox", "x" * 300_000]
    together = language_id.profiles(texts)
    for t, v in zip(texts, together):
        assert np.allclose(language_id.profiles([t])[0], v, atol=1e-5)
    assert np.allclose(together[0], together[3]) and not together[1].any()


def test_profiles_equal_a_letter_by_letter_version():
    rng = np.random.default_rng(5)
    texts = ["".join(chr(c) for c in rng.integers(0x4E00, 0x9000, 6000)), "Ab, c!", "", "?", "the the end"]
    for text, got in zip(texts, language_id.profiles(texts)):
        points = [p if chr(p).isalpha() else 0 for p in map(ord, text.lower())]
        points = [0] + [p for i, p in enumerate(points) if p or not i or points[i - 1]] + [0]
        vector = {p: language_id._letter_vectors(np.array([p]))[0].astype(int) for p in set(points)}
        want = sum((np.roll(vector[a], 2) * np.roll(vector[b], 1) * vector[c] for a, b, c in zip(points, points[1:], points[2:]) if b), np.zeros(1024))
        want = want / max(np.linalg.norm(want), 1e-9)
        assert np.allclose(want, got, atol=1e-5)


def test_memory_does_not_grow_with_variety():
    rng = random.Random(3)
    short = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(20)) for _ in range(10_000)]
    long = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(1_000_000))
    for texts in (short, [long]):
        tracemalloc.start()
        language_id.profiles(texts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 500e6
