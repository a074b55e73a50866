"""Quality counts against plain Python, and verdicts on junk and clean texts."""

import random
import re
from collections import Counter

from starfold.llm import quality


def expected(text):
    text = text or ""
    word = r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, inside = Counter(runs), set()
    for i, r in enumerate(runs):
        if often[r] > 1:
            inside.update(range(i, i + 5))
    lines, seen = 0, set()
    for line in text.split("\n"):
        if re.search(word, line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside), failed


def test_counts_equal_plain_python(spark):
    rng = random.Random(9)  # texts are invented
    made = ["".join(rng.choice(["a ", "b ", "é", " ", "\n", "#", "<", "c d ", "\t", "a b c d e\n", "😀 ", "\r", "\x0b", "　"]) for _ in range(rng.randint(0, 80)))
            for _ in range(600)]
    texts = made + [None, "", " \n ", "a b c d e", "x " * 20_000, "\n\n", "a\n\na\n"]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in quality.quality_report(df).collect():
        assert tuple(r)[1:7] == expected(texts[r.doc_id]), repr(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_verdict_follows_labels(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = quality.quality_report(docs).join(labels, "doc_id").collect()
    clean, junk = ([r for r in rows if r.quality == q and r.n_words >= 30] for q in (1, 0))
    assert sum(r.kept or r.base_failed for r in clean) / len(clean) > 0.99
    assert sum(not r.kept for r in junk) / len(junk) > 0.9


def test_columns_rows_and_plan(spark):
    good = "this is the house with a dog and it was on the hill by day"
    df = spark.createDataFrame([(1, good, "en", 5), (1, good, "en", 5), (None, good, None, 5), (2, None, "en", 5)],
                               "doc_id long, text string, lang string, row int")
    kept = quality.good_documents(df)
    assert kept.columns == df.columns and sorted(map(str, kept.collect())) == sorted(map(str, df.where("text IS NOT NULL").collect()))
    assert quality.quality_report(df.limit(0)).count() == 0
    assert not re.search("Python|Pandas|Arrow", kept._jdf.queryExecution().toString())
