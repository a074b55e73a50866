"""Licence places against a plain search, and wordings with odd rows."""

import random
import re

from starfold.llm import licenses


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, phrase in licenses.PHRASES for p in [phrase.split()]
              for i in range(len(words)) if words[i:i + len(p)] == p]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_places_equal_a_plain_search(spark):
    rng = random.Random(6)  # texts are invented
    pool = ["MIT", "License", "license,", "Apache", "general", "Public", "gnu", "é", "x1", "\n", "-", "the", "mit license", "General Public License"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randint(0, 30))) for _ in range(500)] + [None, "", "MITLicense", "license " * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(df).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:6] == expected(text), text
        assert set(got[i].base_labels.split(",")) <= set(got[i].labels.split(",")) | {""} and 0 <= got[i].score <= 1


def test_wordings(spark):
    rows = [(1, "Redistribution and use in source and binary forms, with or without modification, are permitted.", 0),
            (2, "This work is licensed under CC BY-NC 4.0.", 0), (3, "under the GNU Lesser General Public License", 0),
            (4, "The source and use of binary forms", 0), (4, "The source and use of binary forms", 0), (None, "Mozilla Public License", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, words int")
    got = {r.doc_id: (r.base_labels, r.labels, r.score > 0) for r in licenses.scan_licenses(df).collect()}
    assert got == {1: ("", "bsd", True), 2: ("", "cc by-nc", True), 3: ("gpl", "gpl,lgpl", True), 4: ("", "", False), None: ("", "mpl", True)}
    assert licenses.scan_licenses(df.limit(0)).count() == 0


def test_variants_have_labels_of_their_own(spark):
    texts = {"Licensed under CC BY 4.0": "cc by", "licensed under CC BY-NC-SA": "cc by-nc-sa", "licensed under cc-by-nd 3.0": "cc by-nd", "licensed under CC BY": "cc by",
             "a Creative Commons Attribution-ShareAlike licence": "cc by-sa", "the GNU Affero General Public License": "agpl,gpl",
             "This permission notice shall be included in all copies": "mit", "licensed under cc by nc. licensed under cc by.": "cc by,cc by-nc"}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(df).collect()} == dict(enumerate(texts.values()))


def test_no_python_runs(spark, small):
    plan = licenses.scan_licenses(spark.read.parquet(f"{small}/documents.parquet"))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
