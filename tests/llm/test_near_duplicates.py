"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import numpy as np

from starfold.llm import near_duplicates
from starfold.llm.components import components


def shingle_set(text, words):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def expected(rows, words):
    sets = [(d, shingle_set(t, words)) for d, t in rows]
    parent = list(range(len(sets)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j in range(i):
            b = sets[j][1]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    low = {}
    for i, (d, _) in enumerate(sets):
        low[top(i)] = min(d, low.get(top(i), d))
    return sorted((d, len(s), low[top(i)], d == low[top(i)]) for i, (d, s) in enumerate(sets))


def made_up_texts():
    """Invented words: chains of edited copies, one large group, short and empty texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghiÄz") for _ in range(5))
    rows = []
    for _ in range(8):
        text = [word() for _ in range(rng.randint(30, 150))]
        for _ in range(rng.randint(1, 12)):
            text = text[:]
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
    base = [word() for _ in range(80)]
    for _ in range(90):
        text = base[:]
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(80)] = word()
        rows.append("\n".join(text).upper() if rng.random() < .3 else " ".join(text))
    rows += [None, "", "  \t\n", "one two", "One  TWO", "one two three four", "one two three", rows[0], rows[0]]
    rng.shuffle(rows)
    return [(i * 7 % 1009, t) for i, t in enumerate(rows)]


def test_matches_all_pairs(spark):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, near_duplicates.near_duplicate_digest(df).collect())) == expected(rows, 4)


def test_blocks_give_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.near_duplicates(df, words=5).collect())) == expected(rows, 5)


def test_estimate_is_close():
    rng = np.random.default_rng(0)
    for share in (0.3, 0.6, 0.8, 0.95):
        union = rng.integers(0, 2**63, 4000).astype(np.uint64)
        cut = int(len(union) * (1 - share) / 3)
        a, b = union[cut:], union[:len(union) - 2 * cut]
        true = len(np.intersect1d(a, b)) / len(union)
        got = near_duplicates.similarity(near_duplicates.sketch(a), near_duplicates.sketch(b)[None], np.array([len(a)]), np.array([len(b)]))
        assert abs(got[0] - true) < 0.1


def test_odd_rows(spark):
    rows = [(None, "a b c d e", 1), (None, "a b c d e", 1), (3, "a b c d e", 1), (3, "a b c d e", 1), (4, "A b c D e", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node long")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicate_digest(df).collect()), key=str)
    assert got == [(3, 3, True), (3, 3, True), (4, 3, False), (None, None, True), (None, None, True)]
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(50)] + [(101, 100)], "a long, b long")
    got = {r.node: r.label for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}


def test_near_duplicates_go_without_other_rows_of_their_id(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (2, "something else altogether, said once only"), (None, text)], "doc_id long, text string")
    kept = [(r.doc_id, r.text[:9]) for r in near_duplicates.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [(1, text[:9]), (2, "something"), (None, text[:9])]


def test_columns_with_clashing_names(spark):
    text = "one two three four five six seven eight nine ten"
    df = spark.createDataFrame([(1, text, "a", 1, 1), (2, text, "b", 2, 2), (3, "other words", "c", 3, 3)], "doc_id long, text string, _text string, _doc int, document int")
    kept = near_duplicates.without_near_duplicates(df)
    assert kept.columns == df.columns and [r._text for r in kept.orderBy("doc_id").collect()] == ["a", "c"]
