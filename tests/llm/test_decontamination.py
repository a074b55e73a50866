"""Leaks planted with and without exchanged words, against a window-by-window comparison."""

import random
from itertools import combinations

from starfold.llm import decontamination as d


def test_masks_meet_every_window_with_two_exchanges():
    for n in range(d.LEAST_WORDS, d.WINDOW + 1):
        for changed in combinations(range(n), n // 5):
            assert any(not {p + i for i in mask} & set(changed) for mask in d.MASKS for p in range(n - max(mask)))


def expected(docs, items):
    found = {}
    for doc, text in docs:
        a = (text or "").lower().replace(".", " ").split()
        long = len(a) >= d.LEAST_WORDS
        a = [None] * d.WINDOW + a + [None] * d.WINDOW  # beyond its ends a text differs
        for item, q in items:
            b = (q or "").lower().replace(".", " ").split()
            w = min(len(b), d.WINDOW)
            if not b or not long and w >= d.LEAST_WORDS:
                continue
            best = max(sum(x == y for x, y in zip(a[i:i + w], b[j:j + w])) / w
                       for i in range(len(a) - w + 1) for j in range(len(b) - w + 1))
            if best >= (0.8 if w >= d.LEAST_WORDS else 1):
                found[doc, item] = round(best, 6)
    return found


def test_matches_window_by_window_comparison(spark):
    rng = random.Random(2)  # all words are invented
    word = lambda: "".join(rng.choice("abcdefghö") for _ in range(3))
    items = [(i, " ".join(word() for _ in range(rng.randint(6, 40)))) for i in range(25)] + [(99, None), (98, "")]
    docs = []
    for doc in range(250):
        text = [word() for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.6:
            q = rng.choice(items[:25])[1].split()
            a = rng.randrange(len(q))
            q = q[a:a + rng.randint(5, 40)]
            for _ in range(rng.randint(0, 4)):
                q[rng.randrange(len(q))] = word()
            at = rng.randint(0, len(text))
            text[at:at] = q
        docs.append((doc, ". ".join(text).title()))
    docs += [(500, None), (501, ""), (502, items[3][1]), (502, items[3][1])]
    docs_df = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item long")
    found = d.find_leaks(docs_df, spark.createDataFrame(items, "item_id long, text string"))
    want = expected(docs, items)
    assert len(want) > 30
    assert {(r.doc_id, r.item_id): round(r.share, 6) for r in found.collect()} == want
    kept = d.without_leaks(docs_df, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs_df.columns
    assert {r.doc_id for r in kept.collect()} == {x for x, _ in docs} - {x for x, _ in want}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    assert d.find_leaks(docs, items).count() == 1
    assert d.find_leaks(docs.limit(0), items).count() == 0 == d.find_leaks(docs, items.limit(0)).count()


def test_short_items_are_found_as_they_are(spark):
    # made-up questions and answers
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "Gold"), (3, "how far is the moon from here")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Quiz: who wrote Faust? Goethe."), (2, "gold"), (3, "How far is the sun from here"), (4, "wrote Faust who"),
                                  (5, "Gold, gold and gold. " * 9 + "How far is the moon from here?")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.share) for r in d.find_leaks(docs, items).collect()}
    assert found == {(1, 1, 1.0), (2, 2, 1.0), (5, 2, 1.0), (5, 3, 1.0)}


def test_leaks_go_without_other_rows_of_their_id(spark):
    item = "a b c d e f g h i j"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, item), (1, "clean"), (None, item), (None, "clean too"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in d.without_leaks(docs, items).collect()} == {(1, "clean"), (None, "clean too"), (2, None)}


def test_columns_with_clashing_names(spark):
    text = "one two three four five six seven eight nine ten"
    df = spark.createDataFrame([(1, text, "a", 1, 1), (2, text, "b", 2, 2), (3, "other words", "c", 3, 3)], "doc_id long, text string, _text string, _doc int, document int")
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    kept = d.without_leaks(df, items)
    assert kept.columns == df.columns and [r._text for r in kept.orderBy("doc_id").collect()] == ["c"]
