"""Ranked search against scores of every document."""

import random
import re
from collections import Counter
from math import log

import numpy as np

from starfold.llm import ranked_search


def terms(text):
    return Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def expected(docs, queries, best=10):
    held = [(d, terms(t)) for d, t in docs if d is not None and terms(t)]
    n_docs, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = set()
    for item, text in set(queries):
        scored = []
        for d, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            score = sum(k * int(1000 * log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, k in terms(text).items())
            if score > 0:
                scored.append((-score, d))
        out |= {(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:best])}
    return out


def invented(rng, n):
    """Texts over a few topics, so that there is something to cluster."""
    topics = [[f"{c}{i}" for i in range(60)] for c in ("Ä", "b", "C", "d")]
    for _ in range(n):
        topic = rng.choice(topics)
        yield " ".join(rng.choice(topic if rng.random() < 0.8 else topics[0]) for _ in range(min(int(rng.paretovariate(1) * 8), 3000)))


def test_results_equal_scoring_everything(spark):
    rng = random.Random(12)
    docs = [(i * 3, t) for i, t in enumerate(invented(rng, 900))]
    docs += [(5000 + i, docs[i % 7][1]) for i in range(40)] + [(1, None), (2, ""), (4, "--"), (None, docs[0][1])]
    queries = [(i, t[:200]) for i, t in enumerate(invented(rng, 30))] + [(50, None), (51, ""), (52, "nowhere"), (0, "b1 b1 b2"), (53, "b1"), (53, "b1")]
    df = spark.createDataFrame([(d, t, 1, 2) for d, t in docs], "doc_id long, text string, doc int, terms int").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = ranked_search.search(df, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == expected(docs, [q for q in queries if q[1] is not None])
    assert ranked_search.search(df.limit(0), items).count() == ranked_search.search(df, items.limit(0)).count() == 0


def test_blocks_are_skipped_only_below_the_best():
    rng = np.random.default_rng(4)
    docs = np.arange(600)
    terms, values = [], []
    for i in docs:  # three topics that share one term
        own = np.sort(rng.choice(np.arange(1, 40), 12, replace=False)) + 40 * (i % 3)
        terms.append(np.append(0, own)), values.append(rng.integers(1, 1000, 13))
    query, weights = np.append(0, np.arange(45, 55)), np.full(11, 7)
    best, scored = ranked_search.Best(1, 10), 0
    for block in ranked_search.blocks(docs, terms, values, 160):
        scored += block.search(0, query, weights, best)
    full = np.array([7 * v[np.isin(t, query)].sum() for t, v in zip(terms, values)])
    assert best.docs[0].tolist() == np.lexsort((docs, -full))[:10].tolist()
    assert scored < 450


def test_documents_with_many_terms_are_summarised_in_small_blocks(monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 100)
    rng = np.random.default_rng(5)
    terms = [np.sort(rng.choice(2000, n, replace=False)) for n in [1500, 3, 3, 90, 5, 1200, *[40] * 30]]
    values, docs = [np.full(len(t), 5) for t in terms], np.arange(len(terms))
    cut = list(ranked_search.blocks(docs, terms, values, 2000))
    assert sorted(np.concatenate([b.docs for b in cut]).tolist()) == docs.tolist()
    assert all(len(b.docs) == 1 or len(b.terms) <= 100 for b in cut)
