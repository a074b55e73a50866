"""Rank all documents for each of a set of queries, reading few of them closely.

**Score.** A term is worth the more the fewer documents hold it, and the more often it stands in a
document, levelling off; long documents need more of it (BM25 in whole numbers).

**Index.** The documents of a task are clustered: each goes to the most alike of some of them. A term's
postings lie in blocks, one per cluster. A block's summary is the coordinatewise maximum over its
documents: for every other term, the most that any document *with the block's term* gets for it.

**Search.** A summary weighted by a query bounds the score of every document in the block. When it is
below the query's tenth best score so far, the block is skipped; nothing else is. So results are
those of scoring everything. Each task ranks its own documents and sends its best ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.llm.bytehash import U64, hashed_words, joined_texts
from starfold.operators.scan import materialize
from starfold.session import ship_package

BEST = 10
#: Documents that are clustered together, and the clusters they form.
CHUNK, CLUSTERS = 4096, 32
#: Postings in one block of documents.
BLOCK_POSTINGS = 1 << 14
#: Different terms in one block of several documents; a block's summaries take the square of it.
BLOCK_TERMS = 1 << 12

_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_VECTORS = "doc long, n_terms long, terms binary, counts binary"


def _terms(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, offsets, data in joined_texts(texts):
        starts, _, words = hashed_words(data, _TERM)
        yield len(offsets), first + np.searchsorted(offsets, starts, "right") - 1, words


def _vectors(known: np.ndarray):
    """Length of each document and how often it has each of the known terms, given by sorted hashes."""
    def read(batches):
        for batch in batches:
            n = np.zeros(len(batch), np.int64)
            keys = []
            for _, doc, words in _terms([t or b"" for t in batch["text"].to_pylist()]):
                n += np.bincount(doc, minlength=len(n))
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hit = known[at] == words
                keys.append(doc[hit] * len(known) + at[hit])
            keys, counts = np.unique(np.concatenate(keys) if keys else np.empty(0, np.int64), return_counts=True)
            doc, terms, counts = keys // len(known), (keys % len(known)).astype(np.int32), counts.astype(np.int32)
            cuts = np.searchsorted(doc, np.arange(len(n) + 1))
            pack = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(n), pack(terms), pack(counts)], names=["doc", "n_terms", "terms", "counts"])
    return read


def _holders(n_terms: int):
    """In how many documents of a task each term stands."""
    def count(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for t in batch["terms"]:
                total[np.frombuffer(t.as_buffer(), np.int32)] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["term", "n"])
    return count


class Best:
    """The best documents of each query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, size: int):
        self.size = size
        self.scores, self.docs = [np.empty(0, np.int64)] * queries, [np.empty(0, np.int64)] * queries

    def least(self, query: int) -> int:
        """The score that a further document must reach."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.size else 1

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        chosen = scores >= self.least(query)
        if chosen.any():
            s, d = np.append(self.scores[query], scores[chosen]), np.append(self.docs[query], docs[chosen])
            order = np.lexsort((d, -s))[:self.size]
            self.scores[query], self.docs[query] = s[order], d[order]


class Block:
    """Documents of one cluster as a dense table of term values, with a summary per term."""

    def __init__(self, docs: np.ndarray, terms: list[np.ndarray], values: list[np.ndarray]):
        self.docs = docs
        self.terms = np.unique(np.concatenate(terms))
        self.table = np.zeros((len(docs), len(self.terms)), np.int64)
        own = [np.searchsorted(self.terms, t) for t in terms]
        for row, at, v in zip(self.table, own, values):
            row[at] = v
        # one document is its own summary
        self.summary = None
        if len(docs) > 1:
            self.summary = np.zeros((len(self.terms),) * 2, np.int32)
            for at, v in zip(own, values):
                both = np.ix_(at, at)
                self.summary[both] = np.maximum(self.summary[both], v.astype(np.int32))

    def search(self, query: int, terms: np.ndarray, weights: np.ndarray, best: Best) -> int:
        """Score the documents of all postings blocks whose bound reaches the best ones; returns their number."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = self.terms[at] == terms
        at, weights = at[here], weights[here]
        if not len(at):
            return 0
        rows = np.arange(len(self.docs))
        if self.summary is not None:
            bounds = self.summary[np.ix_(at, at)] @ weights
            rows = np.flatnonzero(self.table[:, at[bounds >= best.least(query)]].any(axis=1))
        if len(rows):
            best.add(query, self.table[np.ix_(rows, at)] @ weights, self.docs[rows])
        return len(rows)


def _halves(members: np.ndarray, terms: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Halve a group of documents until each part has few enough terms to be summarised, or is one document."""
    if len(members) > 1 and len(np.unique(np.concatenate([terms[i] for i in members]))) > BLOCK_TERMS:
        for part in np.array_split(members, 2):
            yield from _halves(part, terms)
    else:
        yield members


def blocks(docs: np.ndarray, terms: list[np.ndarray], values: list[np.ndarray], n_terms: int) -> Iterator[Block]:
    """Cluster documents around some of them and cut the clusters to blocks."""
    table = np.zeros((min(len(docs), CLUSTERS), n_terms), np.float32)
    centres = np.linspace(0, len(docs) - 1, len(table)).astype(int)
    for row, c in zip(table, centres):
        row[terms[c]] = values[c] / np.linalg.norm(values[c])
    cluster = np.array([table[:, t].dot(v).argmax() for t, v in zip(terms, values)])
    held = np.array([len(t) for t in terms])
    for c in np.unique(cluster):
        members = np.flatnonzero(cluster == c)
        full = np.cumsum(held[members]) // BLOCK_POSTINGS
        for group in np.split(members, np.flatnonzero(np.diff(full)) + 1):
            for part in _halves(group, terms):
                yield Block(docs[part], [terms[i] for i in part], [values[i] for i in part])


def _search(queries: list[tuple[np.ndarray, np.ndarray]], n_terms: int, n_docs: int, all_terms: int, best: int):
    def search(batches):
        found = Best(len(queries), best)

        def rank(docs, terms, values):
            for block in blocks(np.array(docs), terms, values, n_terms):
                for q, (t, w) in enumerate(queries):
                    block.search(q, t, w, found)

        docs, terms, values = [], [], []
        for batch in batches:
            for doc, n, t, c in zip(batch["doc"].to_pylist(), batch["n_terms"].to_pylist(), batch["terms"], batch["counts"]):
                tf = np.frombuffer(c.as_buffer(), np.int32).astype(np.int64)
                length = 25 + 75 * n * n_docs // all_terms
                docs.append(doc), terms.append(np.frombuffer(t.as_buffer(), np.int32)), values.append(1_000_000_000 * tf // (1000 * tf + 8 * length))
                if len(docs) == CHUNK:
                    rank(docs, terms, values)
                    docs, terms, values = [], [], []
        if docs:
            rank(docs, terms, values)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(queries), dtype=np.int32), [len(d) for d in found.docs])),
                                          pa.array(np.concatenate([*found.docs, np.empty(0, np.int64)])), pa.array(np.concatenate([*found.scores, np.empty(0, np.int64)]))],
                                         names=["query", "doc", "score"])
    return search


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id",
           query_text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query: ``rank`` from 1, ``doc_id`` and ``score``, equal scores by smaller id.

    The queries are a stated set that fits one machine; documents may be any number. Only A-Z are
    lower-cased; null texts have no terms, and documents without an id are not found. Repeated
    rows of a document are ranked each, repeated rows of a query once. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = [(r[0], Counter(w for _, _, words in _terms([r[1].encode()]) for w in words.tolist()))
             for r in queries.select(query_id, query_text).where(F.col(query_text).isNotNull()).distinct().collect()]
    schema = docs.select(F.lit(0).alias("query"), F.lit(0).alias("rank"), F.col(id_col).cast("long").alias(id_col), F.lit(0).cast("long").alias("score")).schema
    known = np.array(sorted({w for _, words in asked for w in words}), U64)
    ids = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(asked)], f"query int, {query_id} {queries.schema[query_id].dataType.simpleString()}")
    if not len(known):
        return ids.join(spark.createDataFrame([], schema), "query").select(query_id, "rank", id_col, "score")

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text")).where("doc IS NOT NULL")
    vectors = materialize(rows.mapInArrow(_vectors(known), _VECTORS).where("n_terms > 0"), "term_vectors")
    n_docs, all_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(known), np.int64)
    for r in vectors.mapInArrow(_holders(len(known)), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        holders[r.term] = r.n
    worth = np.array([int(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    weighted = []
    for _, words in asked:
        at = np.searchsorted(known, np.array(sorted(words), U64))
        weighted.append((at.astype(np.int32), worth[at] * np.array([words[w] for w in sorted(words)], np.int64)))

    found = (vectors.where(F.octet_length("terms") > 0)
             .mapInArrow(_search(weighted, len(known), n_docs, all_terms, best), "query int, doc long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    # one row per query, so the table is as small as the set of queries
    return ranked.join(F.broadcast(ids), "query").select(query_id, "rank", F.col("doc").alias(id_col), "score")
