"""Remove passages that already stand in an earlier document.

A byte is removed when it is covered by a string of ``length`` bytes that also
starts in a document with a smaller id. Strings are judged on the input, so the
result does not depend on the order of removal.

**Index.** The suffixes of every document are sampled: of the ``length - ANCHOR + 1``
short strings in a window of ``length`` bytes, the one with the smallest hash is
the window's anchor. Equal windows have equal anchors, wherever they stand. All
consecutive windows with one anchor form a *segment*, known by the 64-bit hash of all
its bytes and kept with the hash of its anchor.

**Levels.** Segments are dealt to buckets by their anchor. In a bucket each batch of
documents brings one array sorted by segment; arrays of about equal size are merged, so a
bucket keeps a logarithmic number of levels, and every batch is merge-scanned
against them for the smallest document that holds the same segment.

**Edges.** A segment whose anchor occurs elsewhere but in other surroundings lies at
the edge of a match (or met by chance). The windows of these few segments are
compared one by one in a second round of the same kind.

A task never holds all copies of a popular passage: each batch sends one entry per
distinct segment and settles its own later copies itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.llm.bytehash import U64, Hashed
from starfold.operators.scan import materialize
from starfold.session import ship_package

ANCHOR = 26
SLICE = 1 << 20
#: Bytes of text whose segments one bucket takes.
BUCKET_BYTES = 1 << 25

_SENT = "bucket int, settled boolean, keys binary, docs binary, anchors binary"
_FOUND = "doc long, key long, whole boolean"


def segments(data: np.ndarray, length: int):
    """Segments of one text: first window, last window, key and anchor of each,
    with the hash of every window.

    Texts are read in slices of ``SLICE`` windows; a slice only cuts a segment in two.
    """
    n = len(data) - length + 1
    width = length - ANCHOR + 1
    for base in range(0, max(n, 0), SLICE):
        part = data[base:base + SLICE + length - 1]
        hashed = Hashed(part)
        grams = hashed.windows(ANCHOR)
        # the low bits hold the position, so the leftmost smallest hash wins
        low = (grams & ~U64(2 * SLICE - 1)) | np.arange(len(grams), dtype=U64)
        size = 1
        while 2 * size <= width:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        if size < width:
            low = np.minimum(low[:size - width], low[width - size:])
        at = (low & U64(2 * SLICE - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        yield base + first, base + last, hashed.slices(first, last + length), grams[at[first]].astype(np.uint32), hashed.windows(length)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
        yield doc, np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)


def _send(keys: np.ndarray, anchors: np.ndarray, docs: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket: its distinct keys, each with the smallest document of this batch.

    Buckets follow the anchors. Later documents of a key are settled here and only pass through.
    """
    if not len(keys):
        return
    spread = (anchors % np.uint32(buckets)).astype(np.int64)
    order = np.lexsort((docs, keys, spread))
    keys, docs, spread, anchors = keys[order], docs[order], spread[order], anchors[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (spread[1:] != spread[:-1]))
    owner = docs[np.flatnonzero(new)][np.cumsum(new) - 1]
    repeat = np.append(False, (docs[1:] == docs[:-1]) & ~new[1:])
    later = (docs != owner) & ~repeat
    to = np.where(later, docs % buckets, spread)
    for settled, chosen in ((False, new), (True, later)):
        k, d, b, a = keys[chosen], docs[chosen], to[chosen], anchors[chosen]
        if settled:
            order = np.argsort(b, kind="stable")
            k, d, b, a = k[order], d[order], b[order], a[:0]
        if len(k):
            starts = np.flatnonzero(np.diff(b, prepend=-1))
            ends = np.append(starts[1:], len(b))
            yield pa.RecordBatch.from_arrays(
                [pa.array(b[starts].astype(np.int32)), pa.array(np.full(len(starts), settled)),
                 pa.array([k[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
                 pa.array([d[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
                 pa.array([a[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary())],
                names=["bucket", "settled", "keys", "docs", "anchors"])


class Levels:
    """Sorted arrays of keys, each key with its smallest document and its anchor; equal sizes merge."""

    def __init__(self) -> None:
        self.arrays: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, docs: np.ndarray, anchors: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        self.arrays.append((keys[order], docs[order], anchors[order]))
        while len(self.arrays) > 1 and 2 * len(self.arrays[-1][0]) > len(self.arrays[-2][0]):
            keys, docs, anchors = (np.concatenate(x) for x in zip(self.arrays.pop(), self.arrays.pop()))
            order = np.argsort(keys, kind="stable")
            keys, docs, anchors = keys[order], docs[order], anchors[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            self.arrays.append((keys[first], np.minimum.reduceat(docs, first), anchors[first]))

    def owners(self, keys: np.ndarray) -> np.ndarray:
        """The smallest document that holds each key."""
        best = np.full(len(keys), np.iinfo(np.int64).max)
        for level, docs, _ in self.arrays:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            best = np.minimum(best, np.where(level[at] == keys, docs[at], best))
        return best

    def shared_anchors(self) -> np.ndarray:
        """Anchors that stand in several segments."""
        if not self.arrays:
            return np.empty(0, np.uint32)
        keys, _, anchors = (np.concatenate(x) for x in zip(*self.arrays))
        order = np.lexsort((keys, anchors))
        keys, anchors = keys[order], anchors[order]
        return np.unique(anchors[1:][(anchors[1:] == anchors[:-1]) & (keys[1:] != keys[:-1])])


def _scan(edges: bool):
    def scan(table: pa.Table) -> pa.Table:
        """Documents whose key also stands in an earlier one; with ``edges``, also first
        holders of a segment whose anchor stands in other surroundings."""
        levels, batches, docs, keys, whole = Levels(), [], [], [], []
        for settled, k, d, a in zip(table["settled"].to_pylist(), table["keys"], table["docs"], table["anchors"]):
            k, d, a = np.frombuffer(k.as_buffer(), U64), np.frombuffer(d.as_buffer(), np.int64), np.frombuffer(a.as_buffer(), np.uint32)
            if settled:
                docs.append(d), keys.append(k), whole.append(np.ones(len(k), bool))
            else:
                levels.add(k, d, a)
                batches.append((k, d, a))
        shared = levels.shared_anchors() if edges else None
        for k, d, a in batches:
            earlier = levels.owners(k) < d
            chosen = earlier | np.isin(a, shared) if edges else earlier
            docs.append(d[chosen]), keys.append(k[chosen]), whole.append(earlier[chosen])
        return pa.table({"doc": np.concatenate(docs), "key": np.concatenate(keys).view(np.int64),
                         "whole": np.concatenate(whole)})
    return scan


def _default_buckets(texts: DataFrame) -> int:
    """Enough buckets for the bytes of all texts, and for all cores."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-size // BUCKET_BYTES))


def _whole_characters(data: np.ndarray, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of bytes without the parts of characters at their ends."""
    inner = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
    out = []
    for s, e in runs:
        while s < e and inner(s):
            s += 1
        while s < e and inner(e):
            e -= 1
        if s < e:
            out.append((s, e))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   buckets: int | None = None, as_text: bool = False) -> DataFrame:
    """Each input row as ``row``, without its text, with ``n_bytes``, the removed ``spans`` (start, end) and the ``kept`` bytes.

    With ``as_text``, ``kept`` is a string, and spans leave characters whole that they would cut in two.

    Texts are read as UTF-8 bytes, null as empty. Texts shorter than ``length``,
    documents without an id and strings repeated only inside one document lose
    nothing; equal ids do not count as earlier. One row per input row comes back.
    """
    spark = docs.sparkSession
    ship_package(spark)
    others = F.struct(*[c for c in docs.columns if c != text_col])
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"), others.alias("row"))
    known = rows.select("doc", "text").where(F.col("doc").isNotNull() & (F.octet_length("text") >= length))
    buckets = buckets or _default_buckets(known)

    def index(batches):
        for batch in batches:
            keys, anchors, owners = [], [], []
            for doc, data in _texts(batch):
                for _, _, k, anchor, _ in segments(data, length):
                    keys.append(k), anchors.append(anchor), owners.append(np.full(len(k), doc))
            if keys:
                yield from _send(np.concatenate(keys), np.concatenate(anchors), np.concatenate(owners), buckets)

    def open_windows(batches):
        for batch in batches:
            keys, owners = [], []
            for (doc, data), edge in zip(_texts(batch), batch["edge"]):
                edge = edge.values.to_numpy().view(U64)
                for first, last, k, _, windows in segments(data, length):
                    chosen = np.flatnonzero(np.isin(k, edge))
                    at = _ranges(first[chosen] - first[0], last[chosen] - first[0])
                    keys.append(windows[at]), owners.append(np.full(len(at), doc))
            if keys:
                k = np.concatenate(keys)
                yield from _send(k, k.astype(np.uint32), np.concatenate(owners), buckets)

    def cut(batches):
        for batch in batches:
            kept, spans = [], []
            for (_, data), whole, single in zip(_texts(batch), batch["whole"], batch["single"]):
                runs = _removed(data, length, *(x.values.to_numpy().view(U64) if x.is_valid else np.empty(0, U64)
                                                for x in (whole, single)))
                runs = _whole_characters(data, runs) if as_text else runs
                keep = np.ones(len(data), bool)
                for s, e in runs:
                    keep[s:e] = False
                left = data[keep].tobytes() if runs else data.tobytes()
                kept.append(left.decode() if as_text else left)
                spans.append([{"start": s, "end": e} for s, e in runs])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]], pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.string() if as_text else pa.binary())],
                names=["row", "n_bytes", "spans", "kept"])

    found = materialize(known.mapInArrow(index, _SENT).groupBy("bucket").applyInArrow(_scan(True), _FOUND), "segments")
    edge = found.where("NOT whole").groupBy("doc").agg(F.collect_list("key").alias("edge"))
    single = materialize(known.join(edge, "doc").mapInArrow(open_windows, _SENT)
                         .groupBy("bucket").applyInArrow(_scan(False), _FOUND), "windows")
    hits = (found.where("whole").withColumn("kind", F.lit(0)).unionByName(single.withColumn("kind", F.lit(1)))
            .groupBy("doc").agg(F.collect_list(F.when(F.col("kind") == 0, F.col("key"))).alias("whole"),
                                F.collect_list(F.when(F.col("kind") == 1, F.col("key"))).alias("single")))
    schema = T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
                           T.StructField("kept", T.StringType() if as_text else T.BinaryType())])
    return rows.join(hits, "doc", "left").mapInArrow(cut, schema)


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the closed ranges, in order."""
    sizes = last - first + 1
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _removed(data: np.ndarray, length: int, whole: np.ndarray, single: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by repeated windows."""
    if not len(whole) + len(single):
        return []
    steps = np.zeros(len(data) + 1, np.int64)
    for first, last, keys, _, windows in segments(data, length):
        chosen = np.isin(keys, whole)
        np.add.at(steps, first[chosen], 1)
        np.add.at(steps, last[chosen] + length, -1)
        at = first[0] + np.flatnonzero(np.isin(windows, single))
        np.add.at(steps, at, 1)
        np.add.at(steps, at + length, -1)
    inside = np.diff((np.cumsum(steps[:-1]) > 0).astype(np.int8), prepend=0, append=0)
    return list(zip(np.flatnonzero(inside == 1).tolist(), np.flatnonzero(inside == -1).tolist()))


def passage_digest(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the SHA-256 of what is left."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of their text, columns unchanged.

    Documents of which nothing is left are dropped.
    """
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return (remove_repeats(docs, as_text=True).where("kept <> '' OR n_bytes = 0")
            .select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns]))
