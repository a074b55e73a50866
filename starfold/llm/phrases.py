"""Find the phrases of a corpus whose words stand together more often than apart.

A phrase is a run of two to four words without punctuation between them. There are far too
many different ones to count them all, and only those found ``LEAST`` times matter.

1. **Summaries.** Phrases are dealt by hash to partitions. Each keeps a Misra-Gries summary of
   its share: whenever it holds more counters than its capacity, all are lowered together and
   empty ones go. With more counters than mass / ``LEAST``, what was taken from a counter stays
   below ``LEAST``, so every frequent phrase survives. Tasks send summaries of their own documents, which merge.
2. **Growing phrases.** A phrase is frequent only if the pairs in it are. So words and pairs are
   summarised first, and longer phrases only where all their pairs survived.
3. **Exact counts.** A second reading counts the survivors by key. What survived is known to the
   tasks from a bitmap of fixed size: a false hit only costs a count that is dropped later.
4. **Texts.** Each count names one document that holds the phrase. Only these documents are read for the
   wording, so a phrase found in a million documents is written out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.bytehash import U64, Hashed, hashed_words, joined_texts, mix, word_bounds
from starfold.operators.scan import Running, materialize, prefix_scan
from starfold.session import ship_package, small_batches

LONGEST = 4
LEAST = 30
#: A phrase goes when a longer one around it has this share of its places.
ABSORBED_PERCENT = 80
TOP = 2000
#: Counters in a summary for each ``LEAST`` occurrences; above 1, survivors are closer to the truth.
ROOM = 4
#: Size of the bitmap of survivors that every task gets (16 MB).
FILTER_BITS = 1 << 27
#: Keys that a task collects before it sends them.
HELD = 1 << 20
#: Bytes of text whose phrases one summary takes.
BUCKET_BYTES = 1 << 24

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_WORD = ~_BREAKS
_WORD[[9, 32]] = False
_STEP = U64(0x9FB21C651E98DF25)


def _read(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per piece of a batch: its bytes, the document, start, end and key of every word, and the number
    of words from each one on that stand together, up to ``LONGEST``."""
    langs = [x or "" for x in batch["lang"].to_pylist()]
    seeds = {x: Hashed(np.frombuffer(f" {x}".encode(), np.uint8)).windows(len(x.encode()) + 1)[0] for x in set(langs)}
    seed = np.array([seeds[x] for x in langs], U64)
    for first, offsets, data in joined_texts([t or b"" for t in batch["text"].to_pylist()]):
        starts, ends, words = hashed_words(data, _WORD)
        doc = first + np.searchsorted(offsets, starts, "right") - 1
        piece = np.searchsorted(np.flatnonzero(_BREAKS[data]), starts)
        run = np.ones(len(words), np.int8)
        for n in range(1, LONGEST):
            run[:-n] += piece[n:] == piece[:-n]
        yield data, doc, starts, ends, mix(words ^ seed[doc]), run


def _longer(keys: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """Keys of runs of ``n`` words from those of one word less; the last ones have none."""
    return mix(keys[:len(words) - n + 1] * _STEP + words[n - 1:])


def _packed(buckets: int, keys: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """What one task found, as a row per bucket."""
    bucket = (keys % U64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    at = np.flatnonzero(np.diff(bucket, prepend=-1))
    to = np.append(at[1:], len(bucket))
    columns = {name: column[order] for name, column in {"keys": keys, **values}.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[at]), **{
        name: pa.array([column[a:b].tobytes() for a, b in zip(at, to)], pa.binary()) for name, column in columns.items()}})


def _once(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, the order that sorts all of them, and where each one starts in it."""
    k = np.concatenate(keys)
    order = np.argsort(k)
    k = k[order]
    first = np.flatnonzero(np.append(True, k[1:] != k[:-1])) if len(k) else np.empty(0, np.int64)
    return k[first], order, first


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    k, order, first = _once(keys)
    c = np.concatenate(counts)[order]
    return k, np.add.reduceat(c, first) if len(k) else c


class Tally:
    """Exact counts of keys, each with the smallest number of a document that holds it."""

    def __init__(self):
        self.parts, self.held, self.merged = [], 0, 0

    def add(self, keys: np.ndarray, counts: np.ndarray, docs: np.ndarray) -> None:
        self.parts.append((keys, counts, docs))
        self.held += len(keys)
        if self.held > 2 * max(self.merged, 1 << 16):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts, docs = zip((np.empty(0, U64), np.empty(0, np.int64), np.empty(0, np.int64)), *self.parts)
        k, order, first = _once(keys)
        if len(k):
            self.parts = [(k, np.add.reduceat(np.concatenate(counts)[order], first), np.minimum.reduceat(np.concatenate(docs)[order], first))]
        self.held = self.merged = len(k)
        return self.parts[0] if self.parts else (keys[0], counts[0], docs[0])


class Summary:
    """Misra-Gries counters of one partition, for weighted keys in any order.

    ``missed`` is the most that any key's counter lacks. It stays below ``least``: where lowering
    would break that, the counters are kept instead.
    """

    def __init__(self, least: int = LEAST, room: int = ROOM):
        self.least, self.room = least, room
        self.keys, self.counts = np.empty(0, U64), np.empty(0, np.int64)
        self.waiting, self.n_waiting, self.mass, self.missed = [], 0, 0, 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > max(len(self.keys), 1 << 16):
            self.merge()

    def merge(self) -> None:
        if not self.waiting:
            return
        self.mass += sum(int(c.sum()) for _, c in self.waiting)
        self.keys, self.counts = _added([self.keys, *[k for k, _ in self.waiting]], [self.counts, *[c for _, c in self.waiting]])
        self.waiting, self.n_waiting = [], 0
        over = len(self.keys) - (self.room * self.mass // self.least + 1)
        if over > 0:
            lower = int(np.partition(self.counts, over - 1)[over - 1])
            if self.missed + lower < self.least:
                self.missed += lower
                left = self.counts > lower
                self.keys, self.counts = self.keys[left], self.counts[left] - lower

    def frequent(self) -> np.ndarray:
        """All keys with ``least`` occurrences or more, and some with fewer."""
        self.merge()
        return self.keys[self.counts + self.missed >= self.least]


def _default_buckets(docs: DataFrame) -> int:
    """Enough summaries for the bytes of all texts, so that none outgrows its task."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-size // BUCKET_BYTES))


def _summaries(sizes: tuple[int, ...], buckets: int, known=None):
    """What a task sends of its documents: each phrase of these numbers of words with its count, in parts of about ``HELD``."""
    def summarise(batches):
        keys, counts, held = [], [], 0
        for batch in batches:
            for _, _, _, _, words, run in _read(batch):
                key, open_ = words, np.ones(len(words), bool)
                for n in range(1, max(sizes) + 1):
                    if n > 1:
                        key = _longer(key, words, n)
                        open_ = open_[:len(key)] & (run[:len(key)] >= n)
                    if n == 2 and known is not None:
                        pair = open_ & holds(known.value, key)
                        open_ = pair
                    elif n > 2:
                        open_ = open_ & pair[n - 2:]
                    if n in sizes and open_.any():
                        k, c = np.unique(key[open_], return_counts=True)
                        keys.append(k), counts.append(c)
                        held += len(k)
                if held > HELD:
                    k, c = _added(keys, counts)
                    if len(k) > HELD // 2:
                        yield _packed(buckets, k, counts=c.astype(np.int64))
                        keys, counts, held = [], [], 0
                    else:
                        keys, counts, held = [k], [c], len(k)
        if keys:
            k, c = _added(keys, counts)
            yield _packed(buckets, k, counts=c.astype(np.int64))

    return summarise


def _survivors(docs: DataFrame, sizes: tuple[int, ...], least: int, buckets: int, known=None) -> DataFrame:
    """Keys of all frequent phrases of these numbers of words; longer ones only where ``known`` holds their pairs."""

    def merge(batches):
        summary = Summary(least)
        for batch in batches:
            for k, c in zip(batch["keys"], batch["counts"]):
                summary.add(np.frombuffer(k.as_buffer(), U64), np.frombuffer(c.as_buffer(), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(summary.frequent().view(np.int64))], names=["key"])

    return (docs.mapInArrow(_summaries(sizes, buckets, known), "bucket int, keys binary, counts binary").repartition(buckets, "bucket")
            .mapInArrow(merge, "key long"))


def bitmap(keys: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits with those of the keys set, whatever their number."""
    at = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = keys.groupBy(F.shiftright(at, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, U64)
    out[words["at"].to_numpy()] = words["bits"].to_numpy().view(U64)
    return out


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set."""
    at = keys & U64(64 * len(bits) - 1)
    return (bits[(at >> U64(6)).astype(np.int64)] >> (at & U64(63)) & U64(1)).astype(bool)


def _runs(words: np.ndarray, run: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words: the keys of all runs, and which of them stand together."""
    key = words
    for n in range(1, LONGEST + 1):
        key = _longer(key, words, n) if n > 1 else key
        yield n, key, run[:len(key)] >= n


def _exact_counts(rows: DataFrame, least: int, buckets: int, found) -> DataFrame:
    """``key``, ``n_found`` and one ``doc`` of every phrase in the bitmap ``found`` that occurs ``least`` times."""
    def count(batches):
        tally = Tally()
        for batch in batches:
            docs = batch["doc"].to_numpy()
            for _, doc, _, _, words, run in _read(batch):
                for _, key, together in _runs(words, run):
                    at = np.flatnonzero(together & holds(found.value, key))
                    tally.add(key[at], np.ones(len(at), np.int64), docs[doc[at]])
            if tally.merged > HELD:
                k, c, d = tally.merge()
                yield _packed(buckets, k, counts=c, docs=d)
                tally = Tally()
        k, c, d = tally.merge()
        if len(k):
            yield _packed(buckets, k, counts=c, docs=d)

    def total(batches):
        tally = Tally()
        for batch in batches:
            for k, c, d in zip(batch["keys"], batch["counts"], batch["docs"]):
                tally.add(np.frombuffer(k.as_buffer(), U64), np.frombuffer(c.as_buffer(), np.int64), np.frombuffer(d.as_buffer(), np.int64))
        k, c, d = tally.merge()
        often = c >= least
        yield pa.RecordBatch.from_pydict({"key": k[often].view(np.int64), "n_found": c[often], "doc": d[often]})

    return (rows.mapInArrow(count, "bucket int, keys binary, counts binary, docs binary").repartition(buckets, "bucket")
            .mapInArrow(total, "key long, n_found long, doc long"))


def _held_once(holders):
    """The documents in the bitmap ``holders``; of equal ones in a task, only the first."""
    def keep(batches):
        seen = set()
        for batch in batches:
            docs = batch["doc"].to_numpy()
            at = []
            for i in np.flatnonzero(holds(holders.value, docs.view(U64))).tolist():
                if (doc := int(docs[i])) not in seen:
                    seen.add(doc)
                    at.append(i)
            yield batch.take(pa.array(at, pa.int64()))

    return keep


def _worded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of every phrase that a document is asked for in ``found``."""
    for batch in batches:
        asked = batch["found"].flatten()
        keys, counts = asked.field("key").to_numpy().view(U64), asked.field("n_found").to_numpy()
        order = np.argsort(keys)
        keys, counts, left = keys[order], counts[order], np.ones(len(keys), bool)
        langs, out = batch["lang"].to_pylist(), []
        for data, doc, starts, ends, words, run in _read(batch):
            lower = data.tobytes().lower()
            for n, key, together in _runs(words, run):
                place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                at = np.flatnonzero(together & (keys[place] == key) & left[place])
                place, first = np.unique(place[at], return_index=True)
                left[place] = False
                for i, c in zip(at[first].tolist(), counts[place].tolist()):
                    out.append((langs[doc[i]], b" ".join(lower[starts[j]:ends[j]] for j in range(i, i + n)).decode(), n, c))
        if out:
            lang, phrase, n, c = zip(*out)
            yield pa.RecordBatch.from_pydict({"lang": lang, "phrase": phrase, "words": pa.array(n, pa.int32()), "n_found": c})


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words of each text."""
    for batch in batches:
        total = np.zeros(len(batch), np.int64)
        for first, offsets, data in joined_texts([t or b"" for t in batch["text"].to_pylist()]):
            starts, _ = word_bounds(data, _WORD)
            total[first:first + len(offsets)] = np.bincount(np.searchsorted(offsets, starts, "right") - 1, minlength=len(offsets))
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(total)], names=["lang", "n_found"])


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST) -> DataFrame:
    """Every run of one to four words found ``least`` times in a language: ``lang``, ``phrase``, ``words``, ``n_found``.

    Each language also has a row of 0 words that counts all its words. Only A-Z are
    lower-cased. A null text is empty, a null language ``und``. Repeated rows count each;
    other columns are ignored. Results are exact up to equal 64-bit hashes of frequent phrases or of texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    buckets = _default_buckets(rows)
    named = rows.withColumn("doc", F.xxhash64("lang", "text"))
    with small_batches(spark):
        short = materialize(_survivors(rows, (1, 2), least, buckets), "frequent_pairs")
        pairs = spark.sparkContext.broadcast(bitmap(short))
        long = materialize(_survivors(rows, tuple(range(3, LONGEST + 1)), least, buckets, pairs), "frequent_phrases")
        found = spark.sparkContext.broadcast(pairs.value | bitmap(long))
        counted = materialize(_exact_counts(named, least, buckets, found), "phrase_keys")
        asked = counted.groupBy("doc").agg(F.collect_list(F.struct("key", "n_found")).alias("found"))
        holders = spark.sparkContext.broadcast(bitmap(counted.select(F.col("doc").alias("key"))))
        texts = named.mapInArrow(_held_once(holders), named.schema).dropDuplicates(["doc"])
        phrases = texts.join(asked, "doc").select("lang", "text", "found").mapInArrow(_worded, "lang string, phrase string, words int, n_found long")
        totals = (rows.mapInArrow(_word_totals, "lang string, n_found long").groupBy("lang").agg(F.sum("n_found").alias("n_found"))
                  .where("n_found > 0").select("lang", F.lit("").alias("phrase"), F.lit(0).alias("words"), "n_found"))
        return materialize(phrases.unionByName(totals), "phrase_counts")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language that hold together best.

    A phrase found ``a`` times is cut in two where its parts, found ``l`` and ``r`` times, fit worst;
    ``score`` is 2000000 a / (l + r) there, a million where the parts never stand apart. Phrases
    that mostly stand inside a longer one are left out. ``n`` counts the words of the language.
    """
    found = frequent_phrases(docs, text_col, lang_col, least)
    parts = lambda side: found.select("lang", F.col("phrase").alias(f"part_{side}"), F.col("n_found").alias(side)).where("words > 0")
    phrases = found.where("words > 1").select("lang", "phrase", "words", F.col("n_found").alias("a"), F.split("phrase", " ").alias("list"))
    text = lambda start, n: F.array_join(F.slice("list", start, n), " ")

    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("part_l", text(1, F.col("k"))).withColumn("part_r", text(F.col("k") + 1, F.col("words") - F.col("k")))
            .join(parts("l"), ["lang", "part_l"]).join(parts("r"), ["lang", "part_r"])
            # a decimal product does not overflow
            .withColumn("score", F.expr("cast(cast(a AS decimal(19, 0)) * cast(2000000 AS decimal(7, 0)) div (cast(l AS decimal(19, 0)) + r) AS bigint)")))
    worst = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = (phrases.where("words > 2").withColumn("n", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("n") + 1)))
              .select("lang", text(F.col("start"), F.col("n")).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = worst.join(inside, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR cast(longer AS decimal(19, 0)) * 100 < cast(a AS decimal(19, 0)) * {ABSORBED_PERCENT}")

    ordered = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", (-F.col("cut.score")).alias("_score"), (-F.col("a")).alias("_a"))
    # no task ranks all phrases of a language
    ranked = prefix_scan(ordered, ["lang"], ["_score", "_a", "phrase"], [Running("rank", F.lit(1).cast("long"))]).where(F.col("rank") <= top)
    totals = found.where("words = 0").select("lang", F.col("n_found").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
