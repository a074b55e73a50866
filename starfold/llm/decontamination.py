"""Find benchmark passages in documents, also when single words were exchanged.

**Seeds.** Three fixed masks each look at five words of a short span and ignore the
positions between them. Every mask is laid over every position of the benchmark items
and of the documents, and the words it sees are hashed. Together the masks meet every
window of ``WINDOW`` words in which at most two words differ (one in windows of 8 or 9).

**Join.** A bit table of fixed size, filled from the benchmark's hashes, drops nearly all
document positions where they arise. The rest join the benchmark on the hash.

**Check.** Around each hit the words of both sides are laid against each other. An overlap
is a window of ``WINDOW`` words, or the whole item if it is shorter, in which at least four
of five words agree; beyond the end of a document all words differ.

**Short items.** Items of fewer than ``LEAST_WORDS`` words match only as they are: the hash of
their whole word sequence is looked up among the document's sequences of that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.bytehash import U64, mix, word_hashes
from starfold.session import ship_package

#: Word positions that each seed looks at.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 6, 7), (0, 1, 2, 3, 4))
WINDOW = 13
#: With exchanged words, shorter items are too common to tell a leak from chance.
LEAST_WORDS = 8
#: log2 of the bits in the table that screens document positions.
TABLE_BITS = 23

_SPAN = 1 + max(max(m) for m in MASKS)
_REACH = WINDOW - 1
_CONTEXT = 2 * _REACH + _SPAN

#: Words are runs of letters, digits and characters beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _seeds(words: np.ndarray, lengths):
    """Hashes at each position: of every mask, if there are enough words, and of whole sequences of some lengths."""
    masks = [*enumerate(MASKS, 1)] if len(words) >= LEAST_WORDS else []
    for number, mask in masks + [(len(MASKS) + n, range(n)) for n in lengths]:
        n = len(words) - max(mask)
        if n > 0:
            h = np.full(n, number, U64)
            for i in mask:
                h = h * U64(0x9FB21C651E98DF25) + words[i:i + n]
            yield mix(h), number > len(MASKS)


def _around(words: np.ndarray, at: np.ndarray, outside: int) -> np.ndarray:
    """The words around each position as 32-bit values, ``outside`` beyond the text's ends."""
    short = np.full(len(words) + 2 * _CONTEXT, outside, np.uint32)
    short[_CONTEXT:_CONTEXT + len(words)] = (words >> U64(32)).astype(np.uint32) | np.uint32(2)
    return short[(at + _CONTEXT - _REACH)[:, None] + np.arange(_CONTEXT)]


def _hits(table: np.ndarray | None, outside: int, lengths=()):
    """Seeds with their surroundings; with a bit table, only those it knows.

    ``lengths`` are those of the short items to look for; without a bit table the texts are the items.
    """
    def run(batches):
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                words = word_hashes(text.as_buffer().to_pybytes(), _WORD) if text.is_valid else np.empty(0, U64)
                if not len(words):
                    continue
                short = lengths if table is not None else [len(words)] if len(words) < LEAST_WORDS else []
                for h, whole in _seeds(words, short):
                    at = np.arange(len(h))
                    if table is not None:
                        bit = h >> U64(64 - TABLE_BITS)
                        at = np.flatnonzero(table[bit >> U64(3)] >> (bit & U64(7)).astype(np.uint8) & 1)
                    if whole:  # one copy tells as much as many
                        at = at[np.unique(h[at], return_index=True)[1]]
                    if len(at):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(h[at].view(np.int64)), pa.array([row] * len(at), pa.int64()),
                             pa.array(np.full(len(at), len(words))), pa.array([x.tobytes() for x in _around(words, at, outside)], pa.binary())],
                            names=["hash", "row", "words", "around"])
    return run


def _bit_table(seeds: DataFrame) -> tuple[np.ndarray, list[int]]:
    """One bit per leading hash bits, gathered as at most ``2**TABLE_BITS / 32`` numbers, and the lengths of short items."""
    bit = F.expr(f"shiftrightunsigned(hash, {64 - TABLE_BITS})")
    words = (seeds.select((bit / 32).cast("int").alias("at"), (bit % 32).cast("int").alias("bit"),
                          F.expr(f"shiftleft(1, cast(least(words, {LEAST_WORDS}) as int))").alias("length"))
             .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.bit_or("length").alias("lengths")).toPandas())
    table = np.zeros(2 ** TABLE_BITS // 32, np.uint32)
    table[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    lengths = int(np.bitwise_or.reduce(words["lengths"].to_numpy(np.int64)))
    return table.view(np.uint8), [n for n in range(1, LEAST_WORDS) if lengths >> n & 1]


def _verify(batches):
    """Share of equal words in the best window around each hit."""
    for batch in batches:
        if not batch.num_rows:
            continue
        doc, item = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, _CONTEXT) for c in ("around", "item_around"))
        same = np.pad(np.cumsum(doc == item, axis=1), ((0, 0), (1, 0)))
        inside = np.pad(np.cumsum(item != 1, axis=1), ((0, 0), (1, 0)))
        width = np.minimum(batch["item_words"].to_numpy(), WINDOW)[:, None]
        starts = np.arange(_CONTEXT)[None]
        ends = starts + width
        fits = ends <= _CONTEXT
        ends = np.minimum(ends, _CONTEXT)
        full = fits & (np.take_along_axis(inside, ends, 1) - inside[:, :-1] == width)
        share = np.where(full, (np.take_along_axis(same, ends, 1) - same[:, :-1]) / width, 0).max(axis=1)
        yield pa.RecordBatch.from_arrays([batch["row"], batch["item"], pa.array(share)], names=["row", "item", "share"]).filter(
            pa.array(share >= 0.8))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that overlap: both ids and ``share``, the
    largest share of equal words in one window.

    Case is ignored. Null and empty texts overlap with nothing. Items of fewer than ``LEAST_WORDS``
    words overlap with texts that contain them unchanged, shorter texts only with such items. Rows that repeat an id are searched each and reported once;
    a null id is reported as null. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = lambda name: F.lower(F.col(name)).cast("binary").alias("text")
    schema = "hash long, row long, words long, around binary"
    items = benchmark.select(F.col(item_col).cast("long").alias("row"), text(item_text)).distinct()
    seeds = items.mapInArrow(_hits(None, 1), schema)
    table, lengths = _bit_table(seeds)
    # sentinels differ (0 and 1), so nothing agrees beyond the end of a text
    found = docs.select(F.col(id_col).cast("long").alias("row"), text(text_col)).mapInArrow(_hits(table, 0, lengths), schema)
    known = seeds.select("hash", F.col("row").alias("item"), F.col("words").alias("item_words"), F.col("around").alias("item_around"))
    return (found.join(known, "hash").mapInArrow(_verify, "row long, item long, share double")
            .groupBy("row", "item").agg(F.max("share").alias("share"))
            .select(F.col("row").alias(id_col), F.col("item").alias(item_col), "share"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item, columns unchanged.

    Leaks are told by a hash of their text, as ids may repeat or be missing.
    """
    key = F.xxhash64("text")
    leaks = find_leaks(docs.select(key.alias("_text"), "text"), benchmark, "_text").select("_text").distinct()
    rows = docs.select(F.struct("*").alias("document"), key.alias("_text"))
    return rows.join(leaks, "_text", "left_anti").select("document.*")
