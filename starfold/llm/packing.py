"""Pack documents into as few fixed-length token sequences as possible.

Pieces are dealt to partitions, and each partition packs its own by best-fit decreasing.
A lower bound from dual-feasible functions tells how many sequences any packing of the
partition needs. A partition that meets its bound is done except for the sequences it
could not fill; one with a gap gives back more. What is given back is exchanged: it is
dealt out anew, to fewer partitions, and packed again, until the bound over all pieces is met
or a last partition has packed all that is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.tokens import TokenIds, vocabulary
from starfold.operators.scan import materialize
from starfold.session import ship_package

#: Pieces that one task packs.
PARTITION = 50_000
END = bytes(4)


def lower_bound(counts: np.ndarray) -> int:
    """Fewest bins for ``counts[n]`` items of each length n; the last length is the capacity.

    Each dual-feasible function maps lengths so that what fits in one bin still sums to at
    most one bin: the first rounds items over ``capacity - k`` up to a bin and drops those under
    k, the second rounds lengths down to multiples of ``capacity / (k + 1)``, exact ones aside.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    for k in range(1, capacity // 2 + 1):
        large, middle = counts[capacity - k + 1:].sum(), counts[k:capacity - k + 1] @ sizes[k:capacity - k + 1]
        best = max(best, int(large) - (-int(middle) // capacity))
    for k in range(1, min(capacity, 100)):
        scaled = np.where((k + 1) * sizes % capacity == 0, sizes * k, (k + 1) * sizes // capacity * capacity)
        best = max(best, -(-int(counts @ scaled) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that still takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms: list[int] = []  # the different free spaces, in order
    waiting: dict[int, list[int]] = {}
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(rooms, size)
        if at == len(rooms):
            room, b, made = capacity, made, made + 1
        else:
            room = rooms[at]
            b = waiting[room].pop()
            if not waiting[room]:
                del waiting[room], rooms[at]
        bins[i], offsets[i] = b, capacity - room
        left = room - size
        if left:
            if left not in waiting:
                insort(rooms, left)
                waiting[left] = []
            waiting[left].append(b)
    return bins, offsets


def _pieces(spec, capacity: int):
    def cut(batches):
        tokens = TokenIds(spec.value)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist()):
                ids = memoryview((tokens.ids(text) if text else b"") + END)
                n = len(ids) // 4
                ends = range((n - 1) % capacity + 1, n + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    out.append((doc, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc", "piece", "start", "length", "ids_crc32"]) if out else pa.RecordBatch.from_pylist([], pa.schema(
                    [("doc", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
    return cut


def _pack(capacity: int):
    def pack(items: pd.DataFrame) -> pd.DataFrame:
        lengths = items["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        gap = bins.max() + 1 > lower_bound(np.bincount(lengths, minlength=capacity + 1))
        free = capacity - np.bincount(bins, lengths).astype(np.int64)
        # a partition with a gap keeps only sequences without a free place
        return items.assign(bin=bins, offset=offsets, done=free[bins] <= (0 if gap else capacity // 256))
    return pack


def pack_pieces(pieces: DataFrame, capacity: int, partition: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a unique ``row`` and a ``length`` of 1 to ``capacity``.

    Sequence ids are unique but not consecutive.
    """
    columns = pieces.columns
    packed = pieces.where(F.col("length") == capacity).select("row", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    lengths = pieces.groupBy("length").count().toPandas()  # one row per length at most
    counts = np.zeros(capacity + 1, np.int64)
    counts[lengths["length"].to_numpy(np.int64)] = lengths["count"].to_numpy(np.int64)
    counts[capacity] = 0
    fewest, made = lower_bound(counts), 0
    rest, left, turn = pieces.where(F.col("length") < capacity).select("row", "length"), int(counts.sum()), 0
    while left:
        turn += 1
        parts = -(-left // partition)
        dealt = rest.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)))
        result = materialize(dealt.groupBy("part").applyInPandas(
            _pack(capacity), "row long, length long, part long, bin long, offset long, done boolean"), "packed")
        totals = result.groupBy("part", "bin").agg(F.min("row").alias("sequence_id"), F.first("done").alias("closed"))
        summary = totals.agg(F.count("*"), F.count_if("closed")).first()
        last = parts == 1 or made + summary[0] <= fewest or summary[1] == 0
        named = result.join(totals, ["part", "bin"])
        packed = packed.unionByName((named if last else named.where("done")).select("row", "sequence_id", "offset"))
        if last:
            break
        made += summary[1]
        rest = result.where("NOT done").select("row", "length")
        left = rest.count()
    return pieces.join(packed, "row").select(*columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                   vocabulary_path: str | None = None, partition: int = PARTITION) -> DataFrame:
    """One row per piece: document, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is its token ids and a closing 0; a null text is only the 0. Documents over
    ``capacity`` are cut from their end, so only their first piece may be shorter. Every
    input row is packed, also repeated ones and those without an id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = materialize(
        docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
        .mapInArrow(_pieces(vocabulary(spark, vocabulary_path), capacity), "doc long, piece int, start long, length long, ids_crc32 long")
        .withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack_pieces(pieces, capacity, partition).drop("row").withColumnRenamed("doc", id_col)
