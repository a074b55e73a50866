"""Write tokenised sequences in training order, so that reading them is sequential.

Documents are joined to one stream of token ids per task, each closed by an end token, and the
stream is cut to sequences of a fixed number of ids. A keyed Feistel network
permutes the numbers of all sequences: it is a bijection on a power of four, and numbers that
land beyond the last sequence are sent through again until they fall inside. The result is a
sequence's slot in the training order, known from its number and the key alone.

Slots are dealt to shards by range. A shard is one file of rows of equal size: the ids, little-endian
and as narrow as the vocabulary allows, and a line feed. So a reader that stopped at a slot finds
file and offset by division and goes on from there. A table beside the shards tells which
documents a sequence holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.llm.bytehash import U64, mix
from starfold.llm.tokens import TokenIds, vocabulary, vocabulary_size
from starfold.operators.scan import materialize
from starfold.session import ship_package, work_path

LENGTH = 1024
#: Sequences in one shard.
SHARD_ROWS = 16_384
_PARTS = "array<struct<doc: bigint, start: bigint, length: int>>"
ROUNDS = 6


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0 .. total - 1``, applied to each number."""
    half = max(1, (int(total - 1).bit_length() + 1) // 2)
    low = U64((1 << half) - 1)
    out, at = numbers.astype(U64), np.arange(len(numbers))
    while len(at):
        left, right = out[at] >> U64(half), out[at] & low
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right + U64((key * ROUNDS + turn) * 0x9E3779B97F4A7C15 % 2**64)) & low)
        out[at] = left << U64(half) | right
        at = at[out[at] >= U64(total)]
    return out.astype(np.int64)


def _cut(ids: np.ndarray, docs: list, starts: np.ndarray, done: np.ndarray, length: int, end: int, width: str) -> pa.RecordBatch:
    """Sequences of a stream in which document ``i`` begins at ``starts[i]``, with ``done[i]`` of its ids written before."""
    cuts = np.unique(np.concatenate([starts, np.arange(0, len(ids), length)]))
    sizes = np.diff(cuts, append=len(ids))
    doc = np.searchsorted(starts, cuts, "right") - 1
    parts = pa.StructArray.from_arrays([pa.array([docs[i] for i in doc], pa.int64()), pa.array(cuts - starts[doc] + done[doc]), pa.array(sizes.astype(np.int32))],
                                       names=["doc", "start", "length"])
    rows = -(-len(ids) // length)
    offsets = np.searchsorted(cuts, np.arange(rows + 1) * length).astype(np.int32)
    counts = np.full(rows, length, np.int32)
    counts[-1] = len(ids) - (rows - 1) * length
    stored = np.pad(ids, (0, rows * length - len(ids)), constant_values=end).astype(width).reshape(rows, length)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), parts), pa.array(counts), pa.array([r.tobytes() for r in stored], pa.binary())],
                                      names=["documents", "n_tokens", "tokens"])


def _sequences(spec, length: int, width: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(spec.value)
        docs, ids, done, size = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
                own = np.append(np.frombuffer(tokens.ids(text.as_py() or ""), "<u4"), tokens.end)
                docs.append(doc), ids.append(own), done.append(0)
                size += len(own)
                if size >= 1024 * length:
                    # whole sequences go, the rest of the last document opens the next ones
                    rest = size % length
                    stream, starts = np.concatenate(ids), np.cumsum([0, *[len(x) for x in ids[:-1]]])
                    full = starts < size - rest
                    yield _cut(stream[:size - rest], [d for d, f in zip(docs, full) if f], starts[full], np.array(done)[full], length, tokens.end, width)
                    first = np.searchsorted(starts, size - rest, "right") - 1 if rest else len(docs)
                    kept = max(0, size - rest - int(starts[first])) if rest else 0
                    docs, ids, done, size = docs[first:], ids[first:], done[first:], rest
                    if rest:
                        ids[0], done[0] = ids[0][kept:], done[0] + kept
        if size:
            yield _cut(np.concatenate(ids), docs, np.cumsum([0, *[len(x) for x in ids[:-1]]]), np.array(done), length, tokens.end, width)
    return cut


def write_training_order(docs: DataFrame, path: str, key: int = 0, length: int = LENGTH, shard_rows: int = SHARD_ROWS,
                         id_col: str = "doc_id", text_col: str = "text", vocabulary_path: str | None = None) -> DataFrame:
    """Write ``path/tokens/shard=N``, one file each, and return the table of sequences stored in ``path/sequences``.

    It has ``slot``, ``shard``, ``n_tokens``, without the end tokens that fill up a task's last sequence,
    and ``documents``: for each one in the sequence its id, the number of its ids written before, and
    their number here. A null text is an end token alone. Repeated rows and rows without an id
    are written each. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = vocabulary(spark, vocabulary_path)
    made_path = work_path(spark, "made_sequences")
    (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
     .mapInArrow(_sequences(spec, length, token_width(spec.value)), f"documents {_PARTS}, n_tokens int, tokens binary")
     .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(made_path))
    made = spark.read.schema(f"documents {_PARTS}, n_tokens int, tokens binary, row long").parquet(made_path)
    # a row's number: the rows of all earlier partitions, and its own place in its partition
    part = F.shiftright("row", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = made.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    total = made.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, key))

    # one row per partition of the stored table, so it is sent to the tasks and the tokens stay where they are
    placed = (made.withColumn("part", part).join(F.broadcast(parts.select("part", "first")), "part")
              .withColumn("slot", slot(F.col("first") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))))
              .withColumn("shard", F.floor(F.col("slot") / shard_rows).cast("int")))
    placed.select("slot", "shard", "n_tokens", "documents").write.parquet(f"{path}/sequences")
    # a shard's number is its task's; ordered by shard first, the writer does not sort again
    (placed.select("slot", "shard", F.col("tokens").cast("string").alias("value"))
     .repartitionById(max(1, -(-total // shard_rows)), F.col("shard")).sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").option("lineSep", "\n").text(f"{path}/tokens"))
    return spark.read.schema(f"slot long, shard int, n_tokens int, documents {_PARTS}").parquet(f"{path}/sequences")


def token_width(spec: str) -> str:
    """The narrowest little-endian integer that holds every id of a vocabulary."""
    return "<u2" if vocabulary_size(spec) <= 1 << 16 else "<u4"


def read_from(spark: SparkSession, path: str, slot: int = 0, length: int = LENGTH, shard_rows: int = SHARD_ROWS, width: str = "<u2") -> DataFrame:
    """``slot`` and ``tokens`` of the sequences from a slot on; earlier shards are not opened."""
    size = length * np.dtype(width).itemsize

    def rows(batches):
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                data = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, size + 1)
                slots = shard * shard_rows + np.arange(len(data))
                left = data[slots >= slot, :-1]
                for part in range(0, len(left), 1024):
                    yield pa.RecordBatch.from_arrays([pa.array(slots[slots >= slot][part:part + 1024]), pa.array([r.tobytes() for r in left[part:part + 1024]], pa.binary())],
                                                     names=["slot", "tokens"])

    files = spark.read.format("binaryFile").option("basePath", f"{path}/tokens").load(f"{path}/tokens/shard=*")
    return files.where(F.col("shard") >= slot // shard_rows).select(F.col("shard").cast("int").alias("shard"), "content").mapInArrow(rows, "slot long, tokens binary")


def training_order(docs: DataFrame) -> DataFrame:
    """Write all documents in training order; one row per sequence with its slot, shard, documents and the checksum of its stored ids."""
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "training_order")
    sequences = write_training_order(docs, path)
    if sequences.isEmpty():
        return sequences.select("slot", "shard", "n_tokens", F.col("documents.doc").alias("doc_ids"), F.lit(0).cast("long").alias("tokens_crc32"))
    stored = read_from(spark, path).select("slot", F.crc32("tokens").alias("tokens_crc32"))
    return sequences.join(stored, "slot").select("slot", "shard", "n_tokens", F.col("documents.doc").alias("doc_ids"), "tokens_crc32")
