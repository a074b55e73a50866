"""Ordered running values per key that stay parallel under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a course or log partition holding a third of the data becomes
one task holding a third of the data. ``prefix_scan`` instead

1. range-partitions the rows by ``(keys, order)`` and stores them, each row with
   the number of its partition. A hot key is spread over consecutive
   partitions, and the stored number is the same for every later reader;
2. summarises each ``(key, partition)`` (a sum, a max or the last non-null value);
3. carries summaries of earlier partitions forward with a window over the
   summaries, which hold at most one row per key and partition;
4. finishes each row with a window inside its own ``(key, partition)``.

The result equals the single-window form for every key, null keys included,
whatever its size. Every column of the input is stored once, so select the
needed ones first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.session import shuffles_freed, work_path

CHUNK = "_chunk"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a table under the checkpoint folder and read it back."""
    path = work_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Running:
    """One running value: ``kind`` is "sum", "max" or "last" (last non-null).

    ``include_current`` decides whether the row itself is part of its prefix.
    """

    name: str
    value: Column
    kind: str = "sum"
    include_current: bool = True


def default_chunks(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def chunk_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunks: int | None = None) -> DataFrame:
    """Store the rows, each with a chunk number that grows with ``(keys, order)``."""
    ranged = df.repartitionByRange(chunks or default_chunks(df), *[F.col(c) for c in [*keys, *order]])
    return materialize(ranged.withColumn(CHUNK, F.spark_partition_id()), "chunks")


def _summary(spec: Running, order_key: Column) -> Column:
    v = F.col(f"_v_{spec.name}")
    if spec.kind == "sum":
        return F.sum(v).alias(f"_s_{spec.name}")
    if spec.kind == "max":
        return F.max(v).alias(f"_s_{spec.name}")
    if spec.kind == "last":
        return F.max_by(v, F.when(v.isNotNull(), order_key)).alias(f"_s_{spec.name}")
    raise ValueError(f"unknown running kind {spec.kind!r}")


def _carry(spec: Running, w_prev: Window) -> Column:
    s = F.col(f"_s_{spec.name}")
    if spec.kind == "sum":
        return F.coalesce(F.sum(s).over(w_prev), F.lit(0)).alias(f"_c_{spec.name}")
    if spec.kind == "max":
        return F.max(s).over(w_prev).alias(f"_c_{spec.name}")
    return F.last(s, ignorenulls=True).over(w_prev).alias(f"_c_{spec.name}")


def _within(spec: Running, w_cur: Window, w_before: Window) -> Column:
    v = F.col(f"_v_{spec.name}")
    w = w_cur if spec.include_current else w_before
    if spec.kind == "sum":
        return F.coalesce(F.sum(v).over(w), F.lit(0)).alias(f"_w_{spec.name}")
    if spec.kind == "max":
        return F.max(v).over(w).alias(f"_w_{spec.name}")
    return F.last(v, ignorenulls=True).over(w).alias(f"_w_{spec.name}")


def _combine(spec: Running) -> Column:
    w, c = F.col(f"_w_{spec.name}"), F.col(f"_c_{spec.name}")
    if spec.kind == "sum":
        return (w + c).alias(spec.name)
    if spec.kind == "max":
        return F.greatest(w, c).alias(spec.name)
    return F.coalesce(w, c).alias(spec.name)


def prefix_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], specs: Sequence[Running],
                chunks: int | None = None) -> DataFrame:
    """Add each running value of ``specs`` per key in ``order``."""
    keys, order = list(keys), list(order)
    chunked = chunk_rows(df.select("*", *[s.value.alias(f"_v_{s.name}") for s in specs]), keys, order, chunks)
    order_key = F.struct(*[F.col(c) for c in order])

    summaries = chunked.groupBy(*keys, CHUNK).agg(*[_summary(s, order_key) for s in specs])
    w_prev = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summaries.select(*[F.col(k).alias(f"_k_{k}") for k in [*keys, CHUNK]], *[_carry(s, w_prev) for s in specs])

    w_in = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    w_cur = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    within = chunked.select("*", *[_within(s, w_cur, w_before) for s in specs])

    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in [*keys, CHUNK]])
    return within.join(carry, same).select(*df.columns, *[_combine(s) for s in specs])
