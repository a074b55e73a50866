"""Repeatable hash bucket of a whole review record.

The key writes each of the twelve review fields as ``<code points>:<text>``
(``~`` for null), integers as decimal text and timestamps as epoch
milliseconds, joined by ``|``. The bucket is the first 8 hex digits of the
key's md5, as an unsigned integer, modulo 100. Identical reviews share a
bucket, so a redelivered copy keeps its route, while an edit may move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(c).cast("string")
    return c.cast("string")


def record_key(columns: Sequence[tuple[Column, T.DataType]]) -> Column:
    """Length-prefixed, null-safe text encoding of the given fields."""
    parts = []
    for c, dtype in columns:
        text = _field_text(c, dtype)
        parts.append(F.when(text.isNull(), F.lit("~"))
                     .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.concat_ws("|", *parts)


def bucket_of(key: Column, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 from the md5 of a text key."""
    head = F.substring(F.md5(key), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(buckets)).cast("int")


def record_bucket(columns: Sequence[tuple[Column, T.DataType]], buckets: int = 100) -> Column:
    """Bucket of a record given its fields in record order."""
    return bucket_of(record_key(columns), buckets)
