"""Serving tables keyed by course: create when missing, upsert, read back.

A serving table is a folder of immutable Parquet versions,
``<path>/v=<n>``; readers take the highest finished one. An
upsert reads the newest version before its own number, replaces every row
whose key appears in the update (the whole row) and writes the next
version, so

* repeating an upsert with the same updates gives the same table, and
* a streaming micro-batch replayed after a restart maps to the same version
  number, which is already committed and left as it is, so it is never
  applied twice.

Every attempt to write a version goes to a folder of its own, and an empty marker
file beside it, created last, makes that attempt the valid one. So what a failed
attempt leaves behind is never read, even if all its files had landed.

Updates are compacted to one row per key (greatest ``order`` value) before
the merge. The merge is one hash join on the key; both sides are keyed by
course, so the table scales with the number of courses, not of reviews.

``jdbc_upsert`` writes the same merge into a relational database for
deployments that serve from one: executors load a staging table in
parallel, then a single ``MERGE``/``ON CONFLICT`` statement applies it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.schemas import STATISTIC

_VERSION = re.compile(r"^v=(\d+)$")
#: Start of the name of the file that marks an attempt as finished.
_DONE = "_DONE."


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def finished(spark: SparkSession, root: str, folders: str = "") -> dict[str, str]:
    """Folder name and valid attempt of every finished write in ``root``, or in its folders that match a pattern.

    Attempts of one folder hold the same rows; the first by name counts.
    """
    fs, _, jvm = _fs(spark, root)
    plain = re.sub(r"([\\*?{}\[\]])", r"\\\1", root.rstrip("/"))
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path("/".join(x for x in (plain, folders, f"{_DONE}*") if x)))
    out: dict[str, str] = {}
    for marker in sorted(str(x.getPath()) for x in found or []):
        folder, _, attempt = marker.rpartition(f"/{_DONE}")
        out.setdefault(folder.rpartition("/")[2], f"{folder}/{attempt}")
    return out


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    return bool(finished(spark, path))


def write_once(df: DataFrame, path: str, compression: str = "snappy") -> bool:
    """Write ``df`` to ``path`` unless a write there has already finished; nothing is ever deleted.

    Returns whether this call wrote. Read the rows with ``read_finished``.
    """
    spark = df.sparkSession
    if committed(spark, path):
        return False
    attempt = f"attempt-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(f"{path}/{attempt}")
    fs, root, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(root, _DONE + attempt)).close()
    return True


def read_finished(spark: SparkSession, root: str, schema: T.StructType, folders: str = "") -> DataFrame:
    """Rows of the finished writes in ``root`` or its matching folders, whose names ``key=value`` may be columns of the schema."""
    paths = list(finished(spark, root, folders).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


class ServingTable:
    """A keyed table of statistics maintained by upserts."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = STATISTIC,
                 key: Sequence[str] = ("course_id",)):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)

    def versions(self) -> list[int]:
        """Finished version numbers, ascending."""
        return sorted(int(m.group(1)) for f in finished(self.spark, self.path, "v=*") if (m := _VERSION.match(f)))

    def exists(self) -> bool:
        return bool(self.versions())

    def create_if_missing(self, initial: DataFrame | None = None) -> None:
        """Create version 0, empty or holding ``initial``, when no version exists."""
        if self.exists():
            return
        df = initial if initial is not None else self.spark.createDataFrame([], self.schema)
        self._write(df.select(*self.schema.names), 0)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest finished version (or the newest below ``before``)."""
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(finished(self.spark, f"{self.path}/v={vs[-1]}").popitem()[1])

    def _write(self, df: DataFrame, version: int) -> None:
        write_once(df, f"{self.path}/v={version}")

    def upsert(self, updates: DataFrame, order: str | None = None, version: int | None = None,
               writers: int | None = None, drop: DataFrame | None = None) -> int:
        """Replace rows by key with ``updates``; returns the version written, by at most ``writers`` tasks.

        Rows with a key in ``drop`` go, unless they are updated.

        ``version`` pins the version number (a streaming batch id + 1): the base
        is then the newest version below it, which makes a replay idempotent.
        """
        cols = self.schema.names
        if order is not None:
            rest = [c for c in cols if c not in self.key]
            updates = (updates.groupBy(*self.key)
                              .agg(F.max_by(F.struct(*rest), F.col(order)).alias("r"))
                              .select(*self.key, *[F.col(f"r.{c}").alias(c) for c in rest]))
        updates = updates.select(*cols)
        if version is None:
            vs = self.versions()
            version = vs[-1] + 1 if vs else 1
        base = self.read(before=version)
        gone = updates.select(*self.key) if drop is None else updates.select(*self.key).unionByName(drop.select(*self.key))
        kept = base.join(gone, on=self.key, how="left_anti")
        # The base is always an older version than the one written; a version
        # already finished (a replayed batch) is left as it is.
        merged = kept.unionByName(updates)
        self._write(merged.repartition(writers) if writers else merged, version)
        return version

    def replace(self, rows: DataFrame) -> int:
        """Store ``rows`` as the next version, in place of all rows before."""
        version = (self.versions() or [0])[-1] + 1
        self._write(rows.select(*self.schema.names), version)
        return version


def jdbc_upsert(updates: DataFrame, url: str, table: str, key: Sequence[str] = ("course_id",),
                writers: int = 3, properties: dict | None = None, dialect: str = "postgres") -> None:
    """Upsert into a database table through a staging table and one merge statement.

    Rows are loaded by at most ``writers`` parallel JDBC connections; the
    merge runs once, on the driver's connection, and moves no rows through
    the driver. Applying the same updates twice leaves the table unchanged.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    updates.repartition(writers).write.jdbc(url, staging, mode="overwrite", properties=props)
    cols = updates.columns
    keys = ", ".join(key)
    if dialect == "postgres":
        sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in cols if c not in key)
        col_list = ", ".join(cols)
        # the conflict clause needs a unique index on the key
        stmt = (f"CREATE TABLE IF NOT EXISTS {table} (LIKE {staging}); "
                f"CREATE UNIQUE INDEX IF NOT EXISTS {table.replace('.', '_')}_key ON {table} ({keys}); "
                f"INSERT INTO {table} ({col_list}) SELECT {col_list} FROM {staging} "
                f"ON CONFLICT ({keys}) DO UPDATE SET {sets}")
    else:
        on = " AND ".join(f"t.{k} = s.{k}" for k in key)
        sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in key)
        vals = ", ".join(f"s.{c}" for c in cols)
        stmt = (f"MERGE INTO {table} t USING {staging} s ON ({on}) WHEN MATCHED THEN UPDATE SET {sets} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({vals})")
    spark = updates.sparkSession
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.createStatement().execute(stmt)
    finally:
        conn.close()


class BatchLog:
    """Append-only table of per-batch changes; readers take the newest row per key.

    Each micro-batch writes its own folder ``batch=<id>`` once (a replayed
    batch finds it committed and skips it), so a write costs what the batch
    changed, not the size of the table, and a replay never duplicates rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str],
                 version: str = "batch"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.version = version

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_once(df.select(*self.schema.names), f"{self.path}/batch={int(batch_id)}")

    def read_all(self, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before one, with their ``batch``."""
        full = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        rows = read_finished(self.spark, self.path, full, "batch=*")
        return rows if before is None else rows.where(F.col("batch") < before)

    def latest(self, before: int | None = None) -> DataFrame:
        """The newest row per key (greatest ``version`` column, then batch)."""
        rows = self.read_all(before)
        rest = [c for c in self.schema.names if c not in self.key]
        order = F.struct(F.col(self.version), F.col("batch")) if self.version != "batch" else F.col("batch")
        picked = rows.groupBy(*self.key).agg(F.max_by(F.struct(*rest), order).alias("r"))
        return picked.select(*self.key, *[F.col(f"r.{c}").alias(c) for c in rest])
