"""Reshard a table so that shards hold equal bytes, moving as few bytes as possible.

Old shard sizes and new capacities form a flow network: bytes that stay in their shard cost
nothing, all others cost one each. Its cheapest flow says how many bytes go from which
shard to which. Every old shard is read as one line of documents and cut at those amounts, so
only the blocks between the cuts move and only shards that give or take are written again.

A document is never cut. The largest of a shard stay first, so those that leave are small and the
new shards are even to within a small document. Documents that are large for a whole shard, of which
there can be few, stay where they are unless they alone overfill it.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.operators.scan import Running, materialize, prefix_scan
from starfold.session import work_path

#: Bytes a row takes besides its text.
ROW_BYTES = 16
#: One part in ``LARGE`` of a shard makes a document large, so there are at most ``LARGE`` large ones per shard.
LARGE = 64


def cheapest_flow(edges: list[tuple[int, int, int, int]], source: int, sink: int) -> list[int]:
    """Flow on each edge ``(from, to, capacity, cost)`` of the largest flow that costs least.

    Augments along a cheapest path of the residual network until none is left.
    """
    to, room, cost, out = [], [], [], {}
    for a, b, capacity, price in edges:
        for x, y, r, c in ((a, b, capacity, price), (b, a, 0, -price)):
            out.setdefault(x, []).append(len(to))
            to.append(y), room.append(r), cost.append(c)
    while True:
        dist, via, queue = {source: 0}, {}, deque([source])
        while queue:
            x = queue.popleft()
            for e in out.get(x, ()):
                if room[e] and dist[x] + cost[e] < dist.get(to[e], float("inf")):
                    dist[to[e]], via[to[e]] = dist[x] + cost[e], e
                    queue.append(to[e])
        if sink not in dist:
            return [room[2 * i + 1] for i in range(len(edges))]
        path, x = [], sink
        while x != source:
            path.append(via[x])
            x = to[via[x] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount


def transfers(sizes: dict[int, int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """``(old shard, new shard, bytes)`` that fill the capacities and move the fewest bytes."""
    shards = range(len(capacities))
    source, sink, pool = "source", "sink", "moved"
    edges = [(source, ("old", s), n, 0) for s, n in sizes.items()] + [(("new", s), sink, capacities[s], 0) for s in shards]
    stay = [(("old", s), ("new", s), n, 0) for s, n in sizes.items() if s in shards]
    leave = [(("old", s), pool, n, 1) for s, n in sizes.items()]
    enter = [(pool, ("new", s), capacities[s], 0) for s in shards]
    flow = cheapest_flow(edges + stay + leave + enter, source, sink)[len(edges):]
    out = [(a[1], b[1], f) for (a, b, *_), f in zip(stay, flow) if f]
    taken = deque([b[1], f] for (_, b, *_), f in zip(enter, flow[len(stay) + len(leave):]) if f)
    for (a, *_), f in zip(leave, flow[len(stay):]):
        while f:
            amount = min(f, taken[0][1])
            out.append((a[1], taken[0][0], amount))
            f -= amount
            taken[0][1] -= amount
            if not taken[0][1]:
                taken.popleft()
    return sorted(out, key=lambda t: (t[0], t[0] != t[1], t[1]))


def level(filled: list[int], amount: int) -> list[int]:
    """What to add to each shard so that all end as equal as possible."""
    order = sorted(range(len(filled)), key=filled.__getitem__)
    for n in range(len(order), 0, -1):
        total = amount + sum(filled[s] for s in order[:n])
        if total // n >= filled[order[n - 1]]:
            break
    share, more = divmod(total, n)
    add = [0] * len(filled)
    for i, s in enumerate(order[:n]):
        add[s] = share + (i < more) - filled[s]
    return add


def settle(large: list[tuple[int, int]], shards: int, target: int) -> tuple[list[int], list[int]]:
    """New shard of each large document ``(old shard, size)``, and the bytes that each shard then has."""
    filled, homes = [0] * shards, [-1] * len(large)
    order = sorted(range(len(large)), key=lambda i: (-large[i][1], i))
    for i in order:
        old, size = large[i]
        if old in range(shards) and (not filled[old] or filled[old] + size <= target):
            homes[i] = old
            filled[old] += size
    for i in order:
        if homes[i] < 0:
            homes[i] = filled.index(min(filled))
            filled[homes[i]] += large[i][1]
    return homes, filled


def place(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``block`` to rows with a unique ``row``, a ``size`` and an ``old_shard``.

    A block holds the rows that go from one shard to another; in the order of size and row no
    other row of their old shard stands between them.
    """
    spark = rows.sparkSession
    target = max(1, (rows.agg(F.sum("size")).first()[0] or 0) // shards)
    is_large = F.col("size") * LARGE > F.lit(target)
    # at most LARGE * shards rows
    large = rows.where(is_large).select("old_shard", "size", "row").orderBy("row").collect()
    homes, filled = settle([(r.old_shard, r["size"]) for r in large], shards, target)
    own = spark.createDataFrame([(r.row, h, i + 1) for i, (r, h) in enumerate(zip(large, homes))],
                                T.StructType([rows.schema["row"], T.StructField("shard", T.IntegerType()), T.StructField("block", T.IntegerType())]))
    settled = rows.where(is_large).join(F.broadcast(own), "row").select(*rows.columns, "shard", "block")

    small = rows.where(~is_large)
    sizes = {r.old_shard: r.n for r in small.groupBy("old_shard").agg(F.sum("size").alias("n")).collect()}
    cuts, end = {}, {}
    for old, new, amount in transfers(sizes, level(filled, sum(sizes.values()))):
        end[old] = end.get(old, 0) + amount
        cuts.setdefault(old, []).append((end[old], new))
    table = spark.createDataFrame([(o, [c[0] for c in x], [c[1] for c in x]) for o, x in cuts.items()],
                                  "old_shard int, ends array<bigint>, targets array<int>")
    line = prefix_scan(small.withColumn("back", -F.col("size")), ["old_shard"], ["back", "row"], [Running("end", F.col("size"))])
    middle = F.col("end") - F.col("size") / 2
    # one row per old shard, so this table is as small as the list of shards
    moved = line.join(F.broadcast(table), "old_shard").withColumn(
        "shard", F.element_at("targets", F.size(F.filter("ends", lambda e: e <= middle)) + 1)).select(*rows.columns, "shard", F.lit(0).alias("block"))
    return materialize(settled.unionByName(moved), "placed")


def _size(text_col: str) -> Column:
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("long")


def _placed(docs: DataFrame, old_shard: Column, shards: int, id_col: str, text_col: str, row: Column) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("doc"), _size(text_col).alias("size"),
                       F.crc32(F.col(text_col)).alias("text_crc32"), old_shard.cast("int").alias("old_shard"), row.alias("row"))
    placed = place(materialize(rows, "rows"), shards)
    return prefix_scan(placed, ["shard"], ["row"], [Running("slot", F.lit(1).cast("long"), include_current=False)])


def reshard(docs: DataFrame, old_shard, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``size``, ``text_crc32``, ``old_shard``, ``shard`` and ``slot``, its place there.

    ``old_shard`` is a column with the shard, from 0, that holds each row now. A null text
    has the size of a row without text and no checksum. Repeated rows and rows without an
    id are placed each. Other columns are ignored.
    """
    placed = _placed(docs, old_shard, shards, id_col, text_col, F.monotonically_increasing_id())
    return placed.drop("row", "block").withColumnRenamed("doc", id_col)


def changed_shards(placed: DataFrame) -> list[int]:
    """Shards that give or take documents, also those that end up empty."""
    moved = placed.where("old_shard <> shard").select(F.explode(F.array("old_shard", "shard")).alias("shard"))
    return sorted(r.shard for r in moved.distinct().collect())


def folder_column(columns: list[str]) -> str:
    """``shard``, or the same with underscores where documents have such a column themselves."""
    name = "shard"
    while name in columns:
        name += "_"
    return name


def _store(rows: DataFrame, path: str) -> None:
    """Write the ``document`` of each row into the folder of its ``shard``, in the order of ``at``."""
    folder = folder_column(rows.schema["document"].dataType.names)
    (rows.repartitionByRange("shard", "at").sortWithinPartitions("shard", "at").select("document.*", F.col("shard").alias(folder))
     .write.partitionBy(folder).parquet(path))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> list[int]:
    """Write the shards whose content changed, in slot order, as folders ``shard=N`` of ``path``; return their numbers.

    Shards not returned keep their old files. A returned shard without a folder is empty now,
    so its old files no longer count. Ids must be unique.
    """
    changed = changed_shards(placed)
    rows = placed.where(F.col("shard").isin(changed)).select(F.col(id_col).alias("id"), "shard", F.col("slot").alias("at"))
    _store(docs.select(F.struct("*").alias("document")).join(rows, F.col("document")[id_col].eqNullSafe(F.col("id"))), path)
    return changed


def _stored(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """Documents of written shards with their ``slot``: the place in the shard's files, read by name."""
    folder = folder_column(columns.names)
    rows = spark.read.schema(T.StructType([*columns, T.StructField(folder, T.IntegerType())])).parquet(path).select(
        "doc_id", _size("text").alias("size"), F.crc32("text").alias("text_crc32"), F.col(folder).alias("shard"),
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("index"))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # one row per file
    files = rows.groupBy("shard", "file").agg(F.count("*").alias("n")).select(
        "shard", "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(files), ["shard", "file"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("index")).alias("slot"))


def reshard_table(spark: SparkSession, path: str, shards: int = 40, out: str | None = None) -> DataFrame:
    """Reshard a stored document table. Its folders ``shard=N`` are the old shards, or else its files, told apart by name.

    Changed shards are written in slot order as folders ``shard=N`` of ``out``, by default a new
    folder under the checkpoint folder; the others stay in the table's files, which are left as they are.
    Returns every document as it is stored then.
    """
    out = out or work_path(spark, "shards")
    docs = spark.read.parquet(path)
    in_folders = any("/shard=" in f for f in docs.inputFiles()[:1])
    old_shard = F.regexp_extract("_metadata.file_path", r"/shard=(\d+)/[^/]*$", 1).cast("int") if in_folders \
        else F.pmod(F.xxhash64("_metadata.file_name"), F.lit(shards)).cast("int")
    columns = [c for c in docs.columns if not (in_folders and c == "shard")]
    row = F.struct("_metadata.file_path", "_metadata.row_index")
    placed = materialize(_placed(docs, old_shard, shards, "doc_id", "text", row), "slots")
    changed = changed_shards(placed)

    # a table of the blocks, which is small, tells the shard of every document, so no text is shuffled for it;
    # large documents, each a block, come before all small ones in the order of size
    at = lambda size, row: F.struct((-size).alias("back"), row.alias("row"))
    blocks = placed.where(F.col("shard").isin(changed)).withColumn("at", at(F.col("size"), F.col("row"))).groupBy("old_shard", "block", "shard").agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    moving = docs.select(F.struct(*columns).alias("document"), old_shard.alias("old"), at(_size("text"), row).alias("place"), row.alias("at"))
    rows = moving.join(F.broadcast(blocks), (F.col("old") == F.col("old_shard")) & F.col("place").between(F.col("first"), F.col("last"))).select("document", "shard", "at")
    _store(rows, out)

    kept = ["doc_id", "size", "text_crc32", "shard", "slot", "old_shard"]
    written = _stored(spark, out, T.StructType([docs.schema[c] for c in columns])).join(placed.select("shard", "slot", "old_shard"), ["shard", "slot"])
    rows = written.select(kept).unionByName(placed.where(~F.col("shard").isin(changed)).withColumnRenamed("doc", "doc_id").select(kept))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
