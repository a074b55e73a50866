"""Resharding: cheapest transfers, equal shards, gapless slots, exact rewrite."""

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from starfold.llm import resharding as r


def test_transfers_fill_capacities_and_keep_what_can_stay():
    rng = random.Random(3)
    for _ in range(100):
        shards, old = rng.randint(1, 6), rng.randint(1, 8)
        sizes = {s: rng.randint(1, 100) for s in range(old)}
        capacities = r.level([0] * shards, sum(sizes.values()))
        assert sum(capacities) == sum(sizes.values()) and max(capacities) - min(capacities) <= 1
        plan = r.transfers(sizes, capacities)
        for s, n in sizes.items():
            assert sum(x for a, _, x in plan if a == s) == n
        for s, n in enumerate(capacities):
            assert sum(x for _, b, x in plan if b == s) == n
        assert sum(x for a, b, x in plan if a == b) == sum(min(n, capacities[s]) for s, n in sizes.items() if s < shards)


def test_level_fills_the_emptiest_first():
    assert r.level([10, 0, 3], 5) == [0, 4, 1] and r.level([0, 0], 0) == [0, 0]


def test_shards_are_even_and_rewritten_exactly(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", F.lit(1).alias("size"))
    docs = docs.unionByName(spark.createDataFrame([(-1, None, 1), (-2, "", 1)], "doc_id long, text string, size int"))
    placed = r.reshard(docs, F.when(F.col("doc_id") % 3 == 0, 0).otherwise(F.col("doc_id") % 4 + 4), 5)
    rows = placed.collect()
    texts = {x.doc_id: x.text for x in docs.collect()}
    assert sorted(x.doc_id for x in rows) == sorted(texts)
    sizes, slots = defaultdict(int), defaultdict(list)
    for x in rows:
        text = (texts[x.doc_id] or "").encode()
        assert x["size"] == len(text) + 16 and x.text_crc32 == (None if texts[x.doc_id] is None else zlib.crc32(text))
        sizes[x.shard] += x["size"]
        slots[x.shard].append(x.slot)
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    changed = r.write_shards(docs, placed, str(tmp_path / "new"))
    stored = {(x.doc_id, x.shard, x.text) for x in spark.read.parquet(str(tmp_path / "new")).collect()}
    assert stored == {(x.doc_id, x.shard, texts[x.doc_id]) for x in rows if x.shard in changed}


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (None, "a", 0)], "doc_id long, text string, row int")
    assert sorted(x.slot for x in r.reshard(df, F.lit(0), 1).collect()) == [0, 1, 2]
    assert r.reshard(df.limit(0), F.lit(0), 3).count() == 0


def test_emptied_shards_are_reported(spark, tmp_path):
    docs = spark.createDataFrame([(i, "text") for i in range(8)], "doc_id long, text string")
    placed = r.reshard(docs, F.when(F.col("doc_id") < 4, 0).otherwise(7), 2)
    assert r.write_shards(docs, placed, str(tmp_path / "new")) == [1, 7]


def test_table_is_rewritten_and_read_back(spark, small, tmp_path):
    table, out = str(tmp_path / "table"), str(tmp_path / "new")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    # ids repeat or are missing, so that only the place of a row tells it apart
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id") % 50))
    docs.repartition(6).write.parquet(table)
    rows = r.reshard_table(spark, table, 4, out).collect()
    stored = spark.read.parquet(out)
    assert stored.columns == [*docs.columns, "shard"] and {x.shard for x in rows} == set(range(4))
    written = {x.shard for x in stored.select("shard").distinct().collect()}
    key = lambda x: (x.doc_id or -1, x.text_crc32, x.shard)
    stored = stored.select("doc_id", F.crc32("text").alias("text_crc32"), "shard").collect()
    assert written and sorted(map(key, stored)) == sorted(key(x) for x in rows if x.shard in written)
    crcs = docs.select(F.crc32("text").alias("n")).collect()
    assert sorted(x.text_crc32 for x in rows) == sorted(x.n for x in crcs)
    for shard in range(4):
        assert sorted(x.slot for x in rows if x.shard == shard) == list(range(sum(x.shard == shard for x in rows)))


def test_table_whose_shards_all_stay_is_not_written(spark, tmp_path):
    table, out = str(tmp_path / "table"), str(tmp_path / "new")
    spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string").coalesce(1).write.parquet(table)
    rows = r.reshard_table(spark, table, 1, out).collect()
    assert sorted((x.doc_id, x.shard, x.slot) for x in rows) == [(1, 0, 0), (2, 0, 1)]
    assert not list((tmp_path / "new").glob("shard=*"))


def test_few_bytes_move(spark, tmp_path):
    rng = random.Random(8)
    texts = [(i, "x" * int(rng.paretovariate(1.2) * 40)) for i in range(6000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    moved = lambda rows: sum(x["size"] for x in rows if x.shard != x.old_shard)
    # two even shards stay as they are
    even = docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 6000))
    assert moved(r.reshard(even, F.when(F.col("doc_id") < 6000, 0).otherwise(1), 2).collect()) == 0
    # an uneven table moves what its shards have too much, give or take a document
    old = F.when(F.col("doc_id") < 3000, 0).otherwise(F.col("doc_id") % 3 + 1)
    rows = r.reshard(docs, old, 4).collect()
    target, held = sum(x["size"] for x in rows) / 4, defaultdict(int)
    for x in rows:
        held[x.old_shard] += x["size"]
    assert moved(rows) < sum(max(0, n - target) for n in held.values()) + 0.01 * target
    # its own output hardly moves again
    docs.repartition(5).write.parquet(str(tmp_path / "table"))
    first = r.reshard_table(spark, str(tmp_path / "table"), 4, str(tmp_path / "new")).collect()
    assert {x.shard for x in first if x.shard != x.old_shard} and len(first) == 6000
    again = r.reshard_table(spark, str(tmp_path / "new"), 4, str(tmp_path / "newer")).collect()
    assert moved(again) < 0.01 * sum(x["size"] for x in again)


def test_clashing_columns(spark, tmp_path):
    docs = spark.createDataFrame([(i, "text" * i, 7, 8, 9, 1) for i in range(50)], "doc_id long, text string, shard int, slot int, old_shard int, size int")
    docs.repartition(3).write.parquet(str(tmp_path / "table"))
    rows = r.reshard_table(spark, str(tmp_path / "table"), 5, str(tmp_path / "new")).collect()
    assert sorted(x.doc_id for x in rows) == list(range(50))
    stored = spark.read.parquet(str(tmp_path / "new"))
    assert stored.columns == [*docs.columns, "shard_"] and {x.shard for x in stored.collect()} == {7}
    placed = r.reshard(docs, F.lit(0), 2)
    assert r.write_shards(docs, placed, str(tmp_path / "by_id")) == [0, 1]
