"""Training order: a true permutation, exact token round trip, resumable reads."""

from collections import defaultdict

import numpy as np
import pytest
import tokenizers
import os

from starfold.llm import token_shards as t


@pytest.mark.parametrize("total", [1, 2, 3, 5, 16, 17, 1000, 65_537])
def test_permutation(total):
    once = t.permute(np.arange(total), total, 5)
    assert sorted(once.tolist()) == list(range(total))
    assert total < 100 or (once != t.permute(np.arange(total), total, 6)).mean() > 0.9


def test_round_trip_and_resume(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "a<|endoftext|>b"), (-4, "long words " * 60_000)], "doc_id long, text string"))
    path = str(tmp_path / "out")
    rows = t.write_training_order(docs, path, key=3, length=100, shard_rows=64).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows))) and all(r.shard == r.slot // 64 for r in rows)
    files = {int(f.parent.name[6:]): f.stat().st_size for f in (tmp_path / "out" / "tokens").glob("shard=*/part*")}
    assert files == {s: 201 * sum(r.shard == s for r in rows) for s in {r.shard for r in rows}}
    stored = {r.slot: np.frombuffer(r.tokens, "<u2") for r in t.read_from(spark, path, 0, 100, 64).collect()}
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = defaultdict(list)
    for r in rows:
        assert r.n_tokens == sum(d.length for d in r.documents)
        at = 0
        for d in r.documents:
            got[d.doc].append((d.start, stored[r.slot][at:at + d.length].tolist()))
            at += d.length
    assert {d: sum([ids for _, ids in sorted(x)], []) for d, x in got.items()} == {
        r.doc_id: (library.encode(r.text, add_special_tokens=False).ids if r.text else []) + [50256] for r in docs.collect()}
    assert sorted(r.slot for r in t.read_from(spark, path, 100, 100, 64).collect()) == list(range(100, len(rows)))


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (None, "a", 0)], "doc_id long, text string, slot int").coalesce(1)
    rows = t.training_order(df).collect()
    assert [(r.slot, r.doc_ids, r.n_tokens) for r in rows] == [(0, [1, 1, None], 6)]
    assert t.training_order(df.limit(0)).count() == 0
