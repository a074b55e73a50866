"""The pipeline end to end on a small table with planted cases."""

import corpus_pipeline


def test_stages_take_effect(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    leak = spark.read.parquet(f"{small}/benchmark.parquet").first().text
    clean = "this is a new house with an old dog and it was on the hill by the sea for many years until the rain came to town again"
    # texts are invented
    planted = [(9001, clean), (9002, clean), (9003, "before the passage " + leak + " and after it"), (9004, "#$% " * 60), (9005, None)]
    extra = spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in planted], docs.schema)
    docs.unionByName(extra).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = corpus_pipeline.materialize(stage(spark, table, str(tmp_path)), "test")
        assert table.columns == docs.columns, name
        assert table.count() > 0
    left = {r.doc_id for r in table.collect()}
    assert 9001 in left and not left & {9002, 9003, 9004, 9005}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left
