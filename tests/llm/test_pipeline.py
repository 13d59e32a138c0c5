import os

import corpus_pipeline


def test_every_stage_takes_odd_documents(spark, data_dir, odd_docs, tmp_path):
    base, docs = os.path.join(data_dir, "sf0.001"), odd_docs
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, base).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == odd_docs.columns
    assert docs.filter("not exact").count() == 0 and docs.count() > 0
    assert [stage(spark, odd_docs.limit(0), base).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_run(spark, data_dir):
    assert corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).filter("exact").count() > 0
