"""The corpus pipeline on whole tables with ordinary and with odd rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_packs_what_it_keeps(spark, data_dir, folder):
    out = corpus_pipeline.run(spark, f"{data_dir}/{folder}").toPandas()
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").count()
    assert 0.5 * docs < out.doc_id.nunique() <= docs
    assert (out.groupby("sequence_id").length.sum() <= 2048).all()
