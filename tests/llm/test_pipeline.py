"""The corpus pipeline stage by stage, on the small tables."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_each_stage_acts_on_what_the_last_one_kept(spark, data_root, folder, tmp_path):
    path = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, counts = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, path).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        counts.append(docs.count())
        if name == "personal_data":
            assert docs.where("text rlike '[a-z0-9]@[a-z0-9]+[.][a-z]'").count() == 0
            assert docs.where("n_chars <> length(text)").count() == 0
        assert name == "pack" or docs.dtypes == columns
    read, good, unlike, clean, mixed, packed = counts
    assert 0.6 * read < good < read and 0.8 * good < unlike < good and clean == unlike
    assert 0.8 * clean < mixed < 1.25 * clean and packed > mixed


def test_run_ends_with_packed_sequences(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert out.count() > 0 and {"doc_id", "start", "tokens", "sequence_id"} <= set(out.columns)
