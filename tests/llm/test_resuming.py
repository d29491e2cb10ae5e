"""Test that a pipeline with a work directory reruns only stages that are incomplete or whose input has changed."""

import pytest

import corpus_pipeline
from tests.support.tables import collect_sorted_tuples


def test_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []
    conditions = {"even": "doc_id % 2 = 0", "large": "raise_error('disk lost') IS NULL"}

    def make_filter_stage(name):
        def apply_stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(conditions[name])

        return name, apply_stage

    def append_rows(table_name, start, stop):
        df = spark.range(start, stop, 1, 1).selectExpr("id AS doc_id", "0 AS _metadata")
        df.write.parquet(f"{tmp_path}/{table_name}.parquet", "append")

    def run_pipeline():
        started_stages.clear()
        result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
        return started_stages, [
            doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")
        ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_filter_stage, conditions))
    )
    append_rows("documents", 0, 6)
    append_rows("labels", 0, 2)
    with pytest.raises(Exception, match="disk lost"):
        run_pipeline()

    conditions["large"] = "doc_id > 0"
    assert run_pipeline() == (["large"], [2, 4])
    assert run_pipeline() == ([], [2, 4])
    append_rows("documents", 6, 8)
    assert run_pipeline() == (["even", "large"], [2, 4, 6])
    append_rows("labels", 2, 3)
    assert run_pipeline() == (["even", "large"], [2, 4, 6])
