import corpus_pipeline
from tests.helpers import inspecting_writes
from tests.llm.helpers import create_documents_df, generate_text
from tests.llm.test_packing import assert_valid_packing


def test_pipeline_returns_packed_segments_without_writing_them(
    spark, tmp_path, monkeypatch
):
    texts = {doc_id: generate_text(doc_id, 30) for doc_id in range(6)}
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    stages = [
        ("keep_all", lambda spark, docs, sf_dir: docs),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    write_plans = []

    with inspecting_writes(write_plans.append):
        segments_df = corpus_pipeline.run(spark, str(tmp_path))

    assert not any("sequence_id" in plan for plan in write_plans)
    assert_valid_packing(segments_df.collect(), texts, 4096)
