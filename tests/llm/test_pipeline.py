import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import collect_by_id, generate_text, table, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, JUNK = range(60), range(100, 130)
EXACT_COPY = 200
NEAR_COPY = 201
LEAK = 202
LONG = 203


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with corrupted texts, exact and near duplicates and a benchmark leak."""
    benchmark_text = generate_text(999, 15)
    texts = {doc_id: generate_text(doc_id, 100 + 20 * doc_id) for doc_id in CLEAN}
    texts |= {
        doc_id: generate_text(doc_id, 9 * doc_id - 800).replace(" ", "$$$ ")
        for doc_id in JUNK
    }
    texts |= {128: None, 129: "", EXACT_COPY: texts[1].replace("the", "The", 1)}
    texts |= {
        NEAR_COPY: texts[2].replace(" ", "\n", 1),
        LEAK: f"{generate_text(500, 200)} {benchmark_text}",
    }
    texts |= {LONG: generate_text(501, 40_000)}
    rows = [
        (i, text, None, "web" if i % 3 else None, None) for i, text in texts.items()
    ]
    rows += [rows[0], (None, generate_text(502, 200), None, None, None)]
    labels = [
        (doc_id, int(doc_id not in JUNK)) for doc_id in [*CLEAN[:50], *JUNK[5:], LONG]
    ]

    data_dir = tmp_path_factory.mktemp("corpus")
    docs = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    docs = docs.selectExpr(
        "*", "map('a', array(1)) AS tags", "current_timestamp() AS fetched"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.drop_low_quality, set(JUNK)),
        (corpus_pipeline.drop_exact_copies, {1, 128}),
        (corpus_pipeline.drop_near_copies, {EXACT_COPY, NEAR_COPY, 129}),
        (corpus_pipeline.drop_contaminated, {LEAK}),
    ],
)
def test_filter_drops_expected_rows_and_preserves_others(spark, corpus, stage, dropped):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")

    filtered_df = stage(spark, docs, corpus)

    assert filtered_df.dtypes == docs.dtypes
    assert collect_by_id(filtered_df) == {
        r.doc_id: r for r in docs.collect() if r.doc_id not in {None, *dropped}
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, corpus, stage):
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), corpus).collect() == []


def test_pipeline_packs_all_tokens_of_clean_documents_only(spark, corpus):
    segments_df = corpus_pipeline.run(spark, corpus)

    token_counts = (
        segments_df.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("tokens"))
        .collect()
    )
    assert {row.doc_id for row in token_counts} == {*CLEAN, EXACT_COPY, LONG} - {1}
    assert all(row.tokens == row.doc_tokens for row in token_counts)
