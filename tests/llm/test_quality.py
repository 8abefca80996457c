import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.helpers import collect_by_id, create_documents_df, generate_text, table
from tillroll.llm import network, queries, random_indexing
from tillroll.llm.corpus import select_document_bytes
from tillroll.llm.quality import fit_quality_model
from tillroll.llm.words import WHITESPACE_TO_SPACE, Words

LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_accurately(spark, sample):
    labels = collect_by_id(spark.read.parquet(str(sample / "labels.parquet")))

    predictions = queries.quality_classifier(spark, str(sample)).collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in labels
    ]
    test_set = [(row, labels[row.doc_id].quality) for row in held_out_rows]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row, true_label in test_set
                    if true_label == label
                ]
            )
            >= 0.9
        )
    assert (
        np.mean([(row.score - true_label) ** 2 for row, true_label in test_set]) < 0.02
    )


def test_scores_ignore_held_out_labels_and_metadata_columns(spark, samples, tmp_path):
    data_dir = samples / "sf0.001"
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet")).withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(data_dir / "documents.parquet")).select(
        "doc_id", "text"
    )
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))

    expected = sorted(queries.quality_classifier(spark, str(data_dir)).collect())
    actual = sorted(queries.quality_classifier(spark, str(tmp_path)).collect())

    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], abs=1e-6
    )


def test_words_with_identical_contexts_have_identical_vectors(spark):
    texts = ["the cat sat", "the dog sat", "a storm passed", "alone"]

    vectors = random_indexing.learn_word_vectors(
        select_document_bytes(create_documents_df(spark, texts))
    )

    slots = random_indexing._slots(
        Words.of([b"cat dog storm alone"], WHITESPACE_TO_SPACE)
    )
    cat, dog, storm, alone = vectors[slots[0]]
    assert cat @ dog == pytest.approx(1) and cat @ storm < 0.7 and not alone.any()


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = features[:, 0] * features[:, 1] > 0

    model = network.fit_network(features[:2000], labels[:2000])

    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-true_logits))

    assert network.fit_temperature(3 * true_logits, labels) == pytest.approx(
        3, rel=0.06
    )


@pytest.mark.parametrize(
    "labels, most, score",
    [
        ([], 10, 1 / 2),
        ([(0, 1), (0, 1), (1, 1), (1, 0), (2, None), (None, 0), (99, 0)], 10, 2 / 3),
        ([(0, 0), (1, 0), (2, 0)], 2, 1 / 4),
    ],
)
def test_falls_back_to_smoothed_prior_when_class_is_missing(spark, labels, most, score):
    docs = create_documents_df(
        spark, [generate_text(1, 20), generate_text(2, 20), None]
    )

    model = fit_quality_model(
        docs, table(spark, labels, LABELS_SCHEMA), max_examples=most
    )

    assert model.score([b"", b"some text"]) == pytest.approx([score, score])
