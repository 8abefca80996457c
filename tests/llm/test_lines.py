import random

import numpy as np
import pytest

from tests.helpers import settings
from tests.llm.helpers import collect_by_id, create_documents_df
from tillroll.llm.lines import (
    apply_keep_bitmaps,
    decode_bitmap,
    encode_bitmap,
    compute_keep_bitmaps,
)


def test_removes_duplicate_lines(spark):
    texts = {
        7: "Ten chars!\nnine char\néééééééééé\nééééééééé\nTen chars!",
        3: " ten CHARS!\r\nnine char\nten chars!\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé\n",
        9: "éééééééééé",
        1: None,
    }
    docs = create_documents_df(spark, texts)

    actual = collect_by_id(apply_keep_bitmaps(docs, compute_keep_bitmaps(docs)))

    assert {doc_id: tuple(row[1:]) for doc_id, row in actual.items()} == {
        7: (5, 2, "nine char\néééééééééé\nééééééééé"),
        3: (6, 0, texts[3]),
        9: (1, 1, ""),
        1: (1, 0, ""),
    }


@pytest.mark.parametrize("partitions, batch_rows", [(1, 10_000), (23, 7)])
def test_deduplicates_skewed_lines_across_partitions_and_batches(
    spark, partitions, batch_rows
):
    rng = random.Random(1)
    line_pool = ["the very hot line"] * 150 + [
        f"an ordinary line {i}" for i in range(300)
    ]
    lines_by_doc = {
        doc_id: rng.choices(line_pool, k=rng.randint(1, 12))
        for doc_id in range(-5, 200)
    }
    docs = create_documents_df(
        spark, {doc_id: "\n".join(lines) for doc_id, lines in lines_by_doc.items()}
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }

    with settings(spark, spark_conf):
        actual = collect_by_id(compute_keep_bitmaps(docs))

    min_doc_id_by_line = {
        line: doc_id
        for doc_id in sorted(lines_by_doc, reverse=True)
        for line in lines_by_doc[doc_id]
    }
    for doc_id, lines in lines_by_doc.items():
        keep_flags = decode_bitmap(
            actual[doc_id].keep_bitmap, actual[doc_id].n_lines
        ).tolist()
        assert keep_flags == [min_doc_id_by_line[line] == doc_id for line in lines]
        assert actual[doc_id].n_dropped == keep_flags.count(False)


def test_long_document_bitmap_is_compact_and_round_trips():
    keep_flags = np.ones(1_000_003, bool)
    keep_flags[[5, 70_000]] = False

    bitmap = encode_bitmap(keep_flags)

    assert len(bitmap) < 200
    assert (decode_bitmap(bitmap, len(keep_flags)) == keep_flags).all()
