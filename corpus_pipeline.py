"""Pipeline that filters and deduplicates raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. Filter
stages preserve all input columns, regardless of their names.

All stages treat null text as an empty string and never truncate long text. Rows with a null
``doc_id`` are dropped, and duplicate IDs are resolved by keeping the row with the greatest text
value. Nulls in other columns pass through. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll import build_session
from tillroll.llm.block_naming import find_exact_duplicates
from tillroll.llm.corpus import read_table, exclude_documents
from tillroll.llm.quality import filter_by_quality
from tillroll.llm.queries import (
    MIN_QUALITY,
    train_quality_model,
    pack_training_documents,
)
from tillroll.llm.simhash import find_near_duplicates
from tillroll.llm.tasks import staging
from tillroll.llm.winnowing import decontaminate


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop low-scoring documents."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir), MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the highest ``doc_id``."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the lowest ``doc_id`` in each connected component."""
    return exclude_documents(
        docs, find_near_duplicates(docs).filter(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments of mixed-source training sequences."""
    return pack_training_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each filter."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with staging(spark, latest_only=True) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing stores its own copy of the tokens, so its output survives staging cleanup.
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "input", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="new folder for the pieces of the training sequences"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
