"""Queries that run each operator on a full table in a folder, using production settings.

Results contain digests instead of full texts so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
)

from tillroll.llm import archive, warc
from tillroll.llm.block_naming import find_exact_duplicates, normalised_text
from tillroll.llm.corpus import one_row_per_id, read_table, join_document_results
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.lines import apply_keep_bitmaps, compute_keep_bitmaps
from tillroll.llm.main_text import extract_main_text
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import QualityModel, fit_quality_model, score_quality
from tillroll.llm.simhash import find_near_duplicates
from tillroll.llm.substrings import remove_repeated_substrings
from tillroll.llm.winnowing import find_benchmark_overlaps
from tillroll.sources.scratch import OutputPath, resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
MIN_QUALITY = 0.3


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return removal statistics per document."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mixture_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into mixed-source 4096-token sequences and return each chunk's position."""
    return pack_training_documents(read_table(spark, folder, "documents")).drop("ids")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, comma-separated, and the best match score."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("matches").cast("long").alias("n_matches"),
        _total_span_length("matches").alias("n_notice_words"),
        array_max("matches.containment").alias("containment"),
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that appear in an earlier document and summarize the result per document."""
    docs = read_table(spark, folder, "documents")
    return apply_keep_bitmaps(docs, compute_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def warc_archive(
    spark: SparkSession, folder: str, *, output: OutputPath = None
) -> DataFrame:
    """Write all pages as WARC records under ``output``, then read back each record's metadata."""
    output_folder = resolve_output_folder(spark, output, "archive")
    archive.archive_pages(read_table(spark, folder, "pages"), output_folder)
    record = col("record")
    return archive.read_archive(spark, output_folder).select(
        archive.extract_page_id(
            warc.extract_header_field(record, "WARC-Record-ID")
        ).alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc.extract_header_field(record, "WARC-Type").alias("record_type"),
        archive.extract_page_id(
            warc.extract_header_field(record, "WARC-Refers-To")
        ).alias("refers_to"),
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring ASCII case."""
    docs = read_table(spark, folder, "documents")
    digest = sha2(normalised_text(), 256).alias("text_sha256")
    digests_df = one_row_per_id(docs).select("doc_id", digest)
    return join_document_results(find_exact_duplicates(docs), digests_df, "inner")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's 10-gram benchmark overlap: matched words and benchmark items."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_benchmark_overlaps(*tables).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 3."""
    components_df = find_near_duplicates(read_table(spark, folder, "documents"))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, train_quality_model(docs, folder)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train a quality model on ``docs`` with the labels in ``folder``, excluding a 20% holdout."""
    labels_df = read_table(docs.sparkSession, folder, "labels")
    return fit_quality_model(docs, labels_df.filter(~_is_held_out()))


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` using the tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, end_id=END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
