"""A content-addressed archive of WARC records.

An archive is a folder of two Parquet tables. ``payloads`` stores each distinct payload once, keyed
by its SHA-256 content address. ``heads`` stores the exact headers of every record along with that
address. Joining them reconstructs the original records byte for byte. Payloads are deduplicated by
content rather than by digest, so hash collisions are detected on write, and every payload is
verified against its address on read.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    endswith,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha1,
    sha2,
    substring,
    unhex,
    when,
)

from tillroll.llm import warc
from tillroll.llm.corpus import one_row_per_id, text_or_empty
from tillroll.llm.tasks import staging
from tillroll.operators.joins import lookup_join


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
) -> None:
    """Write a new archive with one record per page, using the UTF-8 ``html`` as the payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest
    ``page_id`` becomes a response record and the rest become revisit records that refer to it. All
    other pages become response records.

    Null html is stored as an empty payload, a null url as ``about:blank``, and pages are never
    truncated. Rows with a null id are dropped and the rest are deduplicated by id. Other columns
    are ignored. Empty input produces an empty archive.
    """
    pages = one_row_per_id(pages, "page_id", "html").select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    date = (
        (captured or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with staging(pages.sparkSession) as stage:
        page_metadata = stage(
            pages.select(
                col("page_id").cast("long"),
                warc.sanitize_target_uri(col("url").cast("string")).alias("uri"),
                _address().alias("address"),
                sha1("payload").alias("sha1"),
                length("payload").alias("size"),
            )
        )
        groups = page_metadata.filter(col("size") >= min_revisit_bytes).groupBy(
            "address"
        )
        groups = groups.agg(
            F.max("page_id").alias("response"), count("*").alias("pages")
        )
        revisit_targets = stage(groups.filter(col("pages") > 1).drop("pages"))

        is_revisit = coalesce(col("page_id") < col("response"), lit(False))
        header_fields = {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _build_record_id(date, "page_id"),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
            "WARC-Profile": when(is_revisit, warc.IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": when(is_revisit, _build_record_id(date, "response")),
        }
        heads = lookup_join(page_metadata, revisit_targets, "address", "left").select(
            warc.build_http_head(header_fields, col("size"), ~is_revisit).alias("head"),
            "address",
            (~is_revisit).alias("has_payload"),
        )
        _write(heads, pages, folder)


def archive_records(records: DataFrame, folder: str) -> None:
    """Write a new archive from the ``record`` column returned by :func:`warc.read_warc_files`.

    The ``file`` and ``position`` columns, if present, are stored in ``heads``. Null records are
    dropped, and a record without the WARC terminator raises an error.
    """
    suffix = warc.HEADER_TERMINATOR.encode()
    record = when(endswith("record", lit(suffix)), col("record"))
    record = record.otherwise(raise_error("a record does not end with a blank line"))
    lineage_columns = [name for name in ("file", "position") if name in records.columns]
    head_length = col("cut")
    parts = (
        records.filter(col("record").isNotNull())
        .select(
            *lineage_columns,
            record.alias("record"),
            warc.get_head_length(col("record")).alias("cut"),
        )
        .select(
            *lineage_columns,
            substring("record", 1, head_length).alias("head"),
            substring(
                "record", head_length + 1, length("record") - head_length - len(suffix)
            ).alias("payload"),
        )
    )
    heads = parts.withColumns({"address": _address(), "has_payload": lit(True)}).drop(
        "payload"
    )
    with staging(records.sparkSession):
        _write(heads, parts, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each original ``record`` with its ``head`` and its own or revisited ``payload``.

    A payload that is missing or does not match its content address raises an error.
    """
    heads, payloads = (
        spark.read.parquet(f"{folder}/{name}") for name in ("heads", "payloads")
    )
    error_message = concat(lit("missing or damaged payload "), F.hex("address"))
    verified_payload = when(_address() == col("address"), col("payload"))
    record_body = when(col("has_payload"), col("payload")).otherwise(lit(b""))
    return (
        lookup_join(heads, payloads, "address", "left")
        .withColumn("payload", verified_payload.otherwise(raise_error(error_message)))
        .withColumn(
            "record", concat("head", record_body, lit(warc.HEADER_TERMINATOR.encode()))
        )
        .drop("address", "has_payload")
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the ``page_id`` from a record id generated by :func:`archive_pages`."""
    return regexp_extract(record_id, r":(-?\d+)>$", 1).try_cast("long")


def _build_record_id(date: str, id_column: str) -> Column:
    return concat(lit(f"<urn:x-page:{date}:"), col(id_column).cast("string"), lit(">"))


def _address() -> Column:
    return unhex(sha2("payload", 256))


def _write(heads: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write payloads before heads, so an interrupted run leaves no record without its payload."""
    distinct_df = payloads.select("payload").distinct()
    distinct_df.select(_address().alias("address"), "payload").write.parquet(
        f"{folder}/payloads"
    )
    address_counts = (
        heads.sparkSession.read.parquet(f"{folder}/payloads").groupBy("address").count()
    )
    if address_counts.filter(col("count") > 1).count():
        raise RuntimeError(f"different payloads in {folder} have the same digest")
    heads.write.parquet(f"{folder}/heads")
