import gzip
import hashlib
from datetime import datetime, timezone
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.helpers import table
from tillroll.llm import archive, warc

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999


def record(warc_type: str, content_type: str, content: bytes) -> bytes:
    """Build a synthetic WARC record."""
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nContent-Type: {content_type}\r\n"
    return (
        f"{header}Content-Length: {len(content)}\r\n\r\n".encode()
        + content
        + b"\r\n\r\n"
    )


def read_archive_metadata(spark, archive_dir) -> dict:
    header_col = col("head")
    id_cols = [
        archive.extract_page_id(warc.extract_header_field(header_col, name))
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    ]
    records = archive.read_archive(spark, str(archive_dir))
    records = records.select(
        *id_cols, warc.extract_header_field(header_col, "WARC-Type"), "payload"
    ).collect()
    return {row[0]: tuple(row[1:]) for row in records}


def test_pages_round_trip_as_standard_warc_records(spark, tmp_path):
    rows = [(1, "http://a.example/ x\r\nWARC-Type: no", "<p>\r\n\r\né")]
    rows += [(2, "", LARGE), (3, "", LARGE)]
    captured_at = datetime(2024, 5, 6, tzinfo=timezone.utc)
    archive.archive_pages(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path / "a"), captured=captured_at
    )
    records_df = archive.read_archive(spark, str(tmp_path / "a"))

    warc.write_warc_files(records_df, str(tmp_path / "files"))

    restored_records = {
        row.record for row in warc.read_warc_files(spark, f"{tmp_path}/files").collect()
    }
    assert restored_records == {row.record for row in records_df.collect()}
    payload = rows[0][2]
    assert (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:2024-05-06T00:00:00Z:1>\r\n"
        "WARC-Date: 2024-05-06T00:00:00Z\r\n"
        "WARC-Target-URI: http://a.example/%20x%0D%0AWARC-Type:%20no\r\n"
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload.encode()).hexdigest()}\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: 87\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 9\r\n\r\n"
        f"{payload}\r\n\r\n"
    ).encode() in restored_records


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    original_records = [
        record("warcinfo", "application/warc-fields", b"a: b\r\n\r\nc: d"),
        record(
            "response", "application/http", b"HTTP/1.1 200 OK\r\nX: \xff\r\n\r\n" + body
        ),
        record("response", "application/http", b"HTTP/1.0 404 Gone\r\n\r\n" + body),
        record("resource", "image/png", body),
        record("request", "application/http", b"no blank line"),
        record("metadata", "application/http", b""),
    ]
    (tmp_path / "in.warc.gz").write_bytes(
        b"".join(map(gzip.compress, original_records))
    )

    archive.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/in.warc.gz"), f"{tmp_path}/a"
    )

    restored_df = archive.read_archive(spark, f"{tmp_path}/a").orderBy("position")
    assert [row.record for row in restored_df.collect()] == original_records
    assert [row.payload for row in restored_df.collect()].count(body) == 3
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 4
    warc.write_warc_files(restored_df.coalesce(1), f"{tmp_path}/out", compress=False)
    assert [file.read_bytes() for file in tmp_path.glob("out/part-*")] == [
        b"".join(original_records)
    ]


def test_digest_collision_aborts_write(spark, tmp_path):
    pages_df = table(spark, [(1, "", "one"), (2, "", "two")], PAGES_SCHEMA)
    with mock.patch.object(archive, "_address", lambda: lit(b"same")):
        with pytest.raises(RuntimeError, match="same digest"):
            archive.archive_pages(pages_df, str(tmp_path))
    assert not (tmp_path / "heads").exists()


def test_corrupt_payload_and_truncated_record_raise_errors(spark, tmp_path):
    # Both inputs are deliberately corrupted for the test.
    archive.archive_pages(table(spark, [(1, "", "one")], PAGES_SCHEMA), f"{tmp_path}/a")
    spark.read.parquet(f"{tmp_path}/a/heads").write.parquet(f"{tmp_path}/b/heads")
    corrupted_df = spark.read.parquet(f"{tmp_path}/a/payloads").withColumn(
        "payload", lit(b"two")
    )
    corrupted_df.write.parquet(f"{tmp_path}/b/payloads")
    (tmp_path / "cut.warc").write_bytes(
        record("resource", "text/plain", b"content")[:-6]
    )

    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, f"{tmp_path}/b").collect()
    with pytest.raises(Exception, match="truncated record"):
        warc.read_warc_files(spark, f"{tmp_path}/cut.warc").collect()
