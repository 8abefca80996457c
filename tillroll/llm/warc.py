"""Column expressions for the WARC 1.1 record format (ISO 28500), and WARC file I/O.

A record consists of a *head*, a payload and two CRLFs. The head is the WARC header plus, for HTTP
records, the HTTP header at the start of the content block.
"""

import gzip
import io
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    decode,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    substring,
    substring_index,
    when,
)

from tillroll.llm import tasks
from tillroll.llm.tasks import Batches, Columns, map_batches

HEADER_TERMINATOR = "\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)


def build_http_head(
    fields: dict[str, Column], payload_bytes: Column, has_payload: Column
) -> Column:
    """Build the record head for an HTML response. Null WARC ``fields`` are omitted."""
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = concat(
        lit(http_prefix), payload_bytes.cast("string"), lit(HEADER_TERMINATOR)
    )
    fields = fields | {
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(has_payload, payload_bytes).otherwise(0),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    return concat(warc_header, lit(HEADER_TERMINATOR), http_header).cast("binary")


def sanitize_target_uri(url: Column) -> Column:
    """Percent-encode whitespace so the URL is safe in a header. Null becomes ``about:blank``."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(url, lit("about:blank"))


def extract_header_field(record: Column, name: str) -> Column:
    """Extract a WARC header field from a record or its head. Returns null if missing or empty."""
    header = substring_index(record.cast("string"), HEADER_TERMINATOR, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def get_head_length(record: Column) -> Column:
    """Return the number of bytes before a record's payload, or 0 if it has no header."""
    # ISO-8859-1 decodes each byte to exactly one character, even for binary payloads.
    text = decode(record, "ISO-8859-1")
    http_lookahead = r"(?=(?:[^\r\n]++\r\n)+?(?i:Content-Type:[ \t]*application/http))"
    head_pattern = rf"(?s)\A(?:{http_lookahead}(?>.*?{HEADER_TERMINATOR}))?(?>.*?{HEADER_TERMINATOR})(?=.{{4}})"
    return length(regexp_extract(text, head_pattern, 0))


def write_warc_files(records_df: DataFrame, folder: str, compress: bool = True) -> None:
    """Write each partition of the ``record`` column as one WARC file in a new ``folder``."""
    without_terminator = substring(
        "record", 1, length("record") - len(HEADER_TERMINATOR)
    )
    # Spark writes string bytes verbatim, so the cast does not corrupt binary payloads.
    records_df.select(without_terminator.cast("string")).write.text(
        folder, compression="gzip" if compress else "none", lineSep=HEADER_TERMINATOR
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as one row per ``record``, with ``file`` and ``position``.

    Each task holds one compressed file in memory at a time. Truncated or malformed files raise an
    error.
    """

    def parse_files(batches: Batches) -> Iterator[Columns]:
        records = (
            (file_path.as_py(), position, record)
            for batch in batches
            for file_path, content in zip(batch["path"], batch["content"])
            for position, record in enumerate(
                _parse_records(file_path.as_py(), content.as_py())
            )
        )
        for chunk in tasks.batch_by_size(
            records, lambda row: len(row[2]), tasks.CHUNK_BYTES
        ):
            yield tasks.rows_to_columns(chunk)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(
        files_df, parse_files, "file string, position long, record binary"
    )


def _parse_records(file_path: str, content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    terminator = HEADER_TERMINATOR.encode()
    while header := stream.readline():
        while not header.endswith(terminator) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        if not (header.startswith(b"WARC/") and length_match):
            raise ValueError(f"{file_path} has a record without a valid header")
        body = stream.read(int(length_match[1]) + len(terminator))
        if body[int(length_match[1]) :] != terminator:
            raise ValueError(f"{file_path} has a truncated record")
        yield header + body
