"""Helpers for reading tables as streams and processing them in micro-batches."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import StoragePath
from tillroll.sources.folders import Folder, read_file_schema, get_table_path
from tillroll.sources.schemas import conform_to_schema
from tillroll.sources.scratch import scratch_tables


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings. By default, process all available files in one batch and stop.

    If ``every`` is set (e.g. ``"1 minute"``), poll for new files at that interval until stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP = Pace()


class CheckpointMissingError(RuntimeError):
    """Raised when the checkpoint used to write a stream's tables is missing or was replaced."""


def read_stream(
    spark: SparkSession, source: Folder, table: str, pace: Pace
) -> DataFrame:
    """Read a table as a stream with its declared schema, ingesting new files as new rows.

    Raises ``SchemaError`` if the table is missing or its files do not match that schema.
    """
    reader = spark.readStream.schema(read_file_schema(spark, source, table))
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    path = get_table_path(source, table)
    if StoragePath(spark, path).is_file():
        # Spark's file source requires a directory or glob, so convert a single file path to a glob.
        path = re.sub(r".$", r"[\g<0>]", path)
    return conform_to_schema(reader.parquet(path), table)


def run_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    folder: str,
    pace: Pace,
) -> None:
    """Call ``apply_batch(df, batch_id)`` per micro-batch, resuming from ``<folder>/checkpoint``.

    Each micro-batch is materialized to scratch storage first, so it can be read multiple times
    and use adaptive query execution like any other table.

    Batch IDs are only valid for the checkpoint that assigned them, so its query ID is recorded
    alongside the tables before the first batch. Later runs raise ``CheckpointMissingError`` if
    the checkpoint is missing or has a different query ID.
    """
    spark = stream_df.sparkSession
    metadata_path = StoragePath(spark, f"{folder}/checkpoint/metadata")
    marker_path = StoragePath(spark, f"{folder}/stream.json")
    if marker_path.exists() and not (
        metadata_path.exists() and metadata_path.read_text() == marker_path.read_text()
    ):
        raise CheckpointMissingError(
            f"the tables in {folder} belong to another checkpoint: restore it, or start again in a"
            " new output folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not marker_path.exists():
            marker_path.publish_text(metadata_path.read_text())
        with scratch_tables(spark) as materialize:
            apply_batch(materialize(batch_df), batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
