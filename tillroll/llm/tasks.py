"""Helpers for running NumPy code on Arrow batches in Spark tasks and staging the results."""

import functools
import io
import threading
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillroll
from tillroll.sources.files import ScratchFolder, StoragePath
from tillroll.sources.scratch import scratch_tables, get_shared_folder

Item = TypeVar("Item")
Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence | np.ndarray | pa.Array]

# Text is processed in chunks that fit in the CPU cache along with the arrays derived from them.
CHUNK_BYTES = 1 << 18

_STAGING_CONF = {
    # Once a step is materialized, its upstream shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_staging_lock = threading.Lock()
_active_staging_counts: Counter[SparkSession] = Counter()
_original_conf: dict[SparkSession, dict[str, str]] = {}


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns in schema order."""
    _distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            if len(columns) and len(columns[0]):
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_schema)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    return list(zip(*rows))


def iter_chunks(batches: Batches, column: str = "data") -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``CHUNK_BYTES`` in ``column``. Long rows are never split."""
    for batch in batches:
        ends = np.cumsum(np.diff(get_value_offsets(batch[column])) + 1)
        split_points = [
            0,
            *(np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1),
            len(batch),
        ]
        for start, end in zip(split_points, split_points[1:]):
            yield batch.slice(start, end - start)


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive ``items`` into lists, yielding each once its size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def rebatch_by_key(
    batches: Batches, key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``target_rows`` rows without splitting any group."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            chunk = batch.slice(start, target_rows)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.argmax(keys == keys[-1]))
            if last_group_start or (
                pending and pending[-1][key][-1].as_py() != keys[0]
            ):
                yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
                pending = []
            pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def get_value_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer offset of each string or binary value, followed by the final end offset."""
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    offset_dtype = np.dtype(np.int64 if is_large else np.int32)
    offsets = np.frombuffer(
        values.buffers()[1], offset_dtype, values.offset + len(values) + 1
    )
    return offsets[values.offset :].astype(np.int64)


def get_binary_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and the value offsets within that view."""
    offsets = get_value_offsets(values)
    data = np.frombuffer(values.buffers()[2], np.uint8, offsets[-1])
    return data[offsets[0] :], offsets - offsets[0]


@contextmanager
def staging(
    spark: SparkSession, **options
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Wrap :func:`scratch_tables` with zstd and shuffle file cleanup for corpus-sized steps.

    The original session config is restored when the last active context in any thread exits.
    """
    with _staging_lock:
        if not _active_staging_counts[spark]:
            _original_conf[spark] = _swap_conf(spark, _STAGING_CONF)
        _active_staging_counts[spark] += 1
    try:
        with scratch_tables(spark, **options) as stage:
            yield stage
    finally:
        with _staging_lock:
            _active_staging_counts[spark] -= 1
            if not _active_staging_counts[spark]:
                _swap_conf(spark, _original_conf.pop(spark))


def _swap_conf(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_settings


@functools.cache
def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, which may not have access to the driver's checkout."""
    package_dir = Path(tillroll.__file__).parent
    if (
        not package_dir.is_dir()
    ):  # Already imported from an archive passed to spark-submit.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = ScratchFolder(spark, get_shared_folder(spark), "library-")
    zip_path = StoragePath(spark, f"{folder.path}/{folder.name}.zip")
    zip_path.write_bytes(zip_buffer.getvalue())
    folder.remove_on_exit()
    spark.sparkContext.addPyFile(zip_path.uri)
