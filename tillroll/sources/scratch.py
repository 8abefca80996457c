"""Working storage in the shared folder that ``spark.checkpoint.dir`` names."""

import functools
import os
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import ScratchFolder

OutputPath = str | os.PathLike | None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary folder."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillroll-")


def resolve_output_folder(
    spark: SparkSession, output: OutputPath, job_name: str
) -> str:
    """Return ``output`` if provided, otherwise a new path under the shared folder."""
    if output is not None:
        return os.fspath(output).rstrip("/")
    return ScratchFolder(spark, get_shared_folder(spark), f"{job_name}-").path


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. Files are removed on application exit.

    Unlike caching, this survives executor loss, truncates the lineage, and gives downstream
    joins accurate size statistics. Filters on ``partition_by`` benefit from partition pruning.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, get_shared_folder(spark), "step-")
    materialized_df = _write_and_reload(spark, df, folder, partition_by)
    folder.remove_on_exit()
    return materialized_df


@contextmanager
def scratch_tables(
    spark: SparkSession, *, latest_only: bool = False
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose files are removed when the context exits.

    With ``latest_only``, each scratch table is removed as soon as the next one is written.
    """
    folders = []

    def checkpoint(df: DataFrame) -> DataFrame:
        folder = ScratchFolder(spark, get_shared_folder(spark), "step-")
        folders.append(folder)
        materialized_df = _write_and_reload(spark, df, folder)
        while latest_only and len(folders) > 1:
            folders.pop(0).remove()
        return materialized_df

    try:
        yield checkpoint
    finally:
        for folder in folders:
            folder.remove()


def _write_and_reload(
    spark: SparkSession,
    df: DataFrame,
    folder: ScratchFolder,
    partition_by: str | None = None,
) -> DataFrame:
    df.write.parquet(folder.path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder.path)
