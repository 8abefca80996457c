"""Parquet tables with atomic commits and job progress tracking.

Spark's overwrite mode deletes before it writes, so a failure can leave a partial table. Here each
write goes to a new folder, and a small commit file then lists the active folders::

    <table>/data/write=w1f0c.../invoice_month=2025-08-01/part-....parquet
    <table>/commits/0000000007.json

Each commit also records the job's progress, so replayed batches can be detected. Concurrent
writers are not supported.
"""

import json
import os
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType, StructType

from tillroll.operators.reductions import Reduction
from tillroll.sources.files import ScratchFolder, StoragePath

# Bucket by id range, so that a batch of recent ids touches few buckets.
IDS_PER_RANGE = 2**15
BUCKETS = 4096

# Retain superseded folders written by this run for this many commits, to protect slow readers.
GRACE_COMMITS = 10
# Compact a partition's smaller folders into one when its folder count exceeds this limit.
MAX_FOLDERS = 32

_BUCKET_COLUMN = "bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps each partition to its data folders, oldest first.
Writes = dict[str, list[str]]


class StoredTable:
    """A Parquet table in ``folder``. The optional arguments are not needed to read an existing one.

    ``schema`` applies until the first write. The table is partitioned either by the column
    ``partition_by``, which must hold dates, integers or simple strings, or by ranges of the id
    column ``bucket_by``. With a ``reduction``, appended rows are combined with earlier rows of the
    same id (merge-on-read), so write cost depends on batch size rather than id distribution.

    ``sort_by`` is for partitioned tables whose rows are too wide to shuffle. Each task then sorts
    its rows locally and writes one zstd-compressed file per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        schema: str | StructType | None = None,
        *,
        partition_by: str | None = None,
        bucket_by: str | None = None,
        reduction: Reduction | None = None,
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._sort_by = sort_by
        self._folder = os.fspath(folder)
        self._own_writes: dict[ScratchFolder, int] = {}
        commits = StoragePath(spark, f"{self._folder}/commits").children()
        if commits:
            latest_commit = StoragePath(spark, f"{self._folder}/commits/{commits[-1]}")
            self._state = {"reduction": reduction, "sizes": {}} | json.loads(
                latest_commit.read_text()
            )
            if reduction and json.dumps(reduction) != json.dumps(
                self._state["reduction"]
            ):
                raise ValueError(
                    f"{self._folder} was built with {self._state['reduction']}"
                )
            return
        if isinstance(schema, str):
            schema = DataType.fromDDL(schema)
        self._state = {
            "version": 0,
            "progress": None,
            "last_touched": [],
            "schema": schema and schema.jsonValue(),
            "partition_by": _BUCKET_COLUMN if bucket_by else partition_by,
            "buckets": bucket_by and [bucket_by, IDS_PER_RANGE, BUCKETS],
            "reduction": reduction,
            "writes": {},
            "sizes": {},
        }

    @property
    def exists(self) -> bool:
        return self._state["version"] > 0

    @property
    def progress(self) -> Any:
        """The JSON value last committed as ``progress``, or None."""
        return self._state["progress"]

    @property
    def last_touched(self) -> list[str]:
        """The partitions written by the last commit that recorded ``progress``."""
        return self._state["last_touched"]

    @property
    def schema(self) -> StructType:
        if self._state["schema"] is None:
            raise FileNotFoundError(f"no table has been written to {self._folder}")
        return StructType.fromJson(self._state["schema"])

    @property
    def location(self) -> str:
        """The table's plain Parquet path. Available only if the last write holds all its data."""
        if "last_write" not in self._state or self._in_use() - {
            self._state["last_write"]
        }:
            raise ValueError(f"the table in {self._folder} is not in a single folder")
        return f"{self._folder}/data/{self._state['last_write']}"

    def has_applied(self, step: int) -> bool:
        """Return whether ``step`` is already committed, assuming monotonically increasing steps."""
        return self.progress is not None and step <= self.progress

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        column = self._state["partition_by"]
        if column is None:
            return [""]
        values = [
            row[0]
            for row in self._with_partition(rows).select(column).distinct().collect()
        ]
        return [
            f"{column}={_NULL_PARTITION if value is None else value}"
            for value in values
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read committed rows from the whole table or from the given partitions."""
        writes = self._writes_of(partitions)
        if not self._state["reduction"] or all(
            len(folders) < 2 for folders in writes.values()
        ):
            return self._scan(writes)
        # Each write is already reduced, so only ids that appear in later writes need a shuffle.
        base_df = self._scan({name: folders[:1] for name, folders in writes.items()})
        changes_df = self._scan({name: folders[1:] for name, folders in writes.items()})
        merged_df = self._reduce(
            self._with_ids_of(base_df, changes_df, "semi").unionByName(changes_df)
        )
        return self._with_ids_of(base_df, changes_df, "anti").unionByName(merged_df)

    def read_matching(self, changes_df: DataFrame) -> DataFrame:
        """Read committed rows for the ids in ``changes_df``, scanning only their buckets."""
        candidates_df = self._scan(self._writes_of(self.partitions_of(changes_df)))
        return self._reduce(self._with_ids_of(candidates_df, changes_df, "semi"))

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] | None = None,
        *,
        progress: Any = None,
    ) -> "StoredTable":
        """Overwrite the whole table, or the given partitions, with ``rows``."""
        writes = self._state["writes"]
        replaced = set(writes if partitions is None else partitions)
        self._write(
            rows, {name: writes[name] for name in writes.keys() - replaced}, progress
        )
        return self

    def append(self, rows: DataFrame, *, step: int | None = None) -> None:
        """Append ``rows``, unless ``step`` has already been applied."""
        if step is not None and self.has_applied(step):
            return
        self._write(self._reduce(rows), dict(self._state["writes"]), step)
        self._compact()

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        step: int | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        Does nothing if ``step`` has already been applied. ``changes_df`` is evaluated twice.
        """
        if step is not None and self.has_applied(step):
            return
        partitions = self.partitions_of(changes_df)
        self.replace(
            merge_fn(self.read(partitions), changes_df), partitions, progress=step
        )

    def add_columns(self, **column_types: str) -> None:
        """Add any missing columns to the schema as nullable, without rewriting data files."""
        schema = self.schema
        missing = {
            name: ddl for name, ddl in column_types.items() if name not in schema.names
        }
        for name, ddl in missing.items():
            schema.add(name, DataType.fromDDL(ddl))
        if missing:
            self._commit(schema=schema.jsonValue())

    def superseded(self) -> list[str]:
        """List unreferenced data folders. They can be deleted while no job writes to the table."""
        folders = StoragePath(self._spark, f"{self._folder}/data").children()
        return [
            f"{self._folder}/data/{name}"
            for name in sorted(set(folders) - self._in_use())
        ]

    def _in_use(self) -> set[str]:
        return {write for writes in self._state["writes"].values() for write in writes}

    def _writes_of(self, partitions: Iterable[str] | None) -> Writes:
        writes = self._state["writes"]
        return (
            writes
            if partitions is None
            else {name: writes.get(name, []) for name in partitions}
        )

    def _scan(self, writes: Writes) -> DataFrame:
        schema = self.schema
        base_path = f"{self._folder}/data"
        paths = [
            f"{base_path}/{write}/{name}"
            for name, folders in writes.items()
            for write in folders
        ]
        if not paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(1).select(null_columns).limit(0)
        return (
            self._spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .to(schema)
        )

    def _reduce(self, rows: DataFrame) -> DataFrame:
        spec = self._state["reduction"]
        return Reduction(*spec)(rows, self._state["buckets"][0]) if spec else rows

    def _with_ids_of(
        self, rows: DataFrame, changes_df: DataFrame, how: str
    ) -> DataFrame:
        join_key = self._state["buckets"][0]
        changed_ids_df = changes_df.select(col(join_key).alias("_changed")).distinct()
        return rows.join(changed_ids_df, col(join_key).eqNullSafe(col("_changed")), how)

    def _compact(self) -> None:
        """Compact fragmented partitions, skipping leading folders larger than all later ones combined.

        This limits write amplification: a row is rewritten only when its folder at least doubles.
        """
        writes = dict(self._state["writes"])
        to_compact = {}
        for name, folders in self._state["writes"].items():
            if len(folders) > MAX_FOLDERS:
                sizes = [self._state["sizes"].get(write, 0) for write in folders]
                start = 0
                while start < len(folders) - 2 and sizes[start] > sum(
                    sizes[start + 1 :]
                ):
                    start += 1
                writes[name], to_compact[name] = folders[:start], folders[start:]
        if to_compact:
            self._write(self._reduce(self._scan(to_compact)), writes, None)

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        if not self._state["buckets"]:
            return rows
        column, range_size, num_buckets = self._state["buckets"]
        return rows.withColumn(
            _BUCKET_COLUMN, expr(f"pmod({column} div {range_size}, {num_buckets})")
        )

    def _write(self, rows: DataFrame, writes: Writes, progress: Any) -> None:
        folder = ScratchFolder(self._spark, f"{self._folder}/data", "write=w")
        commit_file = self._commit_file(self._state["version"] + 1)
        try:
            partitions = self._write_files(rows, folder)
            for partition in partitions:
                writes[partition] = [*writes.get(partition, []), folder.name]
            sizes = {
                write: self._state["sizes"].get(write, 0) for write in self._in_use()
            }
            self._commit(
                writes=writes,
                last_write=folder.name,
                sizes=sizes
                | {folder.name: folder.stamp()[0] // max(len(partitions), 1)},
                schema=rows.schema.toNullable().jsonValue(),
                **(
                    {}
                    if progress is None
                    else {"progress": progress, "last_touched": partitions}
                ),
            )
        except BaseException:
            if not (commit_file.exists() and folder.name in commit_file.read_text()):
                folder.remove()
            raise
        self._own_writes[folder] = self._state["version"]
        self._expire_own_writes()

    def _write_files(self, rows: DataFrame, folder: ScratchFolder) -> list[str]:
        column = self._state["partition_by"]
        if column is None:
            rows.write.parquet(folder.path)
            return [""]
        if self._sort_by:
            sorted_df = self._with_partition(rows).sortWithinPartitions(
                column, *self._sort_by
            )
            sorted_df.write.partitionBy(column).parquet(folder.path, compression="zstd")
            return folder.children()
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = self._with_partition(rows).hint("rebalance", column)
        rebalanced_df.write.partitionBy(column).parquet(folder.path)
        return folder.children()

    def _commit_file(self, version: int) -> StoragePath:
        return StoragePath(self._spark, f"{self._folder}/commits/{version:010d}.json")

    def _commit(self, **updates: Any) -> None:
        state = self._state | updates | {"version": self._state["version"] + 1}
        self._commit_file(state["version"]).publish_text(json.dumps(state))
        self._state = state

    def _expire_own_writes(self) -> None:
        active_folders = self._in_use()
        for folder, last_used_version in list(self._own_writes.items()):
            if folder.name in active_folders:
                self._own_writes[folder] = self._state["version"]
            elif self._state["version"] - last_used_version > GRACE_COMMITS:
                folder.remove()
                del self._own_writes[folder]
