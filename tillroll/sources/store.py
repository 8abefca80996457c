"""Access to the store's input tables, backed by files, a catalog or DataFrames."""

from collections.abc import Callable, Hashable
from datetime import datetime
from functools import cache, wraps
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from tillroll.sources.folders import Folder, read_table
from tillroll.sources.schemas import SchemaError, conform_to_schema
from tillroll.sources.scratch import materialize

TimestampLike = datetime | str | None
View = Callable[..., DataFrame]


class Store:
    """Input tables keyed by name, each opened lazily and conformed to its declared schema."""

    def __init__(
        self, open_table: Callable[[str], DataFrame], as_of: TimestampLike = None
    ):
        self._open_table = cache(open_table)
        self._as_of = as_of

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: Folder, *, file_format: str = "parquet"
    ) -> "Store":
        """Read ``<folder>/<table>.parquet``, ``.orc`` or ``.csv``, each a file or a directory.

        A missing table or column, or an incompatible type, raises ``SchemaError``.
        """
        return cls(lambda table: read_table(spark, folder, table, file_format))

    @classmethod
    def from_namespace(cls, spark: SparkSession, namespace: str) -> "Store":
        """Read tables from a catalog namespace, such as one populated by ``store_load``."""

        def open_table(table: str) -> DataFrame:
            if not spark.catalog.tableExists(f"{namespace}.{table}"):
                raise SchemaError(
                    f"table {table} is missing from namespace {namespace}"
                )
            return conform_to_schema(spark.table(f"{namespace}.{table}"), table)

        return cls(open_table)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Store":
        """Create a store from DataFrames. Only the tables that a job reads are required."""

        def open_table(table: str) -> DataFrame:
            if table not in frames:
                raise SchemaError(f"table {table} is missing from the given frames")
            return conform_to_schema(frames[table], table)

        return cls(open_table)

    def replacing(self, **frames: DataFrame) -> "Store":
        """Return a store with the given tables overridden, e.g. by merged or repaired versions."""
        overrides = Store.from_frames(**frames)
        return Store(
            lambda table: (overrides if table in frames else self)[table], self._as_of
        )

    def at(self, as_of: TimestampLike) -> "Store":
        """Return a point-in-time store that excludes invoices after ``as_of`` (in store time)."""
        if as_of is None:
            return self
        store = Store(self._open_table, as_of)
        invoice_date = col("invoice_date")
        return store.replacing(
            invoice=self["invoice"].filter(
                invoice_date.isNull() | (invoice_date <= store.now)
            )
        )

    def view(self, build_view: View, *args: Hashable) -> DataFrame:
        """Build a :func:`shared_view` without materializing it, as suits a single report."""
        return build_view(self, *args)

    @property
    def now(self) -> Column:
        """The reference timestamp for recency: ``as_of`` if set, else the latest invoice date.

        Wall-clock time is never used, so reports are deterministic for the same input.
        """
        return self._from_now(lambda now: now)

    def midnight(self, days_ago: int) -> Column:
        """Return midnight ``days_ago`` days before ``now``, as a scalar for use in scan filters."""
        return self._from_now(lambda now: date_sub(now, days_ago).cast("timestamp_ntz"))

    def _from_now(self, transform: Callable[[Column], Column]) -> Column:
        if self._as_of is None:
            return self["invoice"].agg(transform(F.max("invoice_date"))).scalar()
        return transform(lit(str(self._as_of)).cast("timestamp_ntz"))


class SharingStore(Store):
    """A store that materializes each shared view once and reuses it across reports."""

    def __init__(self, store: Store):
        super().__init__(store._open_table, store._as_of)
        self._views: dict[tuple, DataFrame] = {}
        self._locks: dict[tuple, Lock] = {}

    def view(self, build_view: View, *args: Hashable) -> DataFrame:
        key = (build_view, *args)
        with self._locks.setdefault(key, Lock()):
            if key not in self._views:
                self._views[key] = materialize(build_view(self, *args))
            return self._views[key]


def shared_view(build_view: View) -> View:
    """Mark a view function whose result is small, expensive and reused by several reports."""
    return wraps(build_view)(lambda store, *args: store.view(build_view, *args))


Source = Folder | Store


def open_store(spark: SparkSession, source: Source) -> Store:
    """Resolve a job's ``source`` argument: a folder of Parquet tables or an existing store."""
    return source if isinstance(source, Store) else Store.from_folder(spark, source)
