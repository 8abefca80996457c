"""Read input tables from ``<folder>/<table>.<format>``, either a single file or a directory."""

import os
from collections.abc import Iterable
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.sources.files import StoragePath
from tillroll.sources.schemas import SCHEMAS, SchemaError, conform_to_schema

Folder = str | os.PathLike

# Database export format: a header row, quoted multiline values, and \N for null. Multiline CSV
# is not splittable, so large tables should be exported as multiple files.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "nullValue": r"\N"}


def get_table_path(folder: Folder, table: str, file_format: str = "parquet") -> str:
    return f"{os.fspath(folder).rstrip('/')}/{table}.{file_format}"


def read_table(
    spark: SparkSession, folder: Folder, table: str, file_format: str
) -> DataFrame:
    """Read a table in its declared schema. Raise ``SchemaError`` if missing or incompatible."""
    path = get_table_path(folder, table, file_format)
    if file_format == "csv":
        return conform_to_schema(
            _read_csv(spark, _require_table_path(spark, path, table).uri, table), table
        )
    schema = read_file_schema(spark, folder, table, file_format)
    return conform_to_schema(spark.read.load(path, file_format, schema), table)


def read_file_schema(
    spark: SparkSession, folder: Folder, table: str, file_format: str = "parquet"
) -> StructType:
    """Return the schema of a table's files, or its declared schema if it has no files yet."""
    location = _require_table_path(
        spark, get_table_path(folder, table, file_format), table
    )
    return (
        _read_footer_schema(spark, location.uri, file_format, *location.stamp())
        or SCHEMAS[table]
    )


def get_input_fingerprint(
    spark: SparkSession, folder: Folder, tables: Iterable[str]
) -> dict:
    """Return a JSON-serializable fingerprint for detecting changes to the tables' Parquet files."""
    locations = (StoragePath(spark, get_table_path(folder, table)) for table in tables)
    return {location.uri: location.stamp() for location in locations}


def _require_table_path(spark: SparkSession, path: str, table: str) -> StoragePath:
    location = StoragePath(spark, path)
    if not location.exists():
        raise SchemaError(f"table {table} is missing: there is nothing at {path}")
    return location


@lru_cache(maxsize=256)
def _read_footer_schema(
    spark: SparkSession, uri: str, file_format: str, *fingerprint: int
) -> StructType | None:
    """Infer the file schema. This runs a Spark job, so the result is cached per fingerprint."""
    try:
        return spark.read.load(uri, file_format).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def _read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV columns in header order, failing on values that do not match the declared type."""
    declared_types = {field.name: field.dataType for field in SCHEMAS[table]}
    header = spark.read.csv(path, **CSV_OPTIONS).columns
    fields = [
        StructField(name, declared_types.get(name.lower(), StringType()))
        for name in header
    ]
    reader = spark.read.schema(StructType(fields))
    return reader.csv(path, mode="FAILFAST", enforceSchema=False, **CSV_OPTIONS)
