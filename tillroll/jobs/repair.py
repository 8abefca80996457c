"""Repair the data quality issues reported by the audits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from tillroll.concurrency import map_concurrently
from tillroll.operators.quality import any_null, repair
from tillroll.operators.sets import union_all
from tillroll.sources.scratch import OutputPath, resolve_output_folder
from tillroll.sources.store import Source, open_store
from tillroll.sources.stored_table import StoredTable


@dataclass(frozen=True)
class RepairRule:
    """Deduplication and null-filling settings for one table.

    Rows are deduplicated on ``key``, keeping the first when sorted by the ``prefer`` columns
    (ascending, nulls last). Its nulls are then replaced with the defaults in ``fill``. ``shown`` is
    the column reported in the job's result.
    """

    table: str
    key: str
    prefer: Sequence[str] = ("name",)
    fill: Mapping[str, str | int | float] = field(
        default_factory=lambda: {"name": "Unknown"}
    )
    shown: str = "name"


REPAIR_RULES = (
    RepairRule("track", "track_id"),
    RepairRule("playlist", "playlist_id"),
    RepairRule("artist", "artist_id"),
)


def repair_table(
    spark: SparkSession,
    source: Source,
    *,
    rules: Sequence[RepairRule] = REPAIR_RULES,
    output: OutputPath = None,
) -> DataFrame:
    """Deduplicate each table by key, fill in missing names and return the retained rows.

    Each table is written to ``<output>/<table>``. Rows with a null key go to
    ``<table>_quarantine``.
    """
    store = open_store(spark, source)
    folder = resolve_output_folder(spark, output, "repair_table")

    def apply_rule(rule: RepairRule) -> DataFrame:
        df = store[rule.table]
        null_key_df = df.filter(any_null([rule.key]))
        StoredTable(spark, f"{folder}/{rule.table}_quarantine").replace(null_key_df)
        # Break ties on the remaining columns so that deduplication is deterministic.
        sort_columns = dict.fromkeys([*rule.prefer, *df.drop(rule.key).columns])
        repaired_df = repair(
            df, [rule.key], list(map(asc_nulls_last, sort_columns)), rule.fill
        )
        saved_df = (
            StoredTable(spark, f"{folder}/{rule.table}").replace(repaired_df).read()
        )
        report_df = saved_df.select(lit(rule.table), rule.key, rule.shown)
        return report_df.toDF("table_name", "id", "name")

    return union_all(map_concurrently(spark, apply_rule, rules))
