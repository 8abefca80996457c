"""Customer profiles as a slowly changing dimension (SCD Type 2), with purchases per version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.money import to_cents, cents_to_decimal
from tillroll.operators.ranking import first_per_group
from tillroll.operators.reductions import Reduction, highest
from tillroll.operators.timeline import add_nearest_value
from tillroll.plans.buyers import get_dated_invoices
from tillroll.sources.scratch import OutputPath, resolve_output_folder, scratch_tables
from tillroll.sources.store import Source, open_store
from tillroll.sources.stored_table import StoredTable

_TRACKED_COLUMNS = ("country", "birth_date", "gender")
_TRACKED_SCHEMA = "country string, birth_date date, gender string"


class CustomerHistory:
    """Incrementally maintained SCD Type 2 table of customer profiles in ``<folder>/versions``.

    A no-op update can start a new version if a late-arriving update precedes it, so all updates
    are retained in ``<folder>/saves``. Each load writes only the customers with new updates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._saves = StoredTable(
            spark,
            f"{folder}/saves",
            f"customer_id bigint, update_id bigint, updated_at timestamp_ntz, {_TRACKED_SCHEMA}",
            bucket_by="customer_id",
        )
        self.versions = StoredTable(
            spark,
            f"{folder}/versions",
            "customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
            f"{_TRACKED_SCHEMA}, revision int",
            bucket_by="customer_id",
            reduction=Reduction.of(highest, by="revision", keep_ties=True),
        )

    def load(self, updates: DataFrame) -> None:
        """Apply the ``updates`` that have not been processed yet.

        The update log is committed last, so an interrupted load is reprocessed on the next run.
        """
        updates = updates.dropna(subset="customer_id").select(self._saves.schema.names)
        with scratch_tables(updates.sparkSession) as persist:
            processed_updates = self._saves.read(self._saves.partitions_of(updates))
            new_updates = persist(
                updates.distinct().join(
                    processed_updates, ["customer_id", "update_id"], "anti"
                )
            )
            if new_updates.isEmpty():
                return
            all_updates = self._saves.read_matching(new_updates).unionByName(
                new_updates
            )
            all_updates = first_per_group(
                all_updates, ["customer_id", "updated_at"], [desc("update_id")]
            )
            profile = struct(*_TRACKED_COLUMNS)
            all_updates = add_nearest_value(
                persist(all_updates), "customer_id", ["updated_at"], "before", profile
            )
            version_starts = all_updates.filter(~profile.eqNullSafe(col("before")))
            version_starts = persist(
                version_starts.withColumnRenamed("updated_at", "valid_from")
            )
            versions = add_nearest_value(
                version_starts,
                "customer_id",
                ["valid_from"],
                "valid_to",
                col("valid_from"),
                later=True,
            )
            revision = (self.versions.progress or 0) + 1
            versions = versions.withColumn("revision", lit(revision))
            self.versions.append(
                versions.select(self.versions.schema.names), step=revision
            )
            self._saves.append(new_updates)


def customer_history_build(
    spark: SparkSession, source: Source, *, loads: int = 3, output: OutputPath = None
) -> DataFrame:
    """Build the history of each customer's country, birth date and gender, with purchase totals.

    Profile updates are applied in ``loads`` batches of ascending ``update_id``. A version is valid
    from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Invoices dated before a customer's
    first version are excluded.
    """
    store = open_store(spark, source)
    history = CustomerHistory(
        spark, resolve_output_folder(spark, output, "customer_history")
    )
    updates = store["profile_update"]
    update_id = col("update_id")
    min_id, max_id = updates.agg(F.min(update_id), F.max(update_id)).first()
    if min_id is not None:
        bounds = [min_id + (max_id - min_id + 1) * i // loads for i in range(loads + 1)]
        for start, end in zip(bounds, bounds[1:]):
            history.load(updates.filter(update_id.between(start, end - 1)))
    return _attribute_invoices_to_versions(
        history.versions.read().drop("revision"), get_dated_invoices(store)
    )


def _attribute_invoices_to_versions(
    versions: DataFrame, invoices: DataFrame
) -> DataFrame:
    version_starts = versions.selectExpr(
        "customer_id", "valid_from AS moment", "0L AS invoices"
    )
    purchases = (
        invoices.dropna(subset="customer_id")
        .groupBy("customer_id", col("invoice_date").alias("moment"))
        .agg(count("*").alias("invoices"), F.sum(to_cents("total")).alias("revenue"))
    )
    events = version_starts.unionByName(purchases, allowMissingColumns=True)
    version_start_time = when(col("invoices") == 0, col("moment"))
    totals = (
        add_nearest_value(
            events,
            "customer_id",
            ["moment", "invoices"],
            "in_force",
            version_start_time,
        )
        .groupBy(
            "customer_id", coalesce(version_start_time, "in_force").alias("valid_from")
        )
        .agg(
            F.sum("invoices").alias("total_invoices"),
            cents_to_decimal(zeroifnull(F.sum("revenue"))).alias("total_revenue"),
        )
    )
    return versions.join(totals, ["customer_id", "valid_from"])
