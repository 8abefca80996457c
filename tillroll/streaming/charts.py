"""Weekly track charts computed from the invoice and invoice line streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, trunc, when

from tillroll.functions.dates import trunc_to_week
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.catalogue import TRACK, names
from tillroll.policy import HOME_MARKET
from tillroll.sources.folders import Folder
from tillroll.sources.scratch import OutputPath, resolve_output_folder, scratch_tables
from tillroll.sources.store import open_store
from tillroll.sources.stored_table import StoredTable
from tillroll.streaming.runner import CATCH_UP, Pace, read_stream, run_stream


def stream_weekly_top_tracks(
    spark: SparkSession,
    source: Folder,
    *,
    country: str = HOME_MARKET,
    k: int = 5,
    output: OutputPath = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the weekly top ``k`` tracks by units billed to ``country`` in ``<output>/charts``.

    A line may arrive at any time before or after its invoice, so a stream-stream join would keep
    every line in state indefinitely. Instead, lines are buffered only until their invoice arrives.
    """
    folder = resolve_output_folder(spark, output, "weekly_top_tracks")
    is_target_country = col("billing_country") == country
    invoices_df = read_stream(spark, source, "invoice", pace).select(
        "invoice_id",
        when(is_target_country, trunc_to_week("invoice_date")).alias("week_start"),
    )
    lines_df = (
        read_stream(spark, source, "invoice_line", pace)
        .dropna(subset=["invoice_id", "track_id"])
        .select("invoice_id", "track_id", col("quantity").cast("long").alias("units"))
    )
    weekly_charts = WeeklyCharts(spark, folder, k)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_line = col("track_id").isNotNull()
        weekly_charts.apply(
            batch_df.filter(~is_line).select(invoices_df.columns),
            batch_df.filter(is_line).select(lines_df.columns),
            names(open_store(spark, source), TRACK),
            batch_id,
        )

    run_stream(
        invoices_df.unionByName(lines_df, allowMissingColumns=True),
        process_batch,
        folder,
        pace,
    )
    return weekly_charts.charts.read().drop("quarter")


class WeeklyCharts:
    """State and output tables for the weekly charts.

    ``invoices`` stores every invoice seen, with its week if it qualifies for the charts. ``waiting``
    buffers lines whose invoice has not arrived, and ``units`` stores units sold per week and track.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int):
        self._spark, self._k = spark, k
        self.invoices = StoredTable(
            spark,
            f"{folder}/invoices",
            "invoice_id bigint, week_start date",
            bucket_by="invoice_id",
        )
        self.waiting = StoredTable(
            spark,
            f"{folder}/waiting",
            "invoice_id bigint, track_id bigint, units bigint",
            bucket_by="invoice_id",
        )
        self.units = StoredTable(spark, f"{folder}/units", partition_by="quarter")
        self.charts = StoredTable(
            spark,
            f"{folder}/charts",
            "week_start date, chart_position bigint, track_id bigint, track_name string, "
            "total_units_sold bigint, quarter date",
            partition_by="quarter",
        )

    def apply(
        self,
        invoices_df: DataFrame,
        lines_df: DataFrame,
        tracks_df: DataFrame,
        batch_id: int,
    ) -> None:
        """Process one micro-batch and recompute the charts for quarters with new sales."""
        if self.invoices.has_applied(batch_id):
            return
        if not self.waiting.has_applied(batch_id):
            invoice_ids_df = invoices_df.select("invoice_id").union(
                lines_df.select("invoice_id")
            )
            partitions = self.invoices.partitions_of(invoice_ids_df)
            known_invoices_df = (
                self.invoices.read(partitions)
                .unionByName(invoices_df)
                .withColumn("seen", lit(True))
            )
            pending_lines_df = self.waiting.read(partitions).unionByName(lines_df)
            with scratch_tables(self._spark) as checkpoint:
                joined_df = lookup_join(
                    pending_lines_df, known_invoices_df, "invoice_id", "left"
                )
                is_unmatched = col("seen").isNull()
                is_eligible = col("week_start").isNotNull()
                joined_df = checkpoint(joined_df.filter(is_unmatched | is_eligible))
                self._chart(joined_df.filter(is_eligible), tracks_df, batch_id)
                unmatched_df = joined_df.filter(is_unmatched).select(lines_df.columns)
                self.waiting.replace(unmatched_df, partitions, progress=batch_id)
        self.invoices.append(invoices_df, step=batch_id)

    def _chart(self, sales_df: DataFrame, tracks_df: DataFrame, batch_id: int) -> None:
        sales_df = sales_df.withColumn("quarter", trunc("week_start", "quarter"))
        self.units.append(_aggregate_weekly_units(sales_df), step=batch_id)
        quarters = self.units.last_touched
        charts_df = top_k_per_group(
            _aggregate_weekly_units(self.units.read(quarters)).join(
                tracks_df, "track_id"
            ),
            ["week_start"],
            [desc("units"), "track_id"],
            self._k,
            position="chart_position",
        ).withColumnRenamed("units", "total_units_sold")
        self.charts.replace(charts_df.select(self.charts.schema.names), quarters)


def _aggregate_weekly_units(df: DataFrame) -> DataFrame:
    return df.groupBy("quarter", "week_start", "track_id").agg(
        F.sum("units").alias("units")
    )
