"""Per-customer metrics computed from the invoice stream.

State per customer is bounded, regardless of invoice count. It is also kept for unknown customer
ids, since a customer record can arrive after its first invoice; results include only known
customers. Each batch appends its own changes and never rewrites other customers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, zeroifnull

from tillroll.functions.dates import subtract_months
from tillroll.functions.money import MONEY_TYPE, to_cents, cents_to_decimal
from tillroll.operators.ranking import first_per_group
from tillroll.operators.reductions import Reduction, earliest, highest, spells, totals
from tillroll.plans.buyers import is_vip, churn_status
from tillroll.policy import CHURN_MONTHS, IDLE_DAYS, VIP_MIN_PURCHASES, VIP_MIN_SPEND
from tillroll.sources.folders import Folder
from tillroll.sources.scratch import OutputPath, resolve_output_folder
from tillroll.sources.store import open_store
from tillroll.sources.stored_table import StoredTable
from tillroll.streaming.runner import CATCH_UP, Pace, read_stream, run_stream


def stream_customer_status(
    spark: SparkSession,
    source: Folder,
    *,
    months: int = CHURN_MONTHS,
    output: OutputPath = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain purchase count, revenue and last purchase per customer in ``<output>/customers``.

    The churn cutoff advances with the latest invoice across all customers. Status is therefore
    computed at read time, to avoid rewriting every inactive customer on each batch.
    """
    folder = resolve_output_folder(spark, output, "customer_status")
    invoices_df = read_stream(spark, source, "invoice", pace).select(
        "customer_id",
        *_build_purchase_measures(),
        col("invoice_date").alias("last_purchase"),
    )
    reduction = Reduction.of(totals, maxima=["last_purchase"])
    table = _open_customer_table(f"{folder}/customers", invoices_df, reduction)
    run_stream(
        invoices_df,
        lambda batch_df, batch_id: table.append(batch_df, step=batch_id),
        folder,
        pace,
    )
    customers_df = table.read()
    cutoff = subtract_months(customers_df.agg(F.max("last_purchase")).scalar(), months)
    is_churned = col("last_purchase") < cutoff
    return _filter_known_customers(spark, source, customers_df).withColumn(
        "customer_status", churn_status(is_churned)
    )


def stream_vip_alerts(
    spark: SparkSession,
    source: Folder,
    *,
    min_spend: float = VIP_MIN_SPEND,
    min_purchases: int = VIP_MIN_PURCHASES,
    output: OutputPath = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the invoice that first qualified each customer as a VIP in ``<output>/alerts``.

    Every customer qualifies by their ``min_purchases``-th invoice, so only that many of their
    earliest invoices are retained. A late invoice is merged into this history and may update or
    retract the alert. A retraction is stored as a tombstone row with a null ``invoice_id``.
    """
    folder = resolve_output_folder(spark, output, "vip_alerts")
    invoices_df = _read_customer_invoice_stream(spark, source, pace).select(
        "customer_id", "invoice_id", "invoice_date", "total"
    )
    order_by = ["invoice_date", "invoice_id"]

    def get_first_qualifying_invoices(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("customer_id").orderBy(*order_by)
        running_totals_df = df.withColumns(
            {
                "purchases": count("*").over(window),
                "revenue": cents_to_decimal(
                    F.sum(zeroifnull(to_cents("total"))).over(window)
                ),
            }
        )
        meets_threshold = is_vip(
            col("revenue"), col("purchases"), min_spend, min_purchases
        )
        return first_per_group(
            running_totals_df.filter(meets_threshold), ["customer_id"], order_by
        ).drop("total")

    history_reduction = Reduction.of(earliest, by=order_by, count=min_purchases)
    history_table = _open_customer_table(
        f"{folder}/history", invoices_df, history_reduction
    )
    empty_alerts_df = get_first_qualifying_invoices(history_table.read([])).withColumn(
        "revision", lit(0).cast("long")
    )
    alerts_table = _open_customer_table(
        f"{folder}/alerts", empty_alerts_df, Reduction.of(highest, by="revision")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.append(batch_df, step=batch_id)
        alerted_df = (
            alerts_table.read_matching(batch_df)
            .dropna(subset="invoice_id")
            .select("customer_id")
        )
        updates_df = get_first_qualifying_invoices(
            history_table.read_matching(batch_df)
        ).join(alerted_df, "customer_id", "full")
        alerts_table.append(
            updates_df.withColumn("revision", lit(batch_id).cast("long")), step=batch_id
        )

    run_stream(invoices_df, process_batch, folder, pace)
    return _filter_known_customers(
        spark, source, alerts_table.read().dropna(subset="invoice_id").drop("revision")
    )


def stream_activity_spells(
    spark: SparkSession,
    source: Folder,
    *,
    days: int = IDLE_DAYS,
    output: OutputPath = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Sessionize each customer's invoices into activity spells in ``<output>/spells``.

    A spell ends after more than ``days`` days of inactivity. Each invoice starts as a one-day
    spell and is merged with adjacent spells, so a late invoice can extend a spell or merge two.
    """
    folder = resolve_output_folder(spark, output, "activity_spells")
    invoice_day = to_date("invoice_date")
    invoices_df = _read_customer_invoice_stream(spark, source, pace).select(
        "customer_id",
        invoice_day.alias("spell_start"),
        invoice_day.alias("spell_end"),
        *_build_purchase_measures(),
    )
    reduction = Reduction.of(spells, start="spell_start", end="spell_end", days=days)
    table = _open_customer_table(f"{folder}/spells", invoices_df, reduction)
    run_stream(
        invoices_df,
        lambda batch_df, batch_id: table.append(batch_df, step=batch_id),
        folder,
        pace,
    )
    return _filter_known_customers(spark, source, table.read())


def _open_customer_table(
    folder: str, template_df: DataFrame, reduction: Reduction
) -> StoredTable:
    spark = template_df.sparkSession
    return StoredTable(
        spark, folder, template_df.schema, bucket_by="customer_id", reduction=reduction
    )


def _read_customer_invoice_stream(
    spark: SparkSession, source: Folder, pace: Pace
) -> DataFrame:
    invoices_df = read_stream(spark, source, "invoice", pace)
    return invoices_df.dropna(subset=["customer_id", "invoice_date"])


def _build_purchase_measures() -> list[Column]:
    return [
        lit(1).cast("long").alias("total_purchases"),
        col("total").cast(MONEY_TYPE).alias("total_revenue"),
    ]


def _filter_known_customers(
    spark: SparkSession, source: Folder, df: DataFrame
) -> DataFrame:
    return df.join(open_store(spark, source)["store_customer"], "customer_id", "semi")
