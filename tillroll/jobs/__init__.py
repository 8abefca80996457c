"""Jobs that write tables. Each can be interrupted and rerun without losing or duplicating rows."""

from tillroll.jobs.analysis import store_analysis_run
from tillroll.jobs.cleaning import clean_store_publish
from tillroll.jobs.enrichment import customer_profile_upsert, release_year_backfill
from tillroll.jobs.exports import campaign_audiences, sales_fact_build
from tillroll.jobs.history import customer_history_build
from tillroll.jobs.invoices import invoice_merge, monthly_revenue_refresh
from tillroll.jobs.repair import repair_table

__all__ = [
    "campaign_audiences",
    "clean_store_publish",
    "customer_history_build",
    "customer_profile_upsert",
    "invoice_merge",
    "monthly_revenue_refresh",
    "release_year_backfill",
    "repair_table",
    "sales_fact_build",
    "store_analysis_run",
]
