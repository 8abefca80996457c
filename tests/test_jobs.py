"""Test batch job outputs, crash recovery and idempotency."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
    run_with_crashes,
    crash_after_commits,
)
from tests.stores import NOW, generate_dirty_store, write_rows, write_store
from tillroll import Store, StoredTable, jobs
from tillroll.jobs.cleaning import clean_store
from tillroll.jobs.history import CustomerHistory


def read_stored_table(spark, folder):
    return StoredTable(spark, folder).read()


@pytest.mark.parametrize(
    "job",
    [
        jobs.invoice_merge,
        jobs.monthly_revenue_refresh,
        jobs.release_year_backfill,
        jobs.customer_profile_upsert,
        jobs.campaign_audiences,
        jobs.sales_fact_build,
        jobs.clean_store_publish,
        jobs.customer_history_build,
    ],
)
def test_jobs_are_idempotent_across_crashes_and_reruns(spark, messy, tmp_path, job):
    assert run_with_crashes(lambda: job(spark, messy, output=tmp_path)) > 0
    assert_matches_sql(job(spark, messy, output=tmp_path), job, messy)


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (jobs.invoice_merge, "invoice_feed"),
        (jobs.release_year_backfill, "album_release"),
        (jobs.customer_profile_upsert, "profile_update"),
    ],
)
def test_out_of_order_incremental_loads_match_full_load(
    spark, messy, tmp_path, job, log
):
    tables = generate_dirty_store(seed=1)
    for batch in (0, 1):
        source = write_store(
            tmp_path / f"in{batch}", **tables | {log: tables[log][batch::2]}
        )
        result_df = job(spark, source, output=tmp_path / "parts")
    assert_matches_sql(result_df, job, messy)

    job(spark, messy, output=tmp_path / "whole")
    incremental_df, full_df = (
        read_stored_table(spark, tmp_path / run / "quarantine")
        for run in ("parts", "whole")
    )
    assert incremental_df.count() == full_df.count() > 0
    assert incremental_df.exceptAll(full_df).isEmpty()


def test_invalid_notices_are_quarantined_once_with_reason(spark, tmp_path):
    sent_at = datetime(2020, 1, 1)
    # The malformed years are synthetic test data.
    album_years = [
        (1, " 1999 "),
        (1, "2021"),
        (1, "1899"),
        (1, "c. 2004"),
        (1, None),
        (2, "2004"),
    ]
    notices = [
        (i, album_id, sent_at, "Ash", year)
        for i, (album_id, year) in enumerate(album_years)
    ]
    source = write_store(
        tmp_path / "in", album=[(1, "Blue", 5)], album_release=notices * 2
    )

    albums_df = jobs.release_year_backfill(spark, source, output=tmp_path)

    assert collect_rows(albums_df) == [(1, "Blue", 5, 1999)]
    quarantined_df = read_stored_table(spark, tmp_path / "quarantine").select(
        "notice_id", "reason"
    )
    assert sorted(collect_rows(quarantined_df)) == [
        (1, "implausible_year"),
        (2, "implausible_year"),
        (3, "unreadable_year"),
        (4, "unreadable_year"),
        (5, "unknown_album"),
    ]


def test_late_arriving_invoice_rewrites_only_its_month_partition(spark, tmp_path):
    def make_invoice(invoice_id, month):
        return (invoice_id, 1, datetime(2024, month, 5), "USA", None, None, Decimal(2))

    initial_invoices = [make_invoice(1, 1), make_invoice(2, 2), make_invoice(3, 3)]
    source = write_store(tmp_path / "in", invoice=initial_invoices)
    initial_files = set(
        jobs.monthly_revenue_refresh(spark, source, output=tmp_path).inputFiles()
    )
    write_rows(
        source / "invoice.parquet", "invoice", [*initial_invoices, make_invoice(4, 1)]
    )

    refreshed_df = jobs.monthly_revenue_refresh(spark, source, output=tmp_path)

    (rewritten_file,) = set(refreshed_df.inputFiles()) - initial_files
    assert "invoice_month=2024-01-01" in rewritten_file
    assert min(collect_rows(refreshed_df)) == (
        date(2024, 1, 1),
        "USA",
        2,
        1,
        Decimal(4),
    )


def test_month_filter_prunes_fact_table_partitions(spark, messy, tmp_path):
    jobs.sales_fact_build(spark, messy, output=tmp_path)
    may_df = read_stored_table(spark, tmp_path).filter(
        col("invoice_month") == date(2024, 5, 1)
    )
    assert (
        "2024-05-01"
        in get_physical_plan(may_df).split("PartitionFilters")[1].split("]")[0]
    )
    assert not may_df.isEmpty()


def test_customers_who_no_longer_qualify_are_removed_from_campaign(spark, tmp_path):
    customers = [(1, "Ada", "Ash", "USA"), (2, "Bo", "Birch", "USA")]
    invoices = [(1, 1, datetime(2020, 1, 1)), (2, 2, NOW)]
    lapsed_store = write_store(
        tmp_path / "lapsed", store_customer=customers, invoice=invoices
    )
    reactivated_store = write_store(
        tmp_path / "back", store_customer=customers, invoice=[*invoices, (3, 1, NOW)]
    )

    initial_df = jobs.campaign_audiences(spark, lapsed_store, output=tmp_path)
    assert collect_rows(initial_df) == [("win_back", 1, "Ada Ash", "USA")]
    assert jobs.campaign_audiences(spark, reactivated_store, output=tmp_path).isEmpty()


def test_repair_is_idempotent_and_quarantines_null_keys(spark, messy, tmp_path):
    jobs.repair_table(spark, messy, output=tmp_path)
    repaired = {
        table: read_stored_table(spark, tmp_path / table)
        for table in ("track", "playlist", "artist")
    }
    rerun_df = jobs.repair_table(spark, Store.from_frames(**repaired))
    assert_matches_sql(rerun_df, jobs.repair_table, messy)
    null_key_rows = (
        connect_duckdb(messy).sql("FROM playlist WHERE playlist_id IS NULL").fetchall()
    )
    assert (
        read_stored_table(spark, tmp_path / "playlist_quarantine").count()
        == len(null_key_rows)
        > 0
    )


@pytest.mark.parametrize("job", [jobs.sales_fact_build, jobs.campaign_audiences])
def test_crash_and_reruns_leave_single_plain_parquet_export(
    spark, messy, tmp_path, job
):
    (tmp_path / "notes.txt").write_text("mine")
    with crash_after_commits(commits=0), pytest.raises(SimulatedCrash):
        job(spark, messy, output=tmp_path)

    job(spark, messy, output=tmp_path)
    columns = job(spark, messy, output=tmp_path).columns

    export_path = StoredTable(spark, tmp_path).location
    assert_matches_sql(spark.read.parquet(export_path).select(columns), job, messy)
    assert list(map(str, (tmp_path / "data").iterdir())) == [export_path]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_clean_store_publish_is_crash_safe_and_idempotent(
    spark, messy, empty, tmp_path
):
    summary_df = jobs.clean_store_publish(spark, messy, output=tmp_path)
    with crash_after_commits(commits=0), pytest.raises(SimulatedCrash):
        jobs.clean_store_publish(spark, empty, output=tmp_path)

    rerun_df = jobs.clean_store_publish(spark, clean_store(spark, tmp_path))

    assert sorted(collect_rows(rerun_df)) == sorted(
        collect_rows(summary_df.filter("outcome = 'kept'"))
    )


def test_late_arriving_updates_split_shift_and_remove_history_versions(spark, tmp_path):
    history = CustomerHistory(spark, str(tmp_path))

    def load_and_get_versions(*updates):
        rows = [
            (n, 1, datetime(2024, 1, day), None, None, country)
            for n, day, country in updates
        ]
        source = write_store(
            tmp_path / f"in{len(list(tmp_path.iterdir()))}", profile_update=rows
        )
        history.load(Store.from_folder(spark, source)["profile_update"])
        return sorted(
            collect_rows(history.versions.read().select(F.day("valid_from"), "country"))
        )

    assert load_and_get_versions((1, 1, "A"), (2, 9, "A")) == [(1, "A")]
    assert load_and_get_versions((3, 5, "B")) == [(1, "A"), (5, "B"), (9, "A")]
    assert load_and_get_versions((4, 7, "A")) == [(1, "A"), (5, "B"), (7, "A")]
    assert (
        load_and_get_versions((5, 5, "A"))
        == load_and_get_versions((3, 5, "B"))
        == [(1, "A")]
    )
