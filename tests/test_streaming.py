"""Streaming results must be independent of arrival order, batch size and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import collect_rows, small_buckets
from tests.stores import write_rows
from tillroll import Pace, StoredTable, streaming
from tillroll.jobs import invoice_merge
from tillroll.streaming.runner import CheckpointMissingError

STREAMED_TABLES = {
    streaming.stream_daily_revenue: ["invoice"],
    streaming.stream_customer_status: ["invoice"],
    streaming.stream_vip_alerts: ["invoice"],
    streaming.stream_activity_spells: ["invoice"],
    streaming.stream_feed_ingest: ["invoice_feed"],
    streaming.stream_net_revenue: ["invoice_feed"],
    streaming.stream_genre_pairs: ["invoice_line"],
    streaming.stream_weekly_top_tracks: ["invoice", "invoice_line"],
}


def append_source_file(source, table, rows):
    """Write ``rows`` to a new Parquet file in the table's source folder."""
    folder = source / f"{table}.parquet"
    write_rows(folder / "_draft", table, rows)
    (folder / "_draft").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def make_invoice_row(invoice_id, day_offset, total):
    return (
        invoice_id,
        1,
        datetime(2024, 1, 1) + timedelta(day_offset),
        "USA",
        None,
        None,
        Decimal(total),
    )


def test_late_invoices_update_then_retract_alert(spark, tmp_path):
    append_source_file(tmp_path, "store_customer", [(1, "Ada", "Ash", "USA")])

    def ingest_and_get_alerts(*invoices):
        append_source_file(tmp_path, "invoice", invoices)
        alerts = streaming.stream_vip_alerts(spark, tmp_path, output=tmp_path / "out")
        return collect_rows(alerts.select("invoice_id", "purchases", "revenue"))

    assert ingest_and_get_alerts(
        make_invoice_row(1, 10, 60), make_invoice_row(2, 20, 40)
    ) == [(2, 2, 100)]
    assert ingest_and_get_alerts(
        make_invoice_row(3, 5, 45), make_invoice_row(4, 30, -500)
    ) == [(1, 2, 105)]
    assert ingest_and_get_alerts(make_invoice_row(5, 0, -50)) == []


def test_late_invoice_merges_two_activity_spells(spark, tmp_path):
    append_source_file(tmp_path, "store_customer", [(1, "Ada", "Ash", "USA")])

    def ingest_and_get_spells(*invoices):
        append_source_file(tmp_path, "invoice", invoices)
        return collect_rows(
            streaming.stream_activity_spells(spark, tmp_path, output=tmp_path / "out")
        )

    assert (
        len(
            ingest_and_get_spells(
                make_invoice_row(1, 0, 1), make_invoice_row(2, 360, 1)
            )
        )
        == 2
    )
    assert ingest_and_get_spells(make_invoice_row(3, 180, 1)) == [
        (1, date(2024, 1, 1), date(2024, 12, 26), 3, 3)
    ]
    with pytest.raises(ValueError, match="was built with"):
        streaming.stream_activity_spells(
            spark, tmp_path, days=30, output=tmp_path / "out"
        )


def test_unmatched_line_is_buffered_until_invoice_arrives(spark, tmp_path):
    append_source_file(tmp_path, "track", [(7, "Seven")])
    append_source_file(tmp_path, "invoice_line", [(1, 7, Decimal(1), 2)])

    def ingest_and_get_state(*invoices):
        append_source_file(tmp_path, "invoice", invoices)
        top_tracks = streaming.stream_weekly_top_tracks(
            spark, tmp_path, output=tmp_path / "out"
        )
        return (
            collect_rows(top_tracks),
            StoredTable(spark, tmp_path / "out/waiting").read().count(),
        )

    assert ingest_and_get_state() == ([], 1)
    expected_top_tracks = [(date(2024, 1, 1), 1, 7, "Seven", 2)]
    assert ingest_and_get_state(make_invoice_row(1, 6, 2)) == (expected_top_tracks, 0)


def test_stream_with_trigger_interval_processes_files_until_stopped(spark, tmp_path):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not StoredTable(spark, tmp_path / "out/daily_revenue").has_applied(
            batch_id
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    append_source_file(tmp_path, "invoice", [make_invoice_row(1, 0, 2)])
    options = {"output": tmp_path / "out", "pace": Pace(every="200 milliseconds")}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(streaming.stream_daily_revenue, spark, tmp_path, **options)
        try:
            wait_for_batch(0)
            append_source_file(tmp_path, "invoice", [make_invoice_row(2, 0, 3)])
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result()) == [(date(2024, 1, 1), "USA", 2, 5)]


def test_resuming_stream_requires_original_checkpoint(spark, tmp_path):
    def run_and_get_total_purchases():
        status = streaming.stream_customer_status(
            spark, tmp_path, output=tmp_path / "out"
        )
        return status.first().total_purchases

    append_source_file(tmp_path, "store_customer", [(1, "Ada", "Ash", "USA")])
    append_source_file(tmp_path, "invoice", [make_invoice_row(1, 0, 2)])
    assert run_and_get_total_purchases() == 1
    append_source_file(tmp_path, "invoice", [make_invoice_row(2, 0, 2)])

    (tmp_path / "out/checkpoint").rename(tmp_path / "backup")
    with pytest.raises(CheckpointMissingError):
        run_and_get_total_purchases()
    (tmp_path / "backup").rename(tmp_path / "out/checkpoint")
    assert run_and_get_total_purchases() == 2


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (streaming.stream_customer_status, ["customers"]),
        (streaming.stream_vip_alerts, ["history", "alerts"]),
        (streaming.stream_activity_spells, ["spells"]),
        (streaming.stream_net_revenue, ["ledger"]),
        (invoice_merge, ["invoice"]),
    ],
)
def test_small_batch_across_all_buckets_writes_only_changed_rows(
    spark, tmp_path, job, tables
):
    def ingest_and_count_rows_on_disk(customer_ids, day):
        rows = [
            (customer_id, customer_id, *make_invoice_row(0, day, 100)[2:])
            for customer_id in customer_ids
        ]
        append_source_file(
            tmp_path, "invoice", [(1000 * day + row[0], *row[1:]) for row in rows]
        )
        changes = [(1000 * day + row[0], row[2], "upsert", *row) for row in rows[:9]]
        append_source_file(tmp_path, "invoice_feed", changes)
        with small_buckets():
            job(spark, tmp_path, output=tmp_path / "out")
        files_per_table = [
            (tmp_path / "out" / table).rglob("*.parquet") for table in tables
        ]
        return [
            sum(pq.read_metadata(file).num_rows for file in files)
            for files in files_per_table
        ]

    append_source_file(
        tmp_path, "store_customer", [(customer_id,) for customer_id in range(640)]
    )

    counts_before = ingest_and_count_rows_on_disk(range(640), day=0)
    counts_after = ingest_and_count_rows_on_disk(range(0, 64, 16), day=1)

    assert counts_before == [649 if job is streaming.stream_net_revenue else 640] * len(
        tables
    )
    assert counts_after == [count + 4 for count in counts_before]
