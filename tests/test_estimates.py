"""Compare sketch-based estimates with exact results."""

import math
from itertools import combinations

import pytest

from tests.helpers import connect_duckdb, collect_rows
from tillroll.reports import customers


@pytest.fixture(params=["large sample", "messy"])
def folder(request, samples, messy):
    """Return the messy store or the large sample, since sketches are exact on small inputs."""
    return messy if request.param == "messy" else samples / "sf0.1"


def test_monthly_buyers_are_within_five_percent(spark, folder):
    monthly_buyers = connect_duckdb(folder).sql("""
        SELECT billing_country, year(invoice_date) * 12 + month(invoice_date), list(customer_id)
        FROM invoice WHERE invoice_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
        """)
    buyers = {
        (country, month): ids for country, month, ids in monthly_buyers.fetchall()
    }

    estimates = collect_rows(customers.approx_monthly_buyers(spark, folder))

    assert len(estimates) == len(buyers)
    for (
        country,
        month_start,
        invoice_count,
        monthly_estimate,
        trailing_estimate,
    ) in estimates:
        month = month_start.year * 12 + month_start.month
        trailing_buyers = set().union(
            *(buyers.get((country, month - lag), ()) for lag in range(6))
        )
        assert invoice_count == len(buyers[country, month])
        assert monthly_estimate == pytest.approx(
            len(set(buyers[country, month])), rel=0.05
        )
        assert trailing_estimate == pytest.approx(len(trailing_buyers), rel=0.05)


def test_spend_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, folder
):
    spend_by_country = connect_duckdb(folder).sql("""
        SELECT country, list(spend ORDER BY spend)
        FROM (SELECT customer_id, sum(total) AS spend FROM invoice GROUP BY ALL)
        JOIN store_customer USING (customer_id) WHERE spend IS NOT NULL GROUP BY ALL
        """)
    spends = dict(spend_by_country.fetchall())

    estimates = collect_rows(customers.approx_spend_quantiles(spark, folder))

    assert len(estimates) == 5 * len(spends)
    for country, percentile, count, spend in estimates:
        assert count == len(spends[country])
        min_rank = max(1, (percentile - 1) * count // 100)
        assert (
            spend
            in spends[country][min_rank - 1 : math.ceil((percentile + 1) * count / 100)]
        )


def test_audience_overlaps_are_within_five_percent_of_union_size(spark, folder):
    buyers_by_genre = connect_duckdb(folder).sql("""
        SELECT genre_id, list(DISTINCT customer_id)
        FROM invoice_line JOIN invoice USING (invoice_id) JOIN track USING (track_id)
        JOIN genre USING (genre_id) WHERE customer_id IS NOT NULL GROUP BY ALL
        """)
    audiences = {genre: set(ids) for genre, ids in buyers_by_genre.fetchall()}

    estimates = sorted(
        collect_rows(customers.approx_genre_audience_overlap(spark, folder))
    )

    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, overlap_estimate in estimates:
        union_size = len(audiences[a] | audiences[b])
        assert union_estimate == pytest.approx(union_size, rel=0.05)
        assert overlap_estimate == pytest.approx(
            len(audiences[a] & audiences[b]), abs=0.05 * union_size
        )
        assert 0 <= overlap_estimate <= union_estimate
