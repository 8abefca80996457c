"""Validate models against held-out outcomes and independent reference calculations."""

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, datediff

from tests.helpers import connect_duckdb, collect_rows
from tests.stores import NOW, generate_dirty_store, write_store
from tillroll import Store, StoredTable, models

HISTORIES_SQL = """
    WITH aged AS (
        SELECT customer_id, coalesce(total, 0) AS amount,
               (SELECT max(invoice_date)::DATE - 180 FROM invoice) - invoice_date::DATE AS early
        FROM invoice JOIN store_customer USING (customer_id) WHERE invoice_date IS NOT NULL
    )
    SELECT customer_id, customer_id % 5 = 0 AS held_out, min(early) > 0 AS churned,
           min(early) FILTER (early > 0) AS idle_days, max(early) - idle_days AS tenure_days,
           count(*) FILTER (early > 0) AS purchases,
           greatest(sum(amount) FILTER (early > 0), 0) AS revenue,
           coalesce(sum(amount) FILTER (early <= 0), 0) AS actual_revenue
    FROM aged GROUP BY customer_id HAVING purchases > 0 ORDER BY customer_id
"""


def to_pandas_by_customer(df):
    return df.orderBy("customer_id").toPandas()


def read_rows_by_key(spark, folder) -> dict:
    return {row[0]: row for row in StoredTable(spark, folder).read().collect()}


def roc_area(scores, labels) -> float:
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


@pytest.mark.parametrize("store", ["sample", "messy"])
def test_all_customers_with_history_are_scored_and_correctly_labeled(
    spark, request, store
):
    folder = request.getfixturevalue(store)
    truth = connect_duckdb(folder).sql(HISTORIES_SQL).df()
    churn_predictions = to_pandas_by_customer(models.churn_prediction(spark, folder))
    value_predictions = to_pandas_by_customer(
        models.future_value_prediction(spark, folder)
    )

    for result, label_col in (
        (churn_predictions, "churned"),
        (value_predictions, "actual_revenue"),
    ):
        for column in ("customer_id", "held_out", label_col):
            assert list(result[column].astype(float)) == pytest.approx(
                list(truth[column] * 1.0)
            )
    assert churn_predictions.churn_probability.between(0, 1).all()
    assert value_predictions.predicted_revenue.between(
        0, np.inf, inclusive="left"
    ).all()


def test_churn_model_beats_baselines_on_held_out_customers(spark, sample, tmp_path):
    truth = connect_duckdb(sample).sql(HISTORIES_SQL).df()
    scores = to_pandas_by_customer(
        models.churn_prediction(spark, sample, output=tmp_path)
    )
    is_held_out = truth.held_out
    labels = truth.churned[truth.held_out]
    model_auc = roc_area(scores.churn_probability[is_held_out], labels)
    baseline_auc = roc_area(truth.idle_days[is_held_out], labels)
    mse = ((scores.churn_probability[is_held_out] - labels) ** 2).mean()

    assert model_auc >= baseline_auc
    assert mse < ((truth.churned[~is_held_out].mean() - labels) ** 2).mean()
    metrics = read_rows_by_key(spark, tmp_path / "quality")
    assert metrics["model"].roc_area == pytest.approx(model_auc, abs=1e-3)
    assert metrics["model"].mean_squared_error == pytest.approx(mse)
    assert metrics["idle_days"].roc_area == pytest.approx(baseline_auc)


def test_value_model_beats_constant_baselines_on_held_out_customers(
    spark, sample, tmp_path
):
    result = to_pandas_by_customer(
        models.future_value_prediction(spark, sample, output=tmp_path)
    )
    is_held_out = result.held_out
    actual = result.actual_revenue.astype(float)
    predictions = dict(
        model=result.predicted_revenue,
        zero=0,
        training_mean=actual[~is_held_out].mean(),
    )
    mae = {
        name: (actual - predicted)[is_held_out].abs().mean()
        for name, predicted in predictions.items()
    }

    assert mae["model"] < min(mae["zero"], mae["training_mean"])
    metrics = read_rows_by_key(spark, tmp_path / "quality")
    assert {
        name: row.mean_absolute_error for name, row in metrics.items()
    } == pytest.approx(mae)


@pytest.mark.parametrize(
    "job", [models.churn_prediction, models.future_value_prediction]
)
def test_held_out_labels_do_not_leak_into_training(spark, messy, job):
    store = Store.from_folder(spark, messy).at(NOW)
    is_held_out_outcome = (col("customer_id") % 5 == 0) & (
        datediff(store.now, "invoice_date") <= 180
    )
    masked_store = store.replacing(invoice=store["invoice"].where(~is_held_out_outcome))

    full_result, masked_result = (
        to_pandas_by_customer(job(spark, source)) for source in (store, masked_store)
    )

    assert not full_result.iloc[:, 2].equals(masked_result.iloc[:, 2])
    assert list(full_result.iloc[:, 3]) == pytest.approx(list(masked_result.iloc[:, 3]))


def test_customer_outlook_beats_baselines_in_six_month_backtest(spark, sample):
    truth = connect_duckdb(sample).sql(HISTORIES_SQL).df()
    [(as_of_date,)] = (
        connect_duckdb(sample)
        .sql("SELECT max(invoice_date)::DATE - 181 FROM invoice")
        .fetchall()
    )
    store = Store.from_folder(spark, sample).at(f"{as_of_date} 23:59:59.999999")

    outlook = to_pandas_by_customer(models.customer_outlook(spark, store))

    assert list(outlook.customer_id) == list(truth.customer_id)
    baseline_auc = roc_area(truth.idle_days, truth.churned)
    assert roc_area(outlook.churn_probability, truth.churned) >= baseline_auc
    mae = (outlook.predicted_revenue - truth.actual_revenue).abs().mean()
    assert mae < truth.actual_revenue.abs().mean()


@pytest.mark.parametrize("store", ["sample", "messy"])
def test_churn_drivers_match_newtons_method_solution(spark, request, store):
    folder = request.getfixturevalue(store)
    truth = connect_duckdb(folder).sql(HISTORIES_SQL).df()
    log_features = np.log1p(
        truth[["idle_days", "tenure_days", "purchases", "revenue"]].astype(float)
    )
    features = (
        ((log_features - log_features.mean()) / log_features.std())
        .assign(intercept=1.0)
        .to_numpy()
    )
    l2_penalty = np.diag([0.01] * 4 + [0])
    weights = np.zeros(5)
    for _ in range(25):
        probability = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probability - truth.churned) / len(truth)
            + l2_penalty @ weights
        )
        hessian = (features.T * probability * (1 - probability)) @ features / len(
            truth
        ) + l2_penalty
        weights -= np.linalg.solve(hessian, gradient)

    expected = dict(zip(log_features.columns, np.exp(weights)))
    assert dict(collect_rows(models.churn_drivers(spark, folder))) == pytest.approx(
        expected, rel=1e-6
    )


def test_models_handle_store_with_no_churned_customers(spark, tmp_path):
    purchases = [
        (customer_id, days_ago) for customer_id in (1, 2, 5) for days_ago in (0, 300)
    ]
    invoices = [
        (
            invoice_id,
            customer_id,
            NOW - timedelta(days_ago),
            None,
            None,
            None,
            Decimal(3),
        )
        for invoice_id, (customer_id, days_ago) in enumerate(purchases)
    ]
    folder = write_store(tmp_path, store_customer=[(1,), (2,), (5,)], invoice=invoices)

    assert models.churn_drivers(spark, folder).isEmpty()
    outlook = to_pandas_by_customer(models.customer_outlook(spark, folder))
    assert list(outlook.churn_probability) == [0, 0, 0]
    assert list(outlook.predicted_revenue) == pytest.approx([3, 3, 3])


@pytest.mark.parametrize("store", ["sample", "messy"])
def test_taste_segments_are_compact_and_match_written_summary(
    spark, request, tmp_path, store
):
    folder = request.getfixturevalue(store)
    lines = connect_duckdb(folder).sql("""
        SELECT customer_id, genre_id
        FROM invoice_line JOIN (SELECT DISTINCT * FROM track) USING (track_id)
        JOIN genre USING (genre_id) JOIN invoice USING (invoice_id)
        JOIN store_customer USING (customer_id)
        """)
    counts = lines.df().value_counts().unstack(fill_value=0).sort_index()
    genre_shares = counts.div(counts.sum(axis=1), axis=0)

    result = to_pandas_by_customer(
        models.taste_segments(spark, folder, output=tmp_path)
    )

    assert (
        dict(zip(result.customer_id, result.line_count)) == counts.sum(axis=1).to_dict()
    )
    centroids = genre_shares.groupby(result.segment.to_numpy()).mean()
    assert list(centroids.index) == list(range(6))
    distances = np.linalg.norm(
        genre_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.distance) == pytest.approx(
        distances[result.index, result.segment], abs=1e-9
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.7 * (
        (genre_shares - genre_shares.mean()) ** 2
    ).to_numpy().sum()
    for segment, row in read_rows_by_key(spark, tmp_path / "segments").items():
        assert row.customers == (result.segment == segment).sum()
        reported_shares = [row.genre_shares[genre] for genre in centroids.columns]
        assert reported_shares == pytest.approx(list(centroids.loc[segment]))


@pytest.mark.parametrize("genres", [[1], [1, 1, 1], [1, 1, 2]])
def test_each_distinct_vector_gets_own_segment_when_fewer_than_k(
    spark, tmp_path, genres
):
    folder = write_store(
        tmp_path,
        genre=[(1, "Rock"), (2, "Jazz")],
        track=[(1, "One", None, 1), (2, "Two", None, 2)],
        store_customer=[(i,) for i in range(len(genres))],
        invoice=[(i, i) for i in range(len(genres))],
        invoice_line=list(enumerate(genres)),
    )
    result = to_pandas_by_customer(models.taste_segments(spark, folder))
    assert result.segment.nunique() == len(set(genres))
    assert list(result.distance) == [0] * len(genres)


@pytest.mark.parametrize("sold", [1, 10_001])
def test_taste_segments_support_high_genre_cardinality(spark, tmp_path, sold):
    folder = write_store(
        tmp_path,
        genre=[(i,) for i in range(10_001)],
        track=[(i, None, None, i) for i in range(sold)],
        store_customer=[(0,), (1,)],
        invoice=[(0, 0), (1, 1)],
        invoice_line=[(0, 0), *((1, i) for i in range(sold))],
    )
    result = to_pandas_by_customer(models.taste_segments(spark, folder))
    assert list(result.line_count) == [1, sold]
    assert result.segment.nunique() == min(sold, 2)
    assert list(result.distance) == [0, 0]


def test_segment_forecast_totals_reconcile_and_backtest_matches_actuals(
    spark, samples, tmp_path
):
    folder = samples / "sf0.1"
    outcomes = connect_duckdb(folder).sql("""
        SELECT customer_id, country, count(*) FILTER (NOT recent) AS purchases,
               coalesce(sum(total) FILTER (recent), 0)::DOUBLE AS actual
        FROM (SELECT *, invoice_date::DATE >= max(invoice_date::DATE) OVER () - 180 AS recent
              FROM invoice WHERE invoice_date IS NOT NULL)
        JOIN store_customer USING (customer_id) GROUP BY ALL
        """).df()
    held_out = outcomes[(outcomes.purchases > 0) & (outcomes.customer_id % 5 == 0)]

    result = models.segment_value_forecast(spark, folder, output=tmp_path).toPandas()

    totals = result.groupby(["period", "dimension"])[
        ["customers", "expected_revenue"]
    ].sum()
    assert list(totals.customers) == [len(held_out)] * 4 + [len(outcomes)] * 4
    backtest, forecast = (
        totals.expected_revenue[period] for period in ("backtest", "forecast")
    )
    assert list(backtest) == pytest.approx([held_out.actual.sum()] * 4, rel=0.1)
    assert list(forecast) == pytest.approx([forecast.mean()] * 4)
    assert 0.7 < forecast.mean() / outcomes.actual.sum() < 1.1
    for row in result.query(
        "period == 'backtest' and dimension == 'country'"
    ).itertuples():
        actual = held_out.actual[held_out.country == row.segment]
        if len(actual) >= 200:
            tolerance = 0.1 * actual.sum() + 3 * np.linalg.norm(actual)
            assert float(row.actual_revenue) == pytest.approx(actual.sum())
            assert row.expected_revenue == pytest.approx(actual.sum(), abs=tolerance)
    (metrics,) = read_rows_by_key(spark, tmp_path / "quality").values()
    assert metrics.relative_error == pytest.approx(
        backtest.mean() / held_out.actual.sum() - 1
    )


def test_each_customer_is_a_centroid_when_fewer_than_k(spark, tmp_path):
    folder = write_store(tmp_path, **generate_dirty_store(seed=11, nulls=0.02, size=6))
    result = to_pandas_by_customer(models.taste_segments(spark, folder))
    assert 1 < len(result) < 6
    assert (result.distance == 0).all()
