"""Prediction of future revenue per customer."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from tillroll.models.churn import fit_churn
from tillroll.models.history import (
    Scorer,
    build_behaviour_features,
    build_customer_histories,
    assemble_features,
)
from tillroll.models.outputs import save_and_log_summary, save
from tillroll.policy import IDLE_DAYS
from tillroll.sources.scratch import OutputPath, resolve_output_folder
from tillroll.sources.store import Source, open_store

# The scale of a logistic distribution with a standard deviation of 1.
_LOGISTIC_SCALE = math.sqrt(3) / math.pi


def future_value_prediction(
    spark: SparkSession,
    source: Source,
    *,
    days: int = IDLE_DAYS,
    output: OutputPath = None
) -> DataFrame:
    """Predict each customer's revenue in the last ``days`` from prior history, alongside actuals.

    Writes predictions to ``<output>/predictions`` and holdout error to ``<output>/quality``.
    """
    folder = resolve_output_folder(spark, output, "future_value")
    histories_df = build_customer_histories(open_store(spark, source), days)
    predictions_df = save(
        histories_df.transform(fit_revenue(histories_df)), folder, "predictions"
    )
    save_and_log_summary(evaluate_revenue_model(predictions_df), folder, "quality")
    return predictions_df.select(
        "customer_id", "held_out", "actual_revenue", "predicted_revenue"
    )


def customer_outlook(
    spark: SparkSession, source: Source, *, days: int = IDLE_DAYS
) -> DataFrame:
    """Predict each buyer's churn probability and revenue for the ``days`` after the latest invoice.

    Trains with labels from the last ``days``, as in ``churn_prediction`` and
    ``future_value_prediction``, then scores every buyer on their full history.
    """
    store = open_store(spark, source)
    score = fit_revenue(build_customer_histories(store, days))
    outlook_df = score(build_customer_histories(store, days, up_to_now=True))
    return outlook_df.select("customer_id", "churn_probability", "predicted_revenue")


def fit_revenue(histories_df: DataFrame) -> Scorer:
    """Fit a model for ``predicted_revenue``: the median outcome, which minimises absolute error.

    This is a hurdle model: a classifier predicts whether a customer will buy, and a regression
    predicts log revenue if they do. The median is zero when churn probability is at least 0.5.
    Medians suit per-customer decisions, but their sum underestimates total revenue.
    """
    score_churn = fit_churn(histories_df)
    score_log_revenue, rmse = _fit_log_revenue(
        histories_df.filter(~col("held_out") & ~col("churned"))
    )

    # Churn puts probability mass p at zero, which shifts the median to a lower quantile of the
    # purchase amounts. With logistic errors, the shift is log(1 - 2p) times the scale.
    margin = 1 - 2 * col("churn_probability")
    median = expm1(col("prediction") + rmse * _LOGISTIC_SCALE * log(margin))
    predicted = greatest(when(margin > 0, median), lit(0.0)).alias("predicted_revenue")

    def score(df: DataFrame) -> DataFrame:
        return score_log_revenue(score_churn(df)).select(
            *df.columns, "churn_probability", predicted
        )

    return score


def _fit_log_revenue(retained_df: DataFrame) -> tuple[Scorer, float]:
    """Fit a regression that outputs log revenue as ``prediction``; return its scorer and RMSE."""
    revenue = greatest(col("actual_revenue").cast("double"), lit(0.0))
    train_df = retained_df.withColumn("label", log1p(revenue))
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lambda df: df.withColumn("prediction", lit(max_label or 0.0)), 0.0
    regression = LinearRegression(regParam=1e-3, solver="normal")
    model = regression.fit(assemble_features(train_df, build_behaviour_features()))
    rmse = model.summary.rootMeanSquaredError
    return (
        lambda df: model.transform(assemble_features(df, build_behaviour_features())),
        rmse,
    )


def evaluate_revenue_model(predictions_df: DataFrame) -> DataFrame:
    """Compute holdout MAE for the ``model`` and the ``zero`` and ``training_mean`` baselines."""
    actual = col("actual_revenue").cast("double")
    predictors = {
        "model": col("predicted_revenue"),
        "zero": lit(0.0),
        "training_mean": predictions_df.filter(~col("held_out"))
        .agg(avg(actual))
        .scalar(),
    }
    return (
        predictions_df.filter("held_out")
        .withColumns(predictors)
        .unpivot("actual_revenue", list(predictors), "predictor", "predicted")
        .groupBy("predictor")
        .agg(
            count("*").alias("customers"),
            avg(F.abs(col("predicted") - actual)).alias("mean_absolute_error"),
        )
    )
