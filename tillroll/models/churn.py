"""Churn prediction and churn driver analysis."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    get,
    lit,
    log1p,
    posexplode,
    try_divide,
    when,
)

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

FEATURE_COLUMNS = ("idle_days", "tenure_days", "purchases", "revenue")


def churn_prediction(
    spark: SparkSession,
    source: Source,
    *,
    days: int = IDLE_DAYS,
    output: OutputPath = None
) -> DataFrame:
    """Predict each customer's probability of no purchase in the last ``days``, from prior history.

    Writes scores to ``<output>/scores``, and holdout metrics for the model and two baselines to
    ``<output>/quality``.
    """
    folder = resolve_output_folder(spark, output, "churn_prediction")
    histories_df = build_customer_histories(open_store(spark, source), days)
    scores_df = save(histories_df.transform(fit_churn(histories_df)), folder, "scores")
    save_and_log_summary(evaluate_churn_model(scores_df), folder, "quality")
    return scores_df.select("customer_id", "held_out", "churned", "churn_probability")


def fit_churn(histories_df: DataFrame) -> Scorer:
    """Fit a logistic regression for ``churn_probability``, excluding held-out customers."""
    train_df = histories_df.filter(~col("held_out")).withColumn(
        "label", col("churned").cast("int")
    )
    churn_rate = train_df.agg(avg("label")).first()[0]
    if churn_rate in (None, 0, 1):
        constant = lit(0.5 if churn_rate is None else churn_rate)
        return lambda df: df.withColumn("churn_probability", constant)
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        assemble_features(train_df, build_behaviour_features())
    )

    def score(df: DataFrame) -> DataFrame:
        probability = vector_to_array("probability")[1].alias("churn_probability")
        return model.transform(
            assemble_features(df, build_behaviour_features())
        ).select(*df.columns, probability)

    return score


def evaluate_churn_model(scores_df: DataFrame) -> DataFrame:
    """Compute holdout ROC AUC and mean squared error for the model and two baselines.

    The predictors are ``model``, ranking by ``idle_days``, and the constant ``training_share``.
    AUC uses counts per score rounded to four decimal places, which avoids sorting all customers.
    """
    label = col("churned").cast("int")
    predictors = {
        "model": col("churn_probability"),
        "idle_days": col("idle_days").cast("double"),
        "training_share": scores_df.filter(~col("held_out")).agg(avg(label)).scalar(),
    }
    score_window = Window.partitionBy("predictor").orderBy("level")
    negatives_below = F.sum("stayed").over(score_window) - col("stayed") / 2
    customer_count = F.sum("lost") + F.sum("stayed")
    pair_count = F.sum("lost").cast("double") * F.sum("stayed")
    is_probability = col("predictor") != "idle_days"
    return (
        scores_df.filter("held_out")
        .withColumns(predictors)
        .unpivot("churned", list(predictors), "predictor", "score")
        .groupBy("predictor", F.round("score", 4).alias("level"))
        .agg(
            F.sum(label).alias("lost"),
            F.sum(1 - label).alias("stayed"),
            F.sum((col("score") - label) ** 2).alias("error"),
        )
        .withColumn("ordered", col("lost") * negatives_below)
        .groupBy("predictor")
        .agg(
            customer_count.alias("customers"),
            try_divide(F.sum("ordered"), pair_count).alias("roc_area"),
            when(is_probability, F.sum("error") / customer_count).alias(
                "mean_squared_error"
            ),
        )
    )


def churn_drivers(
    spark: SparkSession,
    source: Source,
    *,
    days: int = IDLE_DAYS,
    penalty: float = 0.005
) -> DataFrame:
    """Estimate the churn odds ratio per standard deviation of each log-transformed feature.

    Fits an L2-regularised logistic regression that minimises mean log loss plus ``penalty`` times
    the sum of squared coefficients. Returns no rows unless there are both churned and retained
    customers.
    """
    train_df = (
        build_customer_histories(open_store(spark, source), days)
        .withColumns({name: log1p(name) for name in FEATURE_COLUMNS})
        .withColumn("label", col("churned").cast("int"))
    )
    column_stats = train_df.agg(
        *[
            array(avg(name), F.stddev(name)).alias(name)
            for name in (*FEATURE_COLUMNS, "label")
        ]
    ).first()
    coefficients = []
    if column_stats["label"][1]:
        scaled_features = [
            (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
            for name, (mean, stddev) in zip(FEATURE_COLUMNS, column_stats)
        ]
        regression = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-10
        )
        model = regression.fit(assemble_features(train_df, scaled_features))
        coefficients = model.coefficients.toArray().tolist()
    return (
        spark.range(1)
        .select(
            posexplode(lit(coefficients).cast("array<double>")).alias("index", "value")
        )
        .select(get(lit(list(FEATURE_COLUMNS)), "index"), exp("value"))
        .toDF("factor", "odds_ratio")
    )
