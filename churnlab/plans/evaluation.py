"""Evaluate deployed models using logged scores and observed outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lag,
    lit,
    row_number,
    when,
)

from churnlab.functions.dates import utc_date, utc_month
from churnlab.functions.values import finite, is_labelled, is_probability
from churnlab.operators.evaluation import (
    approximate_area_under_roc,
    area_under_roc,
    best_cutoff,
    calibration,
    lift_deciles,
    roc_points,
)
from churnlab.sources.tables import read_table


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged scores with a valid probability and outcome, renaming the latter to ``label``."""
    scores = read_table(spark, data_dir, "score_log")
    labelled = scores.filter(is_probability("probability") & is_labelled("churned"))
    return labelled.withColumnRenamed("churned", "label")


def _auc_sort_order() -> list[Column]:
    return [desc_nulls_last("auc"), asc("model_name")]


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and flag the best model."""
    aucs = area_under_roc(read_labelled_scores(spark, data_dir), ["model_name"])
    # The unpartitioned window is safe: there is only one row per model.
    is_first = row_number().over(Window.orderBy(*_auc_sort_order())) == 1
    return aucs.select(
        "model_name",
        col("positives").alias("n_churned"),
        col("negatives").alias("n_retained"),
        "auc",
        (is_first & col("auc").isNotNull()).alias("is_best"),
    )


def approx_batch_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of each scoring batch in a single pass."""
    aucs = approximate_area_under_roc(
        read_labelled_scores(spark, data_dir),
        ["model_name", "batch_id"],
        F.min("prediction_timestamp").alias("run_at"),
    )
    return aucs.withColumnsRenamed(
        {"n_positive": "n_churned", "n_negative": "n_retained"}
    )


def best_model_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top two models by AUC and flag months where the best model changed."""
    month = utc_month("prediction_timestamp")
    scores = read_labelled_scores(spark, data_dir).withColumn("month_start", month)
    aucs = area_under_roc(scores, ["month_start", "model_name"]).filter(
        col("auc").isNotNull()
    )
    auc_rank = row_number().over(
        Window.partitionBy("month_start").orderBy(*_auc_sort_order())
    )

    def value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(when(col("place") == rank, col(col_name)))

    monthly_best = (
        aucs.withColumn("place", auc_rank)
        .groupBy("month_start")
        .agg(
            F.max("place").alias("n_models"),
            value_at_rank(1, "model_name").alias("best_model"),
            value_at_rank(1, "auc").alias("best_auc"),
            value_at_rank(2, "model_name").alias("runner_up"),
            value_at_rank(2, "auc").alias("runner_up_auc"),
        )
    )
    # The unpartitioned window is safe: there is only one row per month.
    previous = lag("best_model").over(Window.orderBy("month_start"))
    return monthly_best.withColumn(
        "changed", coalesce(col("best_model") != previous, lit(False))
    )


def model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and rates in 1% steps for threshold selection."""
    return roc_points(read_labelled_scores(spark, data_dir), ["model_name"])


def model_best_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that best separates churned from retained customers for each model."""
    return best_cutoff(read_labelled_scores(spark, data_dir), ["model_name"])


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed churn rates in ten bins."""
    bins = calibration(read_labelled_scores(spark, data_dir), ["model_name"])
    return bins.withColumnRenamed("observed_rate", "churn_rate")


def model_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn each model captures per score decile, highest risk first."""
    deciles = lift_deciles(read_labelled_scores(spark, data_dir), ["model_name"])
    return deciles.withColumnRenamed("positives", "n_churned")


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise model agreement on customers scored by both models on the same day."""
    join_keys = ["customer_id", "day"]
    daily_predictions = (
        read_table(spark, data_dir, "score_log")
        .withColumn("day", utc_date("prediction_timestamp"))
        .groupBy(*join_keys, "model_name")
        .agg(bool_or(col("prediction") == 1), F.max(finite("probability")))
    )
    # There is now one row per join key and model, so repeated scores cannot fan out the self-join.
    left = daily_predictions.toDF(*join_keys, "model_a", "flag_a", "score_a")
    right = daily_predictions.toDF(*join_keys, "model_b", "flag_b", "score_b")
    flag_a, flag_b = col("flag_a"), col("flag_b")
    return (
        left.join(right, join_keys)
        .filter(col("model_a") < col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(
            count("*").alias("n_cases"),
            count_if(flag_a & flag_b).alias("n_both"),
            count_if(flag_a & ~flag_b).alias("n_only_a"),
            count_if(~flag_a & flag_b).alias("n_only_b"),
            (count_if(flag_a == flag_b) / count("*")).alias("agreement"),
            avg(F.abs(col("score_a") - col("score_b"))).alias("mean_gap"),
        )
    )


JOBS = (
    model_auc,
    approx_batch_auc,
    best_model_by_month,
    model_roc_curve,
    model_best_cutoff,
    model_calibration,
    model_lift_deciles,
    model_agreement,
)
