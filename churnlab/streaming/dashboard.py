"""Streaming job that incrementally updates the dashboard's prediction histogram."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import DataStreamWriter

from churnlab.functions.dates import utc_date
from churnlab.functions.values import finite
from churnlab.operators.frames import top_row_per_key
from churnlab.sources.merged_table import MergedTable
from churnlab.sources.tables import stream_table
from churnlab.streaming.batches import run_available_now, upsert_writer
from churnlab.workspace import new_shared_path

HISTOGRAM_KEYS = ("scoring_day", "model_name", "prediction")
MEANS = {"avg_age": "age", "avg_balance": "balance", "avg_probability": "probability"}


def histogram_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of histogram bins.

    Bin counts only increase, so the row with the highest count is the latest.
    """
    return MergedTable(
        spark,
        f"{output}/prediction_counts",
        "scoring_day date, model_name string, prediction double, n bigint, "
        "avg_age double, avg_balance double, avg_probability double",
        lambda df: top_row_per_key(df, HISTOGRAM_KEYS, ["n", *MEANS]),
    )


def histogram_writer(scores: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that upserts changed bins into ``histogram_table``."""
    avg_exprs = (avg(finite(column)).alias(alias) for alias, column in MEANS.items())
    bins = (
        scores.withColumn("scoring_day", utc_date("prediction_timestamp"))
        .groupBy(*HISTOGRAM_KEYS)
        .agg(count("*").alias("n"), *avg_exprs)
    )
    return upsert_writer(bins, output, histogram_table)


def stream_dashboard_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming predictions per day and model, with each bin's share and averages."""
    output = output or new_shared_path(spark, "stream_dashboard_counts")
    run_available_now(
        histogram_writer(stream_table(spark, data_dir, "score_log"), output)
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("scoring_day", "model_name"))
    return (
        histogram_table(spark, output)
        .read()
        .select(*HISTOGRAM_KEYS, "n", share.alias("share"), *MEANS)
    )


JOBS = (stream_dashboard_counts,)
