"""Streaming jobs for customers submitted for scoring."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from churnlab.domain import CATEGORY_COLUMNS
from churnlab.functions.dates import utc_month
from churnlab.functions.values import total
from churnlab.operators.drift import SIDE_COUNTS, population_stability
from churnlab.operators.frames import category_values, count_by, top_row_per_key
from churnlab.operators.scoring import predict, split_scorable
from churnlab.plans.scoring import EXPERIMENT, PREDICTIONS, RUN_LOG, model_to_score_with
from churnlab.sources.files import Folder
from churnlab.sources.merged_table import MergedTable
from churnlab.sources.models import SavedChurnModel
from churnlab.sources.run_log import run_metrics
from churnlab.sources.schemas import SCHEMAS
from churnlab.sources.tables import materialize, read_table, stream_table
from churnlab.streaming.batches import (
    append_batch,
    batch_writer,
    run_available_now,
    read_batches,
    upsert_writer,
)
from churnlab.workspace import cached, new_shared_path, run_in_parallel

PREDICTION_TYPES = {
    "customer_id": "bigint",
    "submitted_at": "timestamp",
    "churned": "int",
    "probability": "double",
    "prediction": "double",
}
MONTHLY_COLUMN = ("month_start", "column_name")


def scoring_writer(
    customers: DataFrame, saved_model: SavedChurnModel, output: str
) -> DataStreamWriter:
    """Build a writer that appends predictions, quarantines unscorable rows and logs each batch."""
    model = saved_model.load(customers.sparkSession)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df):
            scorable_df, unscorable_df = split_scorable(batch_df)
            run_info = (
                f"micro-batch {batch_id}",
                EXPERIMENT,
                saved_model.classifier_path,
                datetime.now(UTC),
            )
            tables = {
                PREDICTIONS: predict(model, scorable_df).select(*PREDICTION_TYPES),
                "unscorable": unscorable_df,
                RUN_LOG: run_metrics(
                    spark, *run_info, {"batch_size": batch_df.count()}
                ),
            }
            append_actions = [
                partial(append_batch, df, f"{output}/{name}", batch_id)
                for name, df in tables.items()
            ]
            run_in_parallel(spark, append_actions)

    return batch_writer(customers, output, score_batch)


def resolve_stream_model(
    spark: SparkSession, data_dir: str, output: str, **model_paths: str | None
) -> SavedChurnModel:
    """Resolve the model via ``model_to_score_with``, defaulting to the first run's model."""
    folder = Folder(spark, output)
    if folder.exists("model.json") and not any(model_paths.values()):
        return SavedChurnModel(*folder.read_json("model.json"))
    saved_model = model_to_score_with(spark, data_dir, output, **model_paths)
    if not folder.exists("model.json"):
        folder.publish_json(
            "model.json", [saved_model.encoding_path, saved_model.classifier_path]
        )
    return saved_model


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoding: str | None = None,
    classifier: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score incoming customer rows with exactly-once semantics.

    ``model`` is the output directory of a model comparison or tuning run. Alternatively,
    ``encoding`` and ``classifier`` can point to any saved encoder and classifier. If no model is
    specified, the first run trains one and later runs reuse the first run's model.
    """
    output = output or new_shared_path(spark, "stream_churn_scoring")
    model_paths = {"encoding": encoding, "classifier": classifier, "model": model}
    saved_model = resolve_stream_model(spark, data_dir, output, **model_paths)
    run_available_now(
        scoring_writer(
            stream_table(spark, data_dir, "new_customers"), saved_model, output
        )
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in PREDICTION_TYPES.items()
    )
    return read_batches(spark, f"{output}/{PREDICTIONS}", schema).drop("micro_batch")


def _latest_submissions(rows: DataFrame) -> DataFrame:
    tiebreak_columns = [
        name for name in rows.columns if name not in ("customer_id", "submitted_at")
    ]
    return top_row_per_key(rows, ["customer_id"], ["submitted_at", *tiebreak_columns])


def waiting_customers_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of each customer's latest submission.

    Ties are broken by the remaining columns, in descending order.
    """
    path = f"{output}/waiting_customers"
    return MergedTable(spark, path, SCHEMAS["new_customers"], _latest_submissions)


def waiting_customers_writer(customers: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that upserts submissions into ``waiting_customers_table``."""
    return upsert_writer(customers, output, waiting_customers_table)


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert customers awaiting scoring, keeping only the latest submission per customer."""
    output = output or new_shared_path(spark, "stream_customer_upsert")
    run_available_now(
        waiting_customers_writer(stream_table(spark, data_dir, "new_customers"), output)
    )
    return waiting_customers_table(spark, output).read()


def _sum_category_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        total(name).alias(name) for name in SIDE_COUNTS if name in counts.columns
    )
    return counts.groupBy(*MONTHLY_COLUMN, "value").agg(*sum_exprs)


def category_counts_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of monthly counts per category value."""
    schema = "month_start date, column_name string, value string, n_current bigint"
    return MergedTable(spark, f"{output}/category_counts", schema, _sum_category_counts)


def category_drift_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of drift metrics per month and column.

    Monthly counts only increase, so the row with the highest count is the latest.
    """
    return MergedTable(
        spark,
        f"{output}/category_drift",
        "month_start date, column_name string, n_current bigint, n_unseen bigint, psi double, "
        "drifted boolean",
        lambda rows: top_row_per_key(
            rows, MONTHLY_COLUMN, rows.columns[len(MONTHLY_COLUMN) :]
        ),
    )


def category_drift_writer(
    customers: DataFrame, training_df: DataFrame, output: str
) -> DataStreamWriter:
    """Build a writer that updates ``category_counts_table`` and ``category_drift_table``.

    Drift is recomputed only for the months present in each micro-batch.
    """
    reference_counts = materialize(
        category_values(training_df, CATEGORY_COLUMNS)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_reference"))
    )

    def update_drift(batch_df: DataFrame, batch_id: int) -> None:
        months = list(count_by(batch_df, "month_start"))
        if not months:
            return
        counts_table = category_counts_table(batch_df.sparkSession, output)
        batch_values = category_values(batch_df, CATEGORY_COLUMNS, ["month_start"])
        counts_table.merge(str(batch_id), batch_values.withColumn("n_current", lit(1)))

        current_counts = counts_table.read().filter(col("month_start").isin(months))
        monthly_reference = reference_counts.withColumn(
            "month_start", explode(lit(months))
        )
        combined_counts = _sum_category_counts(
            current_counts.unionByName(monthly_reference, allowMissingColumns=True)
        )
        report = population_stability(combined_counts, MONTHLY_COLUMN)
        category_drift_table(batch_df.sparkSession, output).merge(str(batch_id), report)

    categories_with_month = customers.select(
        *CATEGORY_COLUMNS, utc_month("submitted_at").alias("month_start")
    )
    return batch_writer(categories_with_month, output, update_drift)


def stream_category_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor monthly categorical drift between incoming customers and the training data."""
    output = output or new_shared_path(spark, "stream_category_drift")
    customers = stream_table(spark, data_dir, "new_customers")
    training_df = read_table(spark, data_dir, "customer_history")
    run_available_now(category_drift_writer(customers, training_df, output))
    return category_drift_table(spark, output).read()


JOBS = (stream_churn_scoring, stream_customer_upsert, stream_category_drift)
