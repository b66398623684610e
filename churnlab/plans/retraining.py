"""Retrain the churn random forest when incoming customer data drifts."""

from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, xxhash64

from churnlab.domain import NUMERIC_COLUMNS
from churnlab.functions.dates import utc_month
from churnlab.functions.values import all_finite
from churnlab.operators.classifiers import (
    EmptyTrainingSetError,
    fit_parallelism,
    select_trainable_rows,
    with_probabilities,
)
from churnlab.operators.drift import KS_LIMIT, ks_between_samples
from churnlab.operators.evaluation import auc_by_key
from churnlab.operators.frames import count_by, union_all
from churnlab.plans.churn_models import KEY, fit_churn_forest
from churnlab.sources.models import SavedChurnModel
from churnlab.sources.tables import create_local_df, materialize, read_table, store
from churnlab.workspace import new_shared_path, run_in_parallel

MONTHS_PER_PASS = 12

LOG_SCHEMA = (
    "month_start date, n_rows bigint, max_ks double, retrained boolean, model_version int, "
    "auc double, model_path string"
)


class MonthlyDrift(NamedTuple):
    """A month's drift from its baseline, and the model version that scores it."""

    start: date
    n_rows: int
    max_ks: float
    drifted: bool
    version: int


def _track_monthly_drift(
    baseline: DataFrame, n_baseline: int, incoming: DataFrame
) -> Iterator[MonthlyDrift]:
    """Yield each month's drift from the baseline. A drifted month becomes the new baseline.

    Baselines are not known in advance, so up to twelve months are ranked together in one pass and
    the KS statistics against each baseline are derived from that result.
    """
    month, version = col("month_start"), 1
    month_sizes = count_by(incoming, "month_start")
    for month_starts in batched(sorted(month_sizes), MONTHS_PER_PASS):
        sample_col = array_position(lit(list(month_starts)), month).alias("sample")
        samples = baseline.select(*NUMERIC_COLUMNS, lit(0).alias("sample")).unionByName(
            incoming.filter(month.isin(*month_starts)).select(
                *NUMERIC_COLUMNS, sample_col
            )
        )
        sizes = [n_baseline, *(month_sizes[start] for start in month_starts)]
        ks_against = ks_between_samples(samples, sizes, NUMERIC_COLUMNS)
        baseline_idx = 0
        for idx, start in enumerate(month_starts, start=1):
            max_ks = ks_against(baseline_idx)[idx]
            yield MonthlyDrift(
                start, sizes[idx], float(max_ks), max_ks > KS_LIMIT, version
            )
            if max_ks > KS_LIMIT:
                baseline_idx = idx
                baseline = incoming.filter(month == start)
                n_baseline = sizes[idx]
                version += 1


def churn_retrain_on_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor incoming customers for drift and retrain the random forest after each drifted month.

    A new version is trained on the customer history and all outcomes through the drifted month, and
    scores from the next month on. Every version is saved, and ``version_log`` records which one
    scored each month. Drift does not depend on the models, so versions are trained in parallel.
    """
    output = output or new_shared_path(spark, "churn_retrain_on_drift")
    is_complete = all_finite(NUMERIC_COLUMNS)
    history = read_table(spark, data_dir, "customer_history").filter(is_complete)
    incoming = read_table(spark, data_dir, "new_customers").filter(is_complete)
    incoming = incoming.withColumn("month_start", utc_month("submitted_at"))
    history_examples, new_examples = (
        select_trainable_rows(df, NUMERIC_COLUMNS, "churned")
        for df in (history, incoming)
    )
    n_history = history.count()
    if n_history == 0:
        raise EmptyTrainingSetError("no archived row has finite numbers")
    months = list(_track_monthly_drift(history, n_history, incoming))

    def model_dir(version: int) -> str:
        return f"{output}/models/version_{version}"

    def train_and_score(version: int, training_set: DataFrame) -> DataFrame:
        model = fit_churn_forest(training_set)
        saved = SavedChurnModel(
            f"{model_dir(version)}/encoding", f"{model_dir(version)}/classifier"
        )
        saved.save(spark, *model.stages)
        month_starts = [month.start for month in months if month.version == version]
        evaluation_set = new_examples.filter(col("month_start").isin(month_starts))
        scored = with_probabilities(evaluation_set, {"probability": model})
        return materialize(scored.select("month_start", "label", "probability"))

    def build_training_set(month: MonthlyDrift) -> DataFrame:
        recent = new_examples.filter(col("month_start") <= month.start)
        keyed = recent.withColumn(KEY, xxhash64(*recent.columns))
        return history_examples.unionByName(keyed, allowMissingColumns=True)

    training_sets = [
        history_examples,
        *(build_training_set(month) for month in months if month.drifted),
    ]
    tasks = [
        partial(train_and_score, *args) for args in enumerate(training_sets, start=1)
    ]
    parallelism = fit_parallelism(n_history + sum(month.n_rows for month in months))
    monthly_auc = auc_by_key(
        union_all(run_in_parallel(spark, tasks, parallelism)), "month_start"
    )
    entries = [
        (*month, monthly_auc.get(month.start), model_dir(month.version))
        for month in months
    ]
    version_log = store(
        create_local_df(spark, entries, LOG_SCHEMA),
        f"{output}/version_log",
        replace=True,
    )
    return version_log.drop("model_path")


JOBS = (churn_retrain_on_drift,)
