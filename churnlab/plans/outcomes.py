"""Backfill stored predictions with observed churn outcomes for model evaluation."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from churnlab.domain import RUN_DATE, CHURN_INACTIVITY_MONTHS
from churnlab.functions.dates import churn_label, months_before, utc_date
from churnlab.operators.extract import last_contacts
from churnlab.operators.frames import skew_join
from churnlab.sources.files import Folder, Journal
from churnlab.sources.schemas import SCHEMAS
from churnlab.sources.tables import read_table
from churnlab.workspace import new_shared_path

KNOWN = "known"
TOO_RECENT = "too_recent"
NO_CUSTOMER = "no_customer"
FILLED = "filled"


def resolve_outcomes(
    predictions: DataFrame, customers: DataFrame, run_date: date
) -> DataFrame:
    """Set ``status`` on pending predictions, and ``churned`` where the three-month rule applies."""
    label = churn_label(col("last_contact_date"), run_date).alias("label")
    labels = last_contacts(customers).select("customer_id", label)
    is_recent = utc_date("prediction_timestamp") >= months_before(
        run_date, CHURN_INACTIVITY_MONTHS
    )
    status = (
        when(is_recent, TOO_RECENT).when(isnull("label"), NO_CUSTOMER).otherwise(FILLED)
    )
    outcome_columns = {"status": status, "churned": when(~is_recent, col("label"))}
    labelled = skew_join(predictions, labels, ["customer_id"], "left")
    return labelled.withColumns(outcome_columns).drop("label")


class PredictionStore:
    """A single-writer table of predictions with late-arriving outcomes.

    Rows with an outcome are immutable, so an update reads and rewrites only pending rows. An update
    commits by publishing its manifest of parts; until then readers see the previous snapshot.
    """

    _OPEN, _SETTLED = "open=true", "open=false"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._versions = Journal(spark, f"{path}/versions")

    def _scan(self, parts: list[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{SCHEMAS['score_log']}, status string")
        return reader.parquet(*(f"{self._folder.path}/{part}" for part in parts))

    def _publish(self, df: DataFrame, unchanged_parts: list[str]) -> None:
        name = f"parts/{uuid.uuid4().hex}"
        flagged = df.withColumn("open", isnull("churned"))
        flagged.write.parquet(f"{self._folder.path}/{name}", partitionBy="open")
        new_parts = filter(
            self._folder.exists, (f"{name}/{self._OPEN}", f"{name}/{self._SETTLED}")
        )
        self._versions.append([*unchanged_parts, *new_parts])

    def open(self, scores: DataFrame) -> None:
        """Initialise the table from ``scores``. No-op if the table already exists."""
        if not len(self._versions):
            self._publish(
                scores.withColumn("status", when(isnotnull("churned"), KNOWN)), []
            )

    def update(self, customers: DataFrame, run_date: date) -> None:
        """Resolve the outcomes of pending predictions where possible."""
        parts = self._versions.last()
        pending = self._scan([part for part in parts if part.endswith(self._OPEN)])
        resolved_parts = [part for part in parts if part.endswith(self._SETTLED)]
        self._publish(resolve_outcomes(pending, customers, run_date), resolved_parts)

    def read(self) -> DataFrame:
        """Read all predictions as of the latest commit."""
        return self._scan(self._versions.last() or [])


def prediction_outcome_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill missing outcomes for predictions that are more than three months old.

    The first run copies the score log to ``output``, and every run updates that copy. ``status`` is
    'known' for a logged outcome, 'filled' for a backfilled one, and otherwise 'too_recent' or
    'no_customer'. The job is idempotent for a given run date.
    """
    output = output or new_shared_path(spark, "prediction_outcome_backfill")
    predictions = PredictionStore(spark, f"{output}/predictions_with_outcomes")
    predictions.open(read_table(spark, data_dir, "score_log"))
    predictions.update(read_table(spark, data_dir, "bank_customers"), run_date)
    return predictions.read()


JOBS = (prediction_outcome_backfill,)
