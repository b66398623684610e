"""Tests for batch and streaming scoring with a saved model."""

from datetime import date

import pytest

from churnlab.domain import NUMERIC_COLUMNS
from churnlab.plans.audits import scoring_input_validation
from churnlab.plans.outcomes import PredictionStore, prediction_outcome_backfill
from churnlab.sources.files import Journal
from churnlab.sources.tables import read_table
from churnlab.streaming.customers import stream_churn_scoring
from tests.support import (
    filter_complete_rows,
    utc_timestamp,
    pairwise_auc,
    to_records,
    read_table_rows,
    write_tables,
)


def test_auc_on_unseen_customers_is_in_expected_range(spark, bank_dir):
    predictions = to_records(stream_churn_scoring(spark, bank_dir))
    assert 0.70 <= pairwise_auc(predictions, "probability", "churned") <= 0.90


def test_validation_quarantines_only_rows_with_invalid_numeric_values(
    spark, awkward_dir, tmp_path
):
    scoring_input_validation(spark, awkward_dir, str(tmp_path))
    new_customers = read_table_rows(awkward_dir, "new_customers")
    n_complete = len(filter_complete_rows(new_customers, NUMERIC_COLUMNS))
    assert spark.read.parquet(f"{tmp_path}/ready_to_score").count() == n_complete
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").count()
        == len(new_customers) - n_complete
    )


def test_outcomes_are_backfilled_after_observation_window(spark, tmp_path, monkeypatch):
    scored_at = {
        1: "2024-02-28 23:59:59",
        2: "2024-02-29 00:00:00",
        3: "2024-01-01 00:00:00",
    }
    scores = [
        {"customer_id": n, "prediction_timestamp": utc_timestamp(scored_at[n])}
        for n in scored_at
    ]
    customers = [
        {"customer_id": n, "last_contact_date": date(2024, 3, 1)} for n in (1, 1, 2)
    ]
    data_dir = write_tables(tmp_path / "in", score_log=scores, bank_customers=customers)

    def collect_outcomes(df) -> list[tuple]:
        return df.orderBy("customer_id").select("churned", "status").collect()

    def run_backfill(run_date: date) -> list[tuple]:
        return collect_outcomes(
            prediction_outcome_backfill(spark, data_dir, str(tmp_path), run_date)
        )

    expected_may = [(0, "filled"), (None, "too_recent"), (None, "no_customer")]
    assert (
        run_backfill(date(2024, 5, 31))
        == run_backfill(date(2024, 5, 31))
        == expected_may
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Journal, "append")
        run_backfill(date(2024, 6, 30))
    store = PredictionStore(spark, f"{tmp_path}/predictions_with_outcomes")
    assert collect_outcomes(store.read()) == expected_may
    assert run_backfill(date(2024, 6, 30)) == [
        (0, "filled"),
        (1, "filled"),
        (None, "no_customer"),
    ]
