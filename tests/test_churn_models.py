"""Tests that churn models generalize to held-out data without data leakage."""

from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest

from churnlab.domain import NUMERIC_COLUMNS
from churnlab.plans import retraining
from tests.support import (
    filter_complete_rows,
    group_rows,
    utc_timestamp,
    reference_ks_statistic,
    truncate_to_month,
    read_table_rows,
    write_tables,
)


def read_expected_examples(data_dir: str) -> list[dict]:
    return filter_complete_rows(
        read_table_rows(data_dir, "customer_history"), NUMERIC_COLUMNS, "churned"
    )


def test_drift_updates_baseline_and_retrains_model_for_next_month(
    spark, bank_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(retraining, "MONTHS_PER_PASS", 3)
    history = read_expected_examples(bank_dir)
    age_shift_by_month = {1: 0, 2: 15, 3: 15, 4: 15, 6: 0}
    new_customers = [
        row
        | {
            "age": row["age"] + years,
            "submitted_at": utc_timestamp(f"2024-0{month}-01 00:00:00"),
        }
        for month, years in age_shift_by_month.items()
        for row in history[month::7]
    ]
    data_dir = write_tables(
        tmp_path / "in", customer_history=history, new_customers=new_customers
    )
    log = sorted(
        retraining.churn_retrain_on_drift(spark, data_dir, str(tmp_path)).collect()
    )
    assert [row.model_version for row in log] == [1, 1, 2, 2, 2]
    assert len(list(tmp_path.glob("models/version_*/classifier"))) == 3

    baseline, rows_by_month = history, group_rows(
        new_customers, lambda row: truncate_to_month(row["submitted_at"])
    )
    for entry, rows in zip(log, rows_by_month.values(), strict=True):
        getters = map(itemgetter, NUMERIC_COLUMNS)
        max_ks = max(
            reference_ks_statistic(map(getter, baseline), map(getter, rows))
            for getter in getters
        )
        assert entry[1:4] == (len(rows), float(max_ks), max_ks > Fraction(1, 10))
        assert entry.auc > 0.68
        baseline = rows if entry.retrained else baseline
