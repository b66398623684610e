"""Tests for tie handling and extreme values, using inputs small enough to verify by hand."""

from decimal import Decimal
from churnlab.plans.activity import approx_amount_quantiles
from churnlab.plans.evaluation import model_lift_deciles
from tests.support import utc_timestamp, write_tables

EARLY = utc_timestamp("2024-01-01 00:00:00")
LATE = utc_timestamp("2024-01-02 00:00:00")


def score(
    customer_id: int, probability: float, scored_at=EARLY, churned: int = 0
) -> dict:
    base_row = {
        "model_name": "forest",
        "batch_id": 1,
        "prediction": 0.0,
        "prediction_timestamp": scored_at,
    }
    return base_row | {
        "customer_id": customer_id,
        "probability": probability,
        "churned": churned,
    }


def test_tied_scores_share_a_decile_and_leave_gaps(spark, tmp_path):
    probabilities = [0.9, 0.5, 0.5, 0.5, 0.1]
    scores = [
        score(i, probability, churned=int(i < 2))
        for i, probability in enumerate(probabilities)
    ]
    deciles_df = model_lift_deciles(spark, write_tables(tmp_path, score_log=scores))
    actual = deciles_df.select(
        "decile", "n", "n_churned", "min_probability", "captured"
    ).collect()
    assert sorted(actual) == [
        (1, 1, 1, 0.9, 0.5),
        (3, 3, 1, 0.5, 1.0),
        (9, 1, 0, 0.1, 1.0),
    ]


def test_approx_quantiles_preserve_decimal_precision(spark, tmp_path):
    amounts = (
        "99999999999999.99",
        "9999999999999999.99",
        "-9999999999999999.99",
        "0.01",
    )
    rows = [
        {"txn_type": amount, "amount": Decimal(amount), "booked_at": EARLY}
        for amount in amounts
    ]
    estimates_df = approx_amount_quantiles(
        spark, write_tables(tmp_path, bank_transactions=rows)
    )
    actual = {(row.txn_type, str(row.amount)) for row in estimates_df.collect()}
    assert actual == {(amount, amount) for amount in amounts}
