"""Tests that globally ordered statistics are exact for any bucketing or within error bounds."""

import random
from bisect import bisect_left, bisect_right
from itertools import accumulate
from operator import itemgetter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from churnlab.functions.dates import months_before
from churnlab.operators.evaluation import area_under_roc
from churnlab.operators.ordering import (
    BAND,
    count_by_value_with_band,
    with_row_numbers,
    with_running_totals,
)
from churnlab.plans.activity import approx_active_customers, approx_amount_quantiles
from churnlab.plans.evaluation import approx_batch_auc
from churnlab.sources.tables import create_local_df
from tests.support import (
    filter_complete_rows,
    group_rows,
    truncate_to_month,
    pairwise_auc,
    read_table_rows,
)


@pytest.fixture(params=[1, 40])
def partitions(request, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": str(request.param),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def booked(data_dir) -> list[dict]:
    rows = read_table_rows(data_dir, "bank_transactions")
    return [
        row | {"month": truncate_to_month(row["booked_at"])}
        for row in rows
        if row["booked_at"]
    ]


@pytest.fixture(scope="module")
def amounts(booked) -> dict:
    groups = group_rows(
        filter_complete_rows(booked, ["amount"]), itemgetter("txn_type", "month")
    )
    return {key: sorted(row["amount"] for row in rows) for key, rows in groups.items()}


@pytest.mark.usefixtures("partitions")
def test_running_totals_accumulate_across_bands(spark):
    df = spark.range(600).selectExpr(
        "id % 2 AS parity", "double(int(sqrt(id))) AS value"
    )
    counts_df = count_by_value_with_band(df, ["parity"], count("*").alias("n"))
    running_totals = (
        with_running_totals(counts_df, ["parity"], ["value"], ["n"])
        .orderBy("value")
        .collect()
    )
    for rows in group_rows(running_totals, itemgetter("parity")).values():
        assert [row.running_n for row in rows] == list(
            accumulate(row.n for row in rows)
        )
        assert {row.total_n for row in rows} == {300}


@pytest.mark.usefixtures("partitions")
def test_rows_are_numbered_without_gaps(spark):
    df = spark.range(300).selectExpr("id", "id < 100 AS low")
    numbered_rows = with_row_numbers(df, ["low"], [desc("id")]).orderBy("id").collect()
    assert [row.place for row in numbered_rows] == [
        *range(100, 0, -1),
        *range(200, 0, -1),
    ]


@pytest.mark.usefixtures("partitions")
def test_exact_auc_matches_unbinned_evaluator(spark):
    rand = random.Random(3).random
    scores = [round(rand(), 2) for _ in range(2_000)]
    rows = [("only", score, float(rand() < score)) for score in scores]
    scored_df = create_local_df(
        spark, rows, "model string, probability double, label double"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = area_under_roc(scored_df, ["model"]).first().auc
    assert auc == pytest.approx(evaluator.evaluate(scored_df), abs=1e-12)


def test_band_size_is_bounded_for_skewed_values(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0D, 0.5 + id / 1e12) AS value")
    band_sizes_df = (
        count_by_value_with_band(df, [], count("*").alias("n")).groupBy(BAND).count()
    )
    assert band_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 8


def test_approx_quantile_rank_error_is_within_half_a_percentile(
    spark, data_dir, amounts
):
    estimates = approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(amounts)
    for row in estimates:
        values = amounts[row.txn_type, row.month_start]
        n_below = bisect_left(values, row.amount)
        n_at_or_below = bisect_right(values, row.amount)
        assert row.n == len(values) and n_below < n_at_or_below
        assert n_at_or_below >= (row.percentile - 0.5) / 100 * row.n - 1
        assert n_below <= (row.percentile + 0.5) / 100 * row.n + 1


def test_approx_active_customers_is_close_to_exact_count(spark, data_dir, booked):
    customer_by_account = {
        row["account_id"]: row["customer_id"]
        for row in read_table_rows(data_dir, "bank_accounts")
    }
    rows_by_month = group_rows(
        (row for row in booked if customer_by_account.get(row["account_id"])),
        itemgetter("month"),
    )

    def count_active(month, n_months: int):
        rows = (
            row
            for lag in range(n_months)
            for row in rows_by_month.get(months_before(month, lag), [])
        )
        return pytest.approx(
            len({customer_by_account[row["account_id"]] for row in rows}), rel=0.02
        )

    estimates = {
        row[0]: row[1:] for row in approx_active_customers(spark, data_dir).collect()
    }
    assert estimates == {
        m: (len(rows), count_active(m, 1), count_active(m, 3))
        for m, rows in rows_by_month.items()
    }


def test_approx_batch_auc_is_close_to_exact_auc(spark, data_dir):
    scores = filter_complete_rows(
        read_table_rows(data_dir, "score_log"), ["probability"], "churned"
    )
    valid_scores = (row for row in scores if 0 <= row["probability"] <= 1)
    batches = group_rows(valid_scores, itemgetter("model_name", "batch_id"))
    estimates = approx_batch_auc(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(batches)
    for row in estimates:
        batch = batches[row.model_name, row.batch_id]
        assert row.n_churned + row.n_retained == len(batch)
        assert row.auc == pytest.approx(
            pairwise_auc(batch, "probability", "churned"), abs=0.0025
        )
