"""Tests for column expressions and date arithmetic."""

import csv
import io
import math
from datetime import date

import pytest
from pyspark.sql.functions import col
from churnlab.functions.dates import months_before, utc_date
from churnlab.functions.money import format_dollars, format_percent
from churnlab.functions.splits import random_fold, random_split
from churnlab.functions.values import exact_product, round_down
from churnlab.sources.tables import create_local_df
from tests.support import assert_same_rows, utc_timestamp


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, dtype: str, values: list) -> list:
        df = create_local_df(spark, [(value,) for value in values], f"x {dtype}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2024, 5, 31), 3, date(2024, 2, 29)),
        (date(2023, 5, 31), 3, date(2023, 2, 28)),
        (date(2024, 1, 15), 1, date(2023, 12, 15)),
        (date(2024, 10, 1), -3, date(2025, 1, 1)),
    ],
)
def test_months_before_clamps_to_month_end(day, months, expected):
    assert months_before(day, months) == expected


def test_utc_date_handles_timestamps_before_and_after_epoch(evaluate):
    timestamps = [
        utc_timestamp("2024-03-01 00:00:00"),
        utc_timestamp("1969-12-31 23:59:59.5"),
    ]
    assert evaluate(utc_date("x"), "timestamp", timestamps) == [
        date(2024, 3, 1),
        date(1969, 12, 31),
    ]


def test_round_down_rounds_negative_values_away_from_zero(evaluate):
    values = [-1.0, 0.0, 999.99, 1000.0, math.nan, math.inf, None]
    assert evaluate(round_down("x", 1000), "double", values) == [
        -1000,
        0,
        0,
        1000,
        *[None] * 3,
    ]


def test_formatting_rounds_half_to_even(evaluate):
    dollars = evaluate(
        format_dollars(col("x")), "double", [1234.5, -7.0, 0.125, 0.375, None]
    )
    assert dollars == ["$1,234.50", "$-7.00", "$0.12", "$0.38", None]
    assert evaluate(format_percent(col("x")), "double", [0.271, 12.5]) == [
        "27.10%",
        "1250.00%",
    ]


def test_exact_product_of_large_counts_does_not_overflow(evaluate):
    count = 10**15 + 1
    assert evaluate(exact_product(col("x"), col("x")), "bigint", [count]) == [count**2]


def test_split_and_fold_assignments_are_independent_of_partitioning(spark):
    columns = ["id", random_split("id").alias("side"), random_fold("id").alias("fold")]
    ids_df = spark.range(2_000)
    assert_same_rows(ids_df.repartition(7).select(*columns), ids_df.select(*columns))


def test_splits_and_folds_are_independent_with_expected_proportions(spark):
    n = 90_000
    group_counts = (
        spark.range(n).groupBy(random_split("id"), random_fold("id")).count().collect()
    )
    assert len(group_counts) == 6
    for split, _, count in group_counts:
        assert count / n == pytest.approx(
            {"train": 0.8, "test": 0.2}[split] / 3, abs=0.005
        )
