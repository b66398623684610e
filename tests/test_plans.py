"""Tests for the physical plan properties that let jobs scale to large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from churnlab.cli import get_jobs
from churnlab.operators.dictionary import DictionaryEncoder, category_dictionary
from churnlab.operators.frames import fits_broadcast, skew_join, join_lookup
from churnlab.sources.tables import materialize
from tests.support import assert_same_rows, executed_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SKEW = NO_BROADCAST | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize(
    "name",
    [
        "account_activity",
        "customer_activity_backfill",
        "monthly_activity_by_churn",
        "extract_fanout_audit",
        "source_integrity_audit",
        "approx_active_customers",
        "model_agreement",
        "model_roc_curve",
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_memo_column(
    spark, small_dir, configure, name
):
    configure(NO_BROADCAST)
    plan = executed_plan(get_jobs()[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|memo#", plan)


@pytest.mark.parametrize(
    ("name", "n_tables"),
    [("model_lift_deciles", 1), ("model_agreement", 1)],
)
def test_plan_branches_reuse_one_file_scan(spark, small_dir, name, n_tables):
    assert (
        executed_plan(get_jobs()[name](spark, small_dir)).count("FileScan") == n_tables
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1_000, "BroadcastHashJoin"), (999, "skew=true")]
)
def test_join_lookup_broadcasts_or_falls_back_to_skew_join(
    spark, configure, limit, strategy
):
    configure(SMALL_SKEW)
    df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "hash(id) AS detail"
    )
    joined_df = join_lookup(
        df, spark.range(1_000).toDF("key"), ["key"], max_broadcast=limit
    )
    assert strategy in executed_plan(joined_df.groupBy("key").agg(F.sum("detail")))


@pytest.mark.parametrize("shape", ["{}", "array({})", "struct({})", "map(1, {})"])
def test_large_rows_are_not_broadcast_despite_low_row_count(spark, shape):
    def make_df(length: int):
        return spark.range(20).selectExpr(
            shape.format(f"repeat('x', {length} + int(id))")
        )

    assert fits_broadcast(make_df(100)) and not fits_broadcast(make_df(10**6))


def test_large_dictionary_uses_skew_join_for_hot_category(spark, configure):
    configure(SMALL_SKEW)
    df = spark.range(60_000).selectExpr(
        "id % 2 * (id % 999) AS job", "hash(id) AS detail"
    )
    encoder = DictionaryEncoder(
        materialize(category_dictionary(df, ["job"])), max_broadcast=10
    )
    encoded_df = encoder.with_slots(df, ["job"])
    assert "skew=true" in executed_plan(
        encoded_df.agg(F.sum("detail"), F.sum("job_slot"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    key_exprs = ["nullif(id % 3, 0) AS a", "nullif(id % 4, 0) AS b"]
    left = spark.range(24).selectExpr(*key_exprs, "id")
    right = spark.range(8).selectExpr(*key_exprs, "-id")
    assert_same_rows(
        skew_join(left, right, ["a", "b"], how), left.join(right, ["a", "b"], how)
    )
