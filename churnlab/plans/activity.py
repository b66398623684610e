"""Account and customer activity metrics derived from the transaction ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    when,
)

from churnlab.domain import RUN_DATE
from churnlab.functions.dates import churn_label, utc_month
from churnlab.operators.extract import last_contacts
from churnlab.operators.ledger import (
    ACTIVITY_TYPES,
    account_owners,
    accounts_with_activity,
    activity_as_known,
    activity_by,
    distinct_activity,
)
from churnlab.operators.quantiles import approximate_percentiles
from churnlab.sources.tables import read_table

AMOUNT_PERCENTILES = (5, 25, 50, 75, 95, 99)
# 2**16 registers estimate a distinct count with a standard error of 0.4%.
DISTINCT_SKETCH_BITS = 16


def read_booked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions with a non-null ``booked_at`` and derive ``month_start`` from it."""
    transactions_df = read_table(spark, data_dir, "bank_transactions")
    booked_df = transactions_df.filter(col("booked_at").isNotNull())
    return booked_df.withColumn("month_start", utc_month("booked_at"))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, cash flows and last booking for every account, active or not."""
    return accounts_with_activity(
        read_table(spark, data_dir, "bank_accounts"),
        read_table(spark, data_dir, "bank_transactions"),
    )


def customer_activity_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, months: int = 12
) -> DataFrame:
    """Backfill point-in-time customer activity at past month ends for model training."""
    return activity_as_known(
        read_table(spark, data_dir, "bank_accounts"),
        read_table(spark, data_dir, "bank_transactions"),
        run_date,
        months,
    )


def monthly_activity_by_churn(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the activity of churned and retained customers by booking month."""
    activity_df = distinct_activity(
        read_booked_transactions(spark, data_dir), "account_id", "month_start"
    )
    owners_df = account_owners(read_table(spark, data_dir, "bank_accounts"))
    by_account_df = activity_by(activity_df, ["account_id", "month_start"])
    by_customer_df = activity_by(
        by_account_df.join(owners_df, "account_id"), ["customer_id", "month_start"]
    )
    labels_df = last_contacts(read_table(spark, data_dir, "bank_customers")).select(
        "customer_id", churn_label(col("last_contact_date"), run_date).alias("churned")
    )
    monthly_df = activity_by(
        by_customer_df.join(labels_df, "customer_id"),
        ["month_start", "churned"],
        count("*").alias("n_customers"),
    )
    return monthly_df.select("month_start", "churned", "n_customers", *ACTIVITY_TYPES)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of transaction amounts per month and type in one pass."""
    amounts_df = read_booked_transactions(spark, data_dir).filter(
        col("amount").isNotNull()
    )
    group_keys = ["month_start", "txn_type"]
    return approximate_percentiles(amounts_df, group_keys, "amount", AMOUNT_PERCENTILES)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per month and over a trailing three-month window.

    Builds one HyperLogLog sketch per month and unions three of them for the trailing window.
    """
    by_account_df = (
        read_booked_transactions(spark, data_dir)
        .groupBy("account_id", "month_start")
        .count()
    )
    owners_df = account_owners(read_table(spark, data_dir, "bank_accounts"))
    monthly_df = (
        by_account_df.join(owners_df, "account_id")
        .groupBy("month_start")
        .agg(
            F.sum("count").alias("n_rows"),
            hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("customers"),
        )
    )
    is_same_month = col("months_later") == 0
    rolling_df = (
        monthly_df.withColumn("months_later", explode(lit([0, 1, 2])))
        .groupBy(add_months("month_start", col("months_later")).alias("month_start"))
        .agg(
            F.sum(when(is_same_month, col("n_rows"))).alias("n_rows"),
            hll_union_agg(when(is_same_month, col("customers"))).alias("active_month"),
            hll_union_agg("customers").alias("active_three_months"),
        )
    )
    # An unmerged sketch's estimate depends on insertion order; a self-union removes that dependence.
    estimates = {
        name: hll_sketch_estimate(hll_union(name, name))
        for name in ("active_month", "active_three_months")
    }
    return rolling_df.filter(col("n_rows").isNotNull()).withColumns(estimates)


JOBS = (
    account_activity,
    customer_activity_backfill,
    monthly_activity_by_churn,
    approx_amount_quantiles,
    approx_active_customers,
)
