"""Data quality checks for source data issues that would silently distort results."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from churnlab.domain import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from churnlab.functions.money import DEPOSIT, MONEY_TYPE, amount_for_type, sum_amounts
from churnlab.functions.values import is_finite, total
from churnlab.operators.extract import BankTables
from churnlab.operators.frames import join_lookup, melt
from churnlab.sources.tables import materialize


def row_checks(df: DataFrame, key: str, key_identifies_row: bool = False) -> DataFrame:
    """Count rows, duplicate rows, duplicate keys and rows with nulls, as ``(check_name, n)``.

    Duplicate counts exclude the first occurrence. Set ``key_identifies_row`` if rows sharing a
    key are known to be identical, so only the keys need to be shuffled.
    """
    has_null = reduce(or_, (col(name).isNull() for name in df.columns))
    row_counts_df = df.groupBy(*([key] if key_identifies_row else df.columns)).agg(
        count("*").alias("copies"), count_if(has_null).alias("with_null")
    )
    key_counts_df = row_counts_df.groupBy(key).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        F.sum("with_null").alias("with_null"),
    )
    checks_df = key_counts_df.agg(
        total("copies").alias("rows"),
        total(col("copies") - col("variants")).alias("repeated_rows"),
        total(col("copies") - 1).alias("repeated_keys"),
        total("with_null").alias("rows_with_null"),
    )
    return checks_df.unpivot([], checks_df.columns, "check_name", "n")


def unmatched_check(
    df: DataFrame, reference_df: DataFrame, key: str, check_name: str
) -> DataFrame:
    """Count rows whose join key is null or missing from ``reference_df``, as ``(check_name, n)``."""
    counts_df = df.groupBy(key).agg(count("*").alias("n"))
    unmatched_df = counts_df.join(reference_df.select(key).distinct(), key, "left_anti")
    return unmatched_df.agg(lit(check_name).alias("check_name"), total("n").alias("n"))


def find_overstated_activity(tables: BankTables) -> DataFrame:
    """Return inflated and true totals for customers whose activity the classic extract overcounts."""
    transactions_df = tables.transactions.groupBy(
        "transaction_id", "account_id", amount_for_type(DEPOSIT).alias("deposit")
    ).agg(count("*").alias("copies"))
    account_totals_df = transactions_df.groupBy("account_id").agg(
        F.sum("copies").alias("transaction_rows"),
        count("*").alias("true_count"),
        sum_amounts(col("deposit") * col("copies")).alias("delivered_deposits"),
        sum_amounts("deposit").alias("true_deposits"),
    )
    customer_totals_df = (
        account_totals_df.join(tables.accounts, "account_id")
        .groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in account_totals_df.columns[1:]))
    )
    customer_counts_df = tables.customers.groupBy("customer_id").agg(
        count("*").alias("customer_rows")
    )
    product_counts_df = tables.products.groupBy("customer_id").agg(
        count("*").alias("product_rows")
    )
    join_fanout = col("customer_rows") * greatest("product_rows", lit(1))
    return (
        customer_totals_df.join(customer_counts_df, "customer_id")
        .join(product_counts_df, "customer_id", "left")
        .fillna(0, ["product_rows"])
        .select(
            "customer_id",
            "customer_rows",
            "product_rows",
            "transaction_rows",
            (join_fanout * col("transaction_rows")).alias("extract_count"),
            "true_count",
            (join_fanout * col("delivered_deposits"))
            .cast(MONEY_TYPE)
            .alias("extract_deposits"),
            col("true_deposits").cast(MONEY_TYPE).alias("true_deposits"),
        )
        .filter(col("extract_count") > col("true_count"))
    )


def input_problems(incoming: DataFrame, training: DataFrame) -> DataFrame:
    """Count incoming rows and customers with missing numeric values or null or unseen categories."""
    id_cols = ["customer_id", "submitted_at"]
    flags_df = melt(
        incoming, {name: ~is_finite(name) for name in NUMERIC_COLUMNS}, id_cols
    )
    missing_df = flags_df.filter("value").select(
        *id_cols, "column_name", lit("missing_number").alias("problem")
    )

    def melt_categories(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        return df.unpivot(
            list(keep_cols), list(CATEGORY_COLUMNS), "column_name", "category"
        )

    known_df = materialize(melt_categories(training, []).distinct())
    # Null join keys never match, so the anti join returns both null and unseen categories.
    unmatched_df = join_lookup(
        melt_categories(incoming, id_cols), known_df, known_df.columns, "left_anti"
    )
    problem_type = when(col("category").isNull(), "null_category").otherwise(
        "unseen_category"
    )
    problems_df = unmatched_df.withColumn("problem", problem_type).unionByName(
        missing_df, allowMissingColumns=True
    )
    return problems_df.groupBy("column_name", "problem", "category").agg(
        count("*").alias("n_rows"),
        count_distinct("customer_id").alias("n_customers"),
        F.min("submitted_at").alias("first_seen"),
    )
