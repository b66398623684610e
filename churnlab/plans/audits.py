"""Data quality audits for source tables and scoring input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from churnlab.operators.audits import (
    input_problems,
    find_overstated_activity,
    row_checks,
    unmatched_check,
)
from churnlab.operators.frames import union_all
from churnlab.operators.scoring import split_scorable
from churnlab.plans.extraction import read_bank
from churnlab.sources.tables import read_table, store
from churnlab.workspace import new_shared_path, run_in_parallel


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls and referential integrity violations in the four bank tables."""
    bank = read_bank(spark, data_dir)
    checks = {
        "bank_customers": (
            row_checks(bank.customers, "customer_id"),
            unmatched_check(bank.customers, bank.accounts, "customer_id", "no_account"),
        ),
        "bank_accounts": (
            row_checks(bank.accounts, "account_id", key_identifies_row=True),
            unmatched_check(bank.accounts, bank.customers, "customer_id", "orphans"),
        ),
        # The memo column is optional, so exclude it from the null checks.
        "bank_transactions": (
            row_checks(
                bank.transactions.drop("memo"),
                "transaction_id",
                key_identifies_row=True,
            ),
            unmatched_check(bank.transactions, bank.accounts, "account_id", "orphans"),
        ),
        "bank_products": (
            row_checks(bank.products, "customer_id"),
            unmatched_check(bank.products, bank.customers, "customer_id", "orphans"),
        ),
    }
    return union_all(
        union_all(result_dfs).select(lit(table).alias("table_name"), "check_name", "n")
        for table, result_dfs in checks.items()
    )


def extract_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose activity the classic extract overstates, and by how much."""
    return find_overstated_activity(read_bank(spark, data_dir))


def scoring_input_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report missing numeric values and null or unseen categories in the scoring input.

    Rows missing a numeric value are written to ``quarantine``, all others to ``ready_to_score``.
    """
    output = output or new_shared_path(spark, "scoring_input_validation")
    input_df = read_table(spark, data_dir, "new_customers")
    scorable_df, incomplete_df = split_scorable(input_df)
    issues_df, *_ = run_in_parallel(
        spark,
        [
            partial(
                input_problems,
                input_df,
                read_table(spark, data_dir, "customer_history"),
            ),
            partial(store, scorable_df, f"{output}/ready_to_score"),
            partial(store, incomplete_df, f"{output}/quarantine"),
        ],
    )
    return issues_df


JOBS = (source_integrity_audit, extract_fanout_audit, scoring_input_validation)
