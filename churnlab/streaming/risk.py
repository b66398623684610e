"""Streaming job that updates existing customers' churn risk from the transaction feed."""

from dataclasses import replace
from datetime import date

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from churnlab.domain import CATEGORY_COLUMNS, RUN_DATE
from churnlab.functions.money import MONEY_TYPE
from churnlab.operators.extract import BankTables, one_row_per_customer
from churnlab.operators.frames import top_row_per_key
from churnlab.operators.ledger import (
    ACTIVITY_SCHEMA,
    ACTIVITY_TYPES,
    account_owners,
    activity_by,
    as_activity,
)
from churnlab.operators.scoring import predict, split_scorable
from churnlab.plans.extraction import read_bank
from churnlab.sources.merged_table import MergedTable
from churnlab.sources.models import SavedChurnModel
from churnlab.sources.tables import stream_table
from churnlab.streaming.batches import run_available_now
from churnlab.streaming.customers import resolve_stream_model
from churnlab.streaming.ledger import deduplicating_writer
from churnlab.workspace import cached, new_shared_path

RISK_COLUMNS = ("customer_id", *ACTIVITY_TYPES, "churned", "probability", "prediction")


def customer_risk_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of features and churn scores per customer.

    The row with the most activity is the latest.
    """
    category_schema = ", ".join(f"{name} string" for name in CATEGORY_COLUMNS)
    return MergedTable(
        spark,
        f"{output}/customer_risk",
        f"customer_id bigint, {ACTIVITY_SCHEMA}, age int, balance {MONEY_TYPE}, {category_schema}, "
        "churned int, probability double, prediction double",
        lambda df: top_row_per_key(df, ["customer_id"], df.columns[1:]),
    )


def _score_customers(model: Transformer, customers: DataFrame) -> DataFrame:
    scorable_df, unscorable_df = split_scorable(
        customers.drop("probability", "prediction")
    )
    return predict(model, scorable_df).unionByName(
        unscorable_df, allowMissingColumns=True
    )


def customer_risk_writer(
    transactions: DataFrame,
    bank: BankTables,
    saved_model: SavedChurnModel,
    output: str,
    run_date: date,
) -> DataStreamWriter:
    """Build a writer that adds new transactions to customer totals and rescores those customers.

    The first run initializes ``customer_risk_table`` with all customers and zero activity.
    """
    spark = transactions.sparkSession
    model = saved_model.load(spark)
    initial_customers = one_row_per_customer(
        replace(bank, transactions=bank.transactions.limit(0)), run_date
    )
    customer_risk_table(spark, output).merge(
        "opening", _score_customers(model, initial_customers)
    )

    def rescore_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = customer_risk_table(batch_df.sparkSession, output)
        account_activity = activity_by(batch_df, ["account_id"]).join(
            account_owners(bank.accounts), "account_id"
        )
        delta_struct = struct(*ACTIVITY_TYPES).alias("added")
        deltas = activity_by(account_activity, ["customer_id"]).select(
            "customer_id", delta_struct
        )
        total_exprs = {
            name: col(name) + col(f"added.{name}") for name in ACTIVITY_TYPES
        }
        existing_df = table.read(keys=deltas.select("customer_id"))
        with cached(
            existing_df.join(deltas, "customer_id").withColumns(total_exprs)
        ) as updated_df:
            table.merge(str(batch_id), _score_customers(model, updated_df))

    return deduplicating_writer(
        as_activity(transactions, "account_id"), output, rescore_batch
    )


def stream_customer_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update each customer's totals and churn risk as transactions arrive.

    ``model`` is the output directory of a model comparison or tuning run. If omitted, the first run
    trains a random forest. The set of customers and their labels are fixed on the first run.
    Customers with a missing age or balance are not scored.
    """
    output = output or new_shared_path(spark, "stream_customer_risk")
    saved_model = resolve_stream_model(spark, data_dir, output, model=model)
    transactions = stream_table(spark, data_dir, "bank_transactions")
    bank = read_bank(spark, data_dir)
    run_available_now(
        customer_risk_writer(transactions, bank, saved_model, output, run_date)
    )
    return customer_risk_table(spark, output).read().select(*RISK_COLUMNS)


JOBS = (stream_customer_risk,)
