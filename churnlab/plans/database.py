"""Ingestion, extraction and scoring jobs that read directly from the bank's relational database."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from churnlab.domain import RUN_DATE, CHURN_INACTIVITY_MONTHS
from churnlab.functions.dates import months_before
from churnlab.operators.extract import BankTables, classic_extract
from churnlab.plans.drift import monitor
from churnlab.plans.extraction import CUSTOMER_DATA, labelled_customers
from churnlab.plans.scoring import CARRIED, score_batch
from churnlab.sources.database import (
    Database,
    Decoders,
    enforce_schema,
    decode_columns,
    get_key_bounds,
    read_query,
    read_relation,
)
from churnlab.sources.models import SavedChurnModel
from churnlab.sources.schemas import SCHEMAS
from churnlab.sources.tables import create_local_df, materialize, store

log = logging.getLogger(__name__)

CUSTOMER_ACCOUNTS_QUERY = """
SELECT holder.customer_id, account.account_id, holder.age, account.balance,
       holder.last_contact_date,
       CASE WHEN holder.last_contact_date < CAST('{cutoff}' AS DATE) THEN 1 ELSE 0 END AS churned
FROM bank_accounts account
JOIN bank_customers holder ON holder.customer_id = account.customer_id
"""

# Partition column for parallel reads of each table.
SPLIT_COLUMNS = {
    "bank_customers": "customer_id",
    "bank_accounts": "account_id",
    "bank_transactions": "transaction_id",
    "bank_products": "customer_id",
    "new_customers": "customer_id",
}


def ingest_query(
    spark: SparkSession,
    database: Database,
    query: str,
    path: str,
    split_by: str | None = None,
    bounds: tuple[int, int] | None = None,
    decoders: Decoders | None = None,
) -> DataFrame:
    """Push a query down to the database and write its result. Never overwrites existing data."""
    return store(
        decode_columns(read_query(spark, database, query, split_by, bounds), decoders),
        path,
    )


def ingest_customer_accounts(
    spark: SparkSession,
    database: Database,
    output: str,
    run_date: date = RUN_DATE,
    decoders: Decoders | None = None,
) -> DataFrame:
    """Join and label customers and accounts in the database, and write only the joined rows.

    Reads are partitioned by account to avoid skew from customers with very many accounts.
    Partition bounds come from the accounts table alone, avoiding an extra join in the database.
    """
    query = CUSTOMER_ACCOUNTS_QUERY.format(
        cutoff=months_before(run_date, CHURN_INACTIVITY_MONTHS)
    )
    bounds = get_key_bounds(spark, database, "bank_accounts", "account_id")
    path = f"{output}/customer_accounts"
    return ingest_query(spark, database, query, path, "account_id", bounds, decoders)


def read_source(
    spark: SparkSession,
    database: Database,
    table: str,
    decoders: Decoders | None = None,
    relation: str | None = None,
) -> DataFrame:
    """Read a source table and enforce its schema. ``relation`` overrides the table name to read."""
    raw_df = read_relation(spark, database, relation or table, SPLIT_COLUMNS[table])
    return enforce_schema(
        decode_columns(raw_df, decoders), SCHEMAS[table], relation or table
    )


def ingest_table(
    spark: SparkSession,
    database: Database,
    table: str,
    data_dir: str,
    decoders: Decoders | None = None,
) -> DataFrame:
    """Validate a source table's schema and copy it into ``data_dir`` for downstream jobs."""
    return store(
        read_source(spark, database, table, decoders), f"{data_dir}/{table}.parquet"
    )


def land_source_tables(
    spark: SparkSession, data_dir: str, connection: str
) -> DataFrame:
    """Copy the four bank tables and the scoring table from the database into the data directory.

    ``connection`` is a JSON file with the fields of ``Database``. Tables are copied sequentially,
    so the limit on concurrent readers holds for the whole job.
    """
    database = Database.from_file(connection)
    row_counts = {
        table: ingest_table(spark, database, table, data_dir).count()
        for table in SPLIT_COLUMNS
    }
    return create_local_df(
        spark, row_counts.items(), "table_name string, n_rows bigint"
    )


def land_query_result(
    spark: SparkSession,
    data_dir: str,
    connection: str,
    query: str,
    table: str,
    split_by: str | None = None,
) -> DataFrame:
    """Run a query in the database and write its result to the data directory as ``table``.

    ``split_by`` names an integer column of the result used to partition the read.
    """
    database = Database.from_file(connection)
    return ingest_query(spark, database, query, f"{data_dir}/{table}.parquet", split_by)


def extract_churn_table(
    spark: SparkSession,
    database: Database,
    output: str,
    run_date: date | None = None,
    decoders: Mapping[str, Decoders] | None = None,
) -> DataFrame:
    """Write the ``churn_extract`` table as of ``run_date``, which defaults to today in UTC.

    Grouping runs in Spark because string collation varies between databases. The run date is
    logged and recorded in the ``extract_run`` table. An existing extract is never overwritten.
    """
    run_date = run_date or datetime.now(UTC).date()
    # The four tables are read concurrently. The transactions table gets all remaining readers.
    small_table_readers = max(1, database.readers // 8)
    readers_by_table = {
        "bank_customers": small_table_readers,
        "bank_accounts": small_table_readers,
        "bank_transactions": database.readers - 3 * small_table_readers,
        "bank_products": small_table_readers,
    }
    source_dfs = (
        read_source(
            spark,
            replace(database, readers=n_readers),
            table,
            (decoders or {}).get(table),
        )
        for table, n_readers in readers_by_table.items()
    )
    extract_df = store(
        classic_extract(BankTables(*source_dfs), run_date), f"{output}/{CUSTOMER_DATA}"
    )
    store(
        create_local_df(spark, [(run_date,)], "run_date date"), f"{output}/extract_run"
    )
    log.info("extracted the churn table as of %s", run_date)
    return extract_df


def extract_from_database(
    spark: SparkSession, data_dir: str, connection: str, run_date: date | None = None
) -> DataFrame:
    """Build the labelled churn table from the database and write it to the data directory.

    ``connection`` is a JSON file with the fields of ``Database``.
    """
    return extract_churn_table(
        spark, Database.from_file(connection), data_dir, run_date
    )


def score_and_monitor(
    database: Database,
    table: str,
    model: str,
    training_df: DataFrame,
    output: str,
    run_time: datetime | None = None,
    decoders: Decoders | None = None,
) -> DataFrame:
    """Score a database table with the model published in ``model``, and check it for drift.

    The table is read once, so the predictions, run log and drift report cover the same rows even
    if the source changes. ``run_time`` defaults to the current time.
    """
    spark = training_df.sparkSession
    run_time = run_time or datetime.now(UTC)
    saved_model = SavedChurnModel.current(spark, model)
    input_df = materialize(
        read_source(spark, database, "new_customers", decoders, table)
    )
    predictions_df = score_batch(
        input_df, saved_model, output, run_time, (*CARRIED, "churned")
    )
    monitor(training_df, input_df, output)
    return predictions_df


def score_from_database(
    spark: SparkSession,
    data_dir: str,
    connection: str,
    model: str,
    output: str,
    table: str = "new_customers",
    run_time: datetime | None = None,
    extract: str | None = None,
) -> DataFrame:
    """Score new customers from the database, log the run and write a drift report.

    ``model`` is the output directory of a model comparison or tuning job. The drift baseline is
    the archive, or the churn extract in the ``extract`` output directory if given.
    """
    training_df = labelled_customers(spark, data_dir, extract)
    database = Database.from_file(connection)
    return score_and_monitor(database, table, model, training_df, output, run_time)


JOBS = (
    land_source_tables,
    land_query_result,
    extract_from_database,
    score_from_database,
)
