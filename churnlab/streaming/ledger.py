"""Streaming jobs for the transaction feed, which contains duplicate and late-arriving records."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    datediff,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from churnlab.domain import RUN_DATE, CHURN_INACTIVITY_MONTHS
from churnlab.functions.dates import utc_date
from churnlab.functions.values import total
from churnlab.operators.frames import top_row_per_key
from churnlab.operators.ledger import (
    ACTIVITY_SCHEMA,
    ACTIVITY_TYPES,
    account_owners,
    activity_by,
    as_activity,
)
from churnlab.sources.merged_table import MergedTable
from churnlab.sources.tables import read_table, stream_table
from churnlab.streaming.batches import (
    append_batch,
    batch_writer,
    run_available_now,
    upsert_writer,
)
from churnlab.workspace import cached, new_shared_path

# A transaction is late if it was received more than this long after it was booked.
LATENESS_THRESHOLD = timedelta(hours=72)


def deduplicating_writer(
    transactions: DataFrame,
    output: str,
    batch_handler: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that deduplicates transactions by ID, however late a duplicate arrives.

    Seen IDs are kept in the state store and looked up by key, so the cost per batch does not grow
    over time. No watermark is set because it would drop late rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so state is updated once, even if the handler rereads or skips it.
        with cached(batch_df):
            batch_df.count()
            batch_handler(batch_df, batch_id)

    return batch_writer(
        transactions.dropDuplicates(["transaction_id"]), output, process_batch
    )


def customer_activity_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of cumulative activity per customer."""
    return MergedTable(
        spark,
        f"{output}/customer_activity",
        f"customer_id bigint, {ACTIVITY_SCHEMA}, last_booked_at timestamp",
        lambda df: activity_by(df, ["customer_id"], _last_booking("last_booked_at")),
    )


def _last_booking(column: str) -> Column:
    return F.max(column).alias("last_booked_at")


def customer_activity_writer(
    transactions: DataFrame, accounts: DataFrame, output: str
) -> DataStreamWriter:
    """Build a writer that aggregates new transactions into ``customer_activity_table``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity = as_activity(batch_df, "account_id", "booked_at")
        account_activity = activity_by(
            activity, ["account_id"], _last_booking("booked_at")
        )
        updates = account_activity.join(account_owners(accounts), "account_id")
        customer_activity_table(batch_df.sparkSession, output).merge(
            str(batch_id), updates
        )

    return deduplicating_writer(transactions.drop("memo"), output, merge_batch)


def stream_customer_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each customer's activity from the transaction feed, ignoring duplicates."""
    output = output or new_shared_path(spark, "stream_customer_activity")
    transactions = stream_table(spark, data_dir, "bank_transactions")
    accounts = read_table(spark, data_dir, "bank_accounts")
    run_available_now(customer_activity_writer(transactions, accounts, output))
    return customer_activity_table(spark, output).read()


def cash_flow_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of on-time activity and late transaction counts per booking day."""
    return MergedTable(
        spark,
        f"{output}/daily_cash_flow",
        f"booking_day date, {ACTIVITY_SCHEMA}, n_late bigint",
        lambda df: activity_by(df, ["booking_day"], total("n_late").alias("n_late")),
    )


def cash_flow_writer(transactions: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer for ``cash_flow_table`` and the ``late_or_undated`` quarantine table."""
    # Use epoch microseconds so daylight saving time transitions do not affect the delay.
    delay_micros = unix_micros("received_at") - unix_micros("booked_at")
    is_late = delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
    is_late_or_undated = col("booked_at").isNull() | is_late

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            batch_df.filter(is_late_or_undated), f"{output}/late_or_undated", batch_id
        )
        activity = as_activity(
            batch_df.filter(col("booked_at").isNotNull()),
            utc_date("booked_at").alias("booking_day"),
            is_late.cast("int").alias("n_late"),
        )
        on_time_exprs = {
            name: when(col("n_late") == 0, col(name)) for name in ACTIVITY_TYPES
        }
        cash_flow_table(batch_df.sparkSession, output).merge(
            str(batch_id), activity.withColumns(on_time_exprs)
        )

    # Memos can be large and are only needed in the quarantine table.
    pruned_df = transactions.withColumn("memo", when(is_late_or_undated, col("memo")))
    return deduplicating_writer(pruned_df, output, merge_batch)


def stream_daily_cash_flow(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum withdrawals and deposits per booking day, tracking late arrivals separately."""
    output = output or new_shared_path(spark, "stream_daily_cash_flow")
    run_available_now(
        cash_flow_writer(stream_table(spark, data_dir, "bank_transactions"), output)
    )
    return cash_flow_table(spark, output).read()


def _is_inactive(last_active_date: Column, end_date: Column) -> Column:
    return last_active_date < add_months(end_date, -CHURN_INACTIVITY_MONTHS)


def silence_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of each account's past inactivity periods and current open-ended gap.

    An account's active day count only increases, so the row with the highest count is the latest.
    """
    return MergedTable(
        spark,
        f"{output}/silences",
        "account_id bigint, n_days int, pauses array<struct<silent_after: date, resumed_on: date>>",
        lambda df: top_row_per_key(df, ["account_id"], ["n_days", "pauses"]),
    )


def inactivity_writer(transactions: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that upserts inactivity periods into ``silence_table``.

    The state holds each account's distinct active dates, so it is bounded by the number of calendar
    days even for the busiest account. Any new transaction, however late, causes the account's
    inactivity periods to be recomputed.
    """

    def build_gap(day: Column, index: Column) -> Column:
        return struct(
            day.alias("silent_after"), get("days", index + 1).alias("resumed_on")
        )

    valid_df = transactions.filter(
        col("account_id").isNotNull() & col("booked_at").isNotNull()
    )
    active_days = sort_array(collect_set(utc_date("booked_at")))
    open_or_long_gaps = F.filter(
        transform("days", build_gap),
        lambda gap: gap.resumed_on.isNull()
        | _is_inactive(gap.silent_after, gap.resumed_on),
    )
    accounts = valid_df.groupBy("account_id").agg(active_days.alias("days"))
    updates = accounts.select(
        "account_id", size("days").alias("n_days"), open_or_long_gaps.alias("pauses")
    )
    return upsert_writer(updates, output, silence_table)


def inactivity_periods_as_of(accounts: DataFrame, run_date: date) -> DataFrame:
    """Return inactivity periods from ``silence_table`` rows, ignoring bookings after ``run_date``."""
    resumed_on = when(col("resumed_on") <= run_date, col("resumed_on"))
    end_date = coalesce("resumed_on", lit(run_date))
    return (
        accounts.select("account_id", inline("pauses"))
        .withColumn("resumed_on", resumed_on)
        .filter(_is_inactive(col("silent_after"), end_date))
        .withColumn("days_silent", datediff(end_date, "silent_after"))
    )


def stream_dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Find accounts that were inactive for over three months, with any reactivation dates."""
    output = output or new_shared_path(spark, "stream_dormant_accounts")
    run_available_now(
        inactivity_writer(stream_table(spark, data_dir, "bank_transactions"), output)
    )
    return inactivity_periods_as_of(silence_table(spark, output).read(), run_date)


JOBS = (stream_customer_activity, stream_daily_cash_flow, stream_dormant_accounts)
