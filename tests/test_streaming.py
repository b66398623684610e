"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from churnlab.cli import get_jobs
from churnlab.sources.files import Folder
from churnlab.sources.tables import read_table, stream_table
from churnlab.streaming.batches import run_available_now
from churnlab.streaming.card_files import stream_card_file_ingest
from churnlab.streaming.customers import (
    waiting_customers_table,
    waiting_customers_writer,
)
from churnlab.streaming.ledger import (
    customer_activity_table,
    customer_activity_writer,
    stream_daily_cash_flow,
    stream_dormant_accounts,
)
from tests.feeds import IncrementalFileSource, delete_last_commit
from tests.support import (
    EXPECTED_SQL,
    arrow_table,
    assert_same_rows,
    run_duckdb_query,
    utc_timestamp,
    read_table_rows,
)

STREAMED_TABLES = {
    "stream_customer_activity": "bank_transactions",
    "stream_daily_cash_flow": "bank_transactions",
    "stream_dormant_accounts": "bank_transactions",
    "stream_customer_upsert": "new_customers",
    "stream_category_drift": "new_customers",
    "stream_dashboard_counts": "score_log",
}

LATE_OR_UNDATED = """
SELECT DISTINCT * FROM bank_transactions
WHERE booked_at IS NULL OR received_at > booked_at + INTERVAL 72 HOUR
"""


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_out_of_order_and_replayed_input_matches_batch_result(
    spark, tmp_path, name, table
):
    source = IncrementalFileSource(tmp_path / "in", table, n_files=3)
    output_dir = tmp_path / "out"
    for step in source:
        result_df = get_jobs()[name](spark, source.data_dir, str(output_dir))
        assert_same_rows(
            result_df, run_duckdb_query(source.data_dir, EXPECTED_SQL[name])
        )
        if step == 1:
            delete_last_commit(output_dir)


def test_state_updates_per_batch_do_not_grow_with_state_size(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    source = IncrementalFileSource(tmp_path / "in", "bank_transactions", n_files=20)
    output_dir = str(tmp_path / "out")
    transactions_df = stream_table(
        spark, source.data_dir, "bank_transactions", bytes_per_batch=1
    )
    accounts_df, batch_progress = (
        read_table(spark, source.data_dir, "bank_accounts"),
        [],
    )
    for step in source:
        if step in (9, 19):
            writer = customer_activity_writer(transactions_df, accounts_df, output_dir)
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            batch_progress += query.recentProgress

    expected = run_duckdb_query(
        source.data_dir, EXPECTED_SQL["stream_customer_activity"]
    )
    assert_same_rows(customer_activity_table(spark, output_dir).read(), expected)
    assert [progress.numInputRows for progress in batch_progress] == [36] * 20
    first, *_, last = (progress.stateOperators[0] for progress in batch_progress)
    assert last.numRowsUpdated < first.numRowsUpdated <= 36 and last.numRowsTotal == 600
    assert Folder(spark, output_dir).names() == ["customer_activity", "progress"]


def test_partially_written_batch_completes_on_restart(spark, tmp_path, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    source = IncrementalFileSource(tmp_path / "in", "bank_transactions", n_files=2)
    output_dir = str(tmp_path / "out")
    for _ in source:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "publish_json", raise_storage_error)
            stream_daily_cash_flow(spark, source.data_dir, output_dir)
        totals_df = stream_daily_cash_flow(spark, source.data_dir, output_dir)
    assert_same_rows(
        totals_df,
        run_duckdb_query(source.data_dir, EXPECTED_SQL["stream_daily_cash_flow"]),
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/late_or_undated").drop(
        "micro_batch"
    )
    assert_same_rows(quarantined_df, run_duckdb_query(source.data_dir, LATE_OR_UNDATED))


def test_replayed_card_files_are_loaded_once(spark, awkward_dir, tmp_path):
    source = IncrementalFileSource(tmp_path / "in", "card_csv_lines", n_files=2)
    output_dir = tmp_path / "out"
    for _ in source:
        accounts_df = stream_card_file_ingest(spark, source.data_dir, str(output_dir))
        delete_last_commit(output_dir)
    assert_same_rows(accounts_df, stream_card_file_ingest(spark, awkward_dir))
    n_lines = len(read_table_rows(awkward_dir, "card_csv_lines"))
    assert spark.read.parquet(f"{output_dir}/cards").count() == n_lines


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    source = IncrementalFileSource(tmp_path / "in", "new_customers", n_files=4)
    output_dir = str(tmp_path / "out")
    list(source)
    stream_df = stream_table(spark, source.data_dir, "new_customers", bytes_per_batch=1)
    run_available_now(waiting_customers_writer(stream_df, output_dir))
    table = waiting_customers_table(spark, output_dir)
    assert table.applied() == ["0", "1", "2", "3"]
    assert_same_rows(
        table.read(),
        run_duckdb_query(source.data_dir, EXPECTED_SQL["stream_customer_upsert"]),
    )


def test_late_transactions_shorten_then_remove_dormant_period(spark, tmp_path):
    input_dir = tmp_path / "bank_transactions.parquet"
    input_dir.mkdir()

    def ingest_transactions(*days: str) -> list[tuple]:
        rows = [{"account_id": 1, "booked_at": utc_timestamp(day)} for day in days]
        pq.write_table(
            arrow_table("bank_transactions", rows), input_dir / f"{days[0]}.parquet"
        )
        dormant_periods_df = stream_dormant_accounts(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return dormant_periods_df.select("silent_after", "resumed_on").collect()

    assert ingest_transactions("2023-12-01", "2024-05-01") == [
        (date(2023, 12, 1), date(2024, 5, 1))
    ]
    assert ingest_transactions("2024-01-01") == [(date(2024, 1, 1), date(2024, 5, 1))]
    assert ingest_transactions("2024-02-01") == []
