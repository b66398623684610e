"""Streaming ingestion of card CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from churnlab.functions.values import total
from churnlab.operators.card_lines import LOADED, QUARANTINE, SKIPPED, route_cards
from churnlab.sources.csv_files import number_lines, stream_blocks
from churnlab.sources.merged_table import MergedTable
from churnlab.sources.tables import stream_table
from churnlab.streaming.batches import append_batch, batch_writer, run_available_now
from churnlab.workspace import new_shared_path

LINE_COUNTS = ("n_lines", "n_skipped", "n_ok", "n_rejected", "n_defaulted")


def file_line_counts_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of per-file line counts by route."""
    sums = [total(name).alias(name) for name in LINE_COUNTS]
    return MergedTable(
        spark,
        f"{output}/file_accounts",
        ", ".join(["file_name string", *(f"{name} bigint" for name in LINE_COUNTS)]),
        lambda df: df.groupBy("file_name").agg(*sums),
    )


def card_file_writer(lines: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that appends to ``cards`` by route and updates ``file_line_counts_table``.

    Accepts numbered lines, or unnumbered lines from ``stream_blocks``.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = batch if "line_no" in batch.columns else number_lines(batch)
        stored = append_batch(
            route_cards(numbered), f"{output}/cards", batch_id, ["route"]
        )
        route = col("route")
        line_counts = stored.select(
            "file_name",
            lit(1).alias("n_lines"),
            (route == SKIPPED).cast("int").alias("n_skipped"),
            (route == LOADED).cast("int").alias("n_ok"),
            (route == QUARANTINE).cast("int").alias("n_rejected"),
            col("defaulted").alias("n_defaulted"),
        )
        file_line_counts_table(batch.sparkSession, output).merge(
            str(batch_id), line_counts
        )

    return batch_writer(lines, output, ingest_batch)


def stream_card_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Ingest each new card file once, with running counts of valid and rejected lines per file.

    Lines are read from the ``card_csv_lines`` table, or directly from the files in ``csv_folder``.
    """
    output = output or new_shared_path(spark, "stream_card_file_ingest")
    if csv_folder:
        lines = stream_blocks(spark, csv_folder)
    else:
        lines = stream_table(spark, data_dir, "card_csv_lines")
    run_available_now(card_file_writer(lines, output))
    return file_line_counts_table(spark, output).read()


JOBS = (stream_card_file_ingest,)
