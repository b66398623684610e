"""Helpers for running micro-batch queries with exactly-once writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from churnlab.sources.files import Folder
from churnlab.sources.merged_table import MergedTable
from churnlab.sources.tables import create_local_df, store


def batch_writer(
    stream: DataFrame,
    output: str,
    handler: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``handler`` and checkpoints under ``output``.

    On restart, Spark replays the unfinished batch with the same rows and batch ID.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler)
    return writer.option("checkpointLocation", f"{output}/progress")


def upsert_writer(
    stream: DataFrame,
    output: str,
    table_factory: Callable[[SparkSession, str], MergedTable],
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch exactly once into ``table_factory``'s table."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if not table_factory(batch.sparkSession, output).merge(str(batch_id), batch):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch.write.format("noop").mode("append").save()

    return batch_writer(stream, output, upsert_batch, "update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(
    rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a micro-batch to its own table partition, so a replay overwrites it idempotently."""
    return store(
        rows, f"{path}/micro_batch={batch_id}", replace=True, partition_by=partition_by
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches written by ``append_batch``, with the ``micro_batch`` partition column."""
    schema = f"{schema}, micro_batch bigint"
    if not Folder(spark, path).exists():
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
