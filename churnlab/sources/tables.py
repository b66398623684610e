"""Parquet table I/O. Each input is a file or folder at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnlab.sources.schemas import SCHEMAS
from churnlab.workspace import new_intermediate_path

# Maximum input size per micro-batch; a larger backlog is split across several batches.
BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's existing and new files with its declared schema."""
    # Spark's file source requires a plain path to be a folder, but a glob can also match one file.
    pattern = f"{data_dir}/{name}[.]parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)


def store(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a Parquet table and read it back. Fail if it exists, unless ``replace`` is set."""
    mode = "overwrite" if replace else "errorifexists"
    rows.write.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage so it is computed once and survives executor loss."""
    return store(rows, new_intermediate_path(rows.sparkSession))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so Spark can scan it without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
