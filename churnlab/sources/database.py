"""Read from a relational database over JDBC."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from churnlab.sources.schemas import SchemaMismatch

Decoders = Mapping[str, Callable[[Column], Column]]


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections.

    ``properties`` are Spark's JDBC options, such as ``user`` and ``password``.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = 8
    fetch_size: int = 10_000

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load settings from a JSON file, which keeps the password off the command line."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))


def _scan(
    spark: SparkSession, database: Database, relation: str, **partition_options
) -> DataFrame:
    properties = {"fetchsize": str(database.fetch_size), **database.properties}
    df = spark.read.jdbc(
        database.url, relation, properties=properties, **partition_options
    )
    return df.toDF(*(name.lower() for name in df.columns))


def get_key_bounds(
    spark: SparkSession, database: Database, relation: str, key: str
) -> tuple[int, int]:
    """Return the minimum and maximum of an integer column, or ``(0, 0)`` if it has no values."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {relation}) bounds"
    lower, upper = _scan(spark, database, query).collect()[0]
    return int(lower or 0), int(upper or 0)


def read_relation(
    spark: SparkSession,
    database: Database,
    relation: str,
    split_by: str | Sequence[str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a table or view with lower-case column names. Filters and projections are pushed down.

    If ``split_by`` names an integer column, which should be indexed, the read is partitioned into
    equal ranges of it. The outer ranges are unbounded and the first includes nulls, so no rows are
    missed regardless of ``bounds``. If omitted, ``bounds`` are queried from the database.

    For a skewed or clustered key, ``split_by`` may instead list SQL predicates, one per partition.
    Every row must match exactly one predicate.
    """
    if not split_by or database.readers < 2:
        return _scan(spark, database, relation)
    if not isinstance(split_by, str):
        partitioned = _scan(spark, database, relation, predicates=list(split_by))
        return partitioned.coalesce(database.readers)
    lower, upper = bounds or get_key_bounds(spark, database, relation, split_by)
    range_options = {
        "lowerBound": lower,
        "upperBound": upper,
        "numPartitions": database.readers,
    }
    return _scan(spark, database, relation, column=split_by, **range_options)


def read_query(
    spark: SparkSession,
    database: Database,
    query: str,
    split_by: str | Sequence[str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Push a query down to the database so that only its result rows are transferred."""
    return read_relation(spark, database, f"({query}) result_rows", split_by, bounds)


def enforce_schema(df: DataFrame, schema: str, source_name: str) -> DataFrame:
    """Select columns in schema order. Raise ``SchemaMismatch`` if any name or type differs."""
    actual = dict(df.dtypes)
    expected = {
        item.name: item.dataType.simpleString() for item in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} should be {expected.get(name, 'absent')} but is {actual.get(name, 'absent')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatch(f"{source_name}: {'; '.join(mismatches)}")
    return df.select(*expected)


def decode_columns(df: DataFrame, decoders: Decoders | None) -> DataFrame:
    """Decode columns from their database representation, such as timestamps in microseconds."""
    decoded = {name: decode(col(name)) for name, decode in (decoders or {}).items()}
    return df.withColumns(decoded)
