"""General-purpose helpers for reshaping and joining DataFrames."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    stack,
    struct,
    to_json,
    transform,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from churnlab.functions.values import category, finite
from churnlab.sources.tables import create_local_df

# A table must be within both limits to be broadcast.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20

# Fixed size of a field in Spark's row format, excluding variable-length string or array data.
FIELD_BYTES = 8


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, excluding IDs."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and not field.name.endswith("_id")
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def count_by(df: DataFrame, key: str) -> Counter:
    """Collect row counts for a low-cardinality key, such as a split or a fold."""
    return Counter(dict(df.groupBy(key).count().collect()))


def melt(
    df: DataFrame, values: Mapping[str, Column], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*id_columns, column_name, value)`` row per input row and named expression.

    Unlike ``unpivot``, this lets Spark reuse a downstream shuffle across two branches of a plan.
    """
    stack_args = (arg for name, value in values.items() for arg in (lit(name), value))
    return df.select(
        *id_columns, stack(lit(len(values)), *stack_args).alias("column_name", "value")
    )


def numeric_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format, keeping only finite values."""
    long_df = melt(df, {name: finite(name) for name in columns}, id_columns)
    return long_df.filter(col("value").isNotNull())


def category_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to long format, replacing nulls with 'unknown'."""
    return melt(df, {name: category(name) for name in columns}, id_columns)


def fill_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row with zero counts and null statistics for each column missing from ``stats_df``."""
    names_df = create_local_df(
        stats_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna(0, list(count_columns))


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the greatest row per key, comparing ``order_by`` columns in order with nulls lowest.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    ``extra_aggs`` are computed over all rows of each key.
    """
    top_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("winner"), *extra_aggs
    )
    return top_df.select(*keys, "winner.*", *top_df.columns[len(keys) + 1 :])


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or anti equi-join that is eligible for AQE skew join optimization.

    Spark splits skewed partitions only when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregate or another join on the same keys
    breaks that. Null-safe equality hashes keys differently, so this join always gets its own
    shuffles. Null keys still never match.
    """
    key_aliases = {key: f"partner_{key}" for key in keys}
    renamed_df = right.dropna(subset=list(keys)).withColumnsRenamed(key_aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(renamed_df, join_conditions, how).drop(*key_aliases.values())


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        payload_sizes = [octet_length(value)]
    elif isinstance(data_type, StructType):
        payload_sizes = [
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        item_sizes = transform(
            value, lambda item: _estimate_bytes(item, data_type.elementType)
        )
        payload_sizes = [
            aggregate(item_sizes, lit(0).cast("long"), lambda acc, size: acc + size)
        ]
    elif isinstance(data_type, MapType):
        payload_sizes = [octet_length(to_json(value))]
    else:
        payload_sizes = []
    return sum(map(zeroifnull, payload_sizes), lit(FIELD_BYTES).cast("long"))


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Scan a stored table to check whether it is within the broadcast row and byte limits."""
    row_bytes = _estimate_bytes(struct("*"), df.schema)
    n_rows, n_bytes = df.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()
    return n_rows <= max_rows and n_bytes <= MAX_BROADCAST_BYTES


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a stored lookup table, broadcasting it if it is small enough.

    Broadcasting avoids shuffling ``df``. Larger tables fall back to ``skew_join``.
    """
    if fits_broadcast(lookup_df, max_broadcast):
        return df.join(broadcast(lookup_df), list(keys), how)
    return skew_join(df, lookup_df, keys, how)
