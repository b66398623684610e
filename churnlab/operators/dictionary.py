"""One-hot encoding backed by a category dictionary table, for columns of any cardinality.

Each column's categories are ranked by descending count, with ties broken by code point. Every
category except the last gets one slot in the feature vector. Categories unseen in training are
encoded as all zeros, like the dropped last category, so their rows can still be scored.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import DefaultParamsWriter, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    asc,
    col,
    count,
    desc,
    from_json,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from churnlab.functions.values import category
from churnlab.operators.frames import (
    MAX_BROADCAST_ROWS,
    category_values,
    count_by,
    join_lookup,
)
from churnlab.operators.ordering import with_row_numbers

DICTIONARY_SCHEMA = "column_name string, category string, n bigint, idx int, slot int"


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per category as ``(column_name, category, n)``, treating null as 'unknown'."""
    values_df = category_values(df, columns).withColumnRenamed("value", "category")
    return values_df.groupBy("column_name", "category").agg(count("*").alias("n"))


def rank_order() -> list[Column]:
    """Return the sort order used to assign vector slots to a column's ``category_counts``."""
    return [desc("n"), asc("category")]


def category_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a table of each category's count, rank within its column (``idx``) and vector ``slot``."""
    ranked_df = with_row_numbers(
        category_counts(df, columns), ["column_name"], rank_order()
    )
    cardinalities = count_by(ranked_df, "column_name")
    offsets = accumulate(
        (cardinalities.get(name, 1) - 1 for name in columns[:-1]), initial=0
    )
    offset_map = map_from_arrays(lit(list(columns)), lit(list(offsets)))
    index = (col("place") - 1).cast("int")
    slot = when(
        col("place") < col("group_size"), offset_map[col("column_name")] + index
    )
    return ranked_df.select(
        "column_name", "category", "n", index.alias("idx"), slot.alias("slot")
    )


def _sparse_indicator_vector(indices: Column, size: int) -> Column:
    """Build a sparse indicator vector via JSON, since Spark has no SQL function to create one."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        array_repeat(lit(1.0), F.size(indices)).alias("values"),
    )
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]


class DictionaryEncoder(Transformer, MLWritable):
    """A pipeline stage that adds the ``one_hot`` vector by joining a ``category_dictionary``."""

    def __init__(
        self, dictionary_df: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
    ):
        super().__init__()
        self.dictionary = dictionary_df
        self._max_broadcast = max_broadcast
        self._sizes = count_by(dictionary_df, "column_name")

    def n_slots(self, *columns: str) -> int:
        """Return the number of vector slots used by the given columns."""
        return sum(self._sizes.get(name, 1) - 1 for name in columns)

    def with_slots(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_slot`` for each column, and the unseen category count ``n_unseen``.

        Rows are shuffled only for columns whose lookup table is too large to broadcast.
        """
        encoded_df = df.withColumn("n_unseen", lit(0))
        for name in columns:
            lookup_df = self.dictionary.filter(col("column_name") == name).select(
                "category", lit(True).alias("known"), col("slot").alias(f"{name}_slot")
            )
            keyed_df = encoded_df.withColumn("category", category(name))
            encoded_df = (
                join_lookup(
                    keyed_df, lookup_df, ["category"], "left", self._max_broadcast
                )
                .withColumn(
                    "n_unseen", col("n_unseen") + col("known").isNull().cast("int")
                )
                .drop("category", "known")
            )
        return encoded_df

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = list(self._sizes)
        size = self.n_slots(*columns)
        slots = sort_array(array_compact(array(*(f"{name}_slot" for name in columns))))
        one_hot = _sparse_indicator_vector(slots, size).alias(
            "one_hot", metadata={"ml_attr": {"num_attrs": size}}
        )
        return self.with_slots(dataset, columns).select(*dataset.columns, one_hot)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the dictionary along with the stage."""
        return _DictionaryWriter(self)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved encoder from ``path``."""
        reader = SparkSession.active().read.schema(DICTIONARY_SCHEMA)
        return cls(reader.parquet(f"{path}/dictionary"))


class _DictionaryWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.dictionary.write.parquet(f"{path}/dictionary")
