"""Running totals and ranks over groups that are too large for one task.

A window ordered over a whole group sorts that group in a single task. This module splits each
group into contiguous ranges (bands) instead. Each band is summed independently, then offset by
the total of the preceding bands.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit, spark_partition_id

from churnlab.functions.sketches import quantile_sketch
from churnlab.sources.tables import materialize

BAND = "band"
BANDS_PER_PARTITION = 4
MAX_BANDS = 20_000
SKETCH_SHARES = 100


def compute_band_edges(df: DataFrame, at_least: int = 1) -> list[float]:
    """Compute edges that split the ``value`` column into bands with roughly equal row counts.

    Edges are estimated from quantile sketches. Their accuracy affects load balance, never results.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bands = max(at_least, min(BANDS_PER_PARTITION * n_partitions, MAX_BANDS))
    sketch_agg = quantile_sketch(col("value"), n_points=n_bands, accuracy=2 * n_bands)
    # A global sketch would force a single task to merge the sketches of all input splits.
    sketches = (
        df.withColumn("share", spark_partition_id() % SKETCH_SHARES)
        .groupBy("share")
        .agg(count("*").alias("n"), sketch_agg.alias("points"))
        .collect()
    )
    if not sketches:
        return []
    points = np.concatenate([sketch.points for sketch in sketches])
    weights = np.repeat([sketch.n for sketch in sketches], n_bands)
    edges = np.quantile(
        points, np.arange(1, n_bands) / n_bands, weights=weights, method="inverted_cdf"
    )
    return np.unique(edges).tolist()


def with_band(df: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Add a band index that is non-decreasing in ``value``. Values must be finite."""
    if not edges:
        return df.withColumn(BAND, lit(0.0))
    splits = [-math.inf, *edges, math.inf]
    return Bucketizer(splits=splits, inputCol="value", outputCol=BAND).transform(df)


def count_by_value_with_band(
    df: DataFrame, keys: Sequence[str], *count_aggs: Column
) -> DataFrame:
    """Compute ``count_aggs`` per key and distinct ``value``, and add the value's band.

    Partial aggregation collapses a heavily skewed value before the shuffle.
    """
    return with_band(
        df.groupBy(*keys, "value").agg(*count_aggs), compute_band_edges(df)
    )


def with_running_totals(
    banded_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum ``running_<w>`` and a group total ``total_<w>`` per weight.

    Within a group, band order must be consistent with ``order_by``.
    """
    group_window = Window.partitionBy(*keys).orderBy(BAND)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Prepend an offset row to each band that holds the sum of all preceding bands.
    offsets_df = (
        banded_df.groupBy(*keys, BAND)
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .select(
            *keys,
            BAND,
            lit(True).alias("opening"),
            *(F.sum(weight).over(preceding_window).alias(weight) for weight in weights),
            *(
                F.sum(weight).over(full_window).alias(f"total_{weight}")
                for weight in weights
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, BAND)
        .orderBy(desc_nulls_last("opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"running_{weight}": F.sum(weight).over(running_window) for weight in weights
    }
    totals = {
        f"total_{weight}": F.max(f"total_{weight}").over(running_window)
        for weight in weights
    }
    combined_df = banded_df.unionByName(offsets_df, allowMissingColumns=True)
    return (
        combined_df.withColumns(running_sums | totals)
        .filter(col("opening").isNull())
        .drop("opening")
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add ``place`` (1-based row number per group) and ``group_size``. Ordering must be unique."""
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        BAND, spark_partition_id()
    )
    # Range boundaries are resampled on every evaluation, so materialize before using them twice.
    banded_df = materialize(partitioned_df).withColumn("rows", lit(1))
    numbered_df = with_running_totals(banded_df, keys, order_by, ["rows"]).drop(
        BAND, "rows"
    )
    return numbered_df.withColumnsRenamed(
        {"running_rows": "place", "total_rows": "group_size"}
    )
