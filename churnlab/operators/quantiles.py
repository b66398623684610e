"""Exact percentiles at any scale, and sketch-based approximations for single-pass screening."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    sort_array,
    when,
    zeroifnull,
)

from churnlab.functions.values import finite
from churnlab.operators.frames import melt, numeric_values
from churnlab.operators.ordering import BAND, compute_band_edges, with_band

DECILES = range(10, 100, 10)
# More bands mean fewer values to sort when locating a percentile.
SELECTION_BANDS = 250
# A KLL sketch of this size has a normalized rank error below 0.1% with 99% confidence.
KLL_SIZE = 4096


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of ``value`` per key, using the nearest-rank method.

    Per-band counts locate the band containing each percentile, and only values in those bands are
    shuffled. Keys identify columns or classes, so they are low-cardinality and never null.
    """
    banded_df = with_band(df, compute_band_edges(df, at_least=SELECTION_BANDS))
    row_count = col("count")
    running_count = col("reached")
    contains_rank = (running_count - row_count < col("rank")) & (
        col("rank") <= running_count
    )

    group_window = Window.partitionBy(*keys)
    target_bands_df = (
        banded_df.groupBy(*keys, BAND)
        .count()
        .withColumn("n", F.sum(row_count).over(group_window))
        .withColumn("reached", F.sum(row_count).over(group_window.orderBy(BAND)))
        .withColumn("percentile", explode(lit(list(percentiles))))
        .withColumn("rank", expr("(percentile * n + 99) div 100"))
        .filter(contains_rank)
        .select(
            *keys,
            BAND,
            "percentile",
            "n",
            (col("rank") - running_count + row_count).alias("rank")
        )
    )
    band_window = Window.partitionBy(*keys, "percentile").orderBy("value")
    return (
        banded_df.join(broadcast(target_bands_df), [*keys, BAND])
        .groupBy(*keys, "percentile", "n", "rank", "value")
        .count()
        .withColumn("reached", F.sum(row_count).over(band_window))
        .filter(contains_rank)
        .select(*keys, "percentile", "n", col("value").alias("quantile"))
    )


def assign_decile_bins(
    df: DataFrame,
    reference_df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Bin each value by the deciles of ``reference_df``.

    Returns ``(*id_columns, column_name, bin, upper_edge)`` per row and column. The bin is the
    number of decile edges (0 to 9) strictly below the value, or -1 if the value is missing.
    """
    deciles_df = exact_percentiles(
        numeric_values(reference_df, columns), ["column_name"], DECILES
    )
    edges_df = deciles_df.groupBy("column_name").agg(
        sort_array(collect_list("quantile")).alias("edges")
    )
    value = col("value")
    n_edges_below = sum(
        (get("edges", i) < value).cast("int") for i in range(len(DECILES))
    )
    return (
        melt(df, {name: finite(name) for name in columns}, id_columns)
        .join(broadcast(edges_df), "column_name", "left")
        .withColumn(
            "bin", when(value.isNull(), -1).otherwise(zeroifnull(n_edges_below))
        )
        .select(
            *id_columns, "column_name", "bin", get("edges", "bin").alias("upper_edge")
        )
    )


def approximate_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per key, returning observed values. Only KLL sketches are shuffled.

    The column must be a decimal with precision up to 18. Values are sketched as unscaled integers,
    because casting to double would lose precision.
    """
    decimal_type = df.schema[column].dataType
    scale_factor = lit(10**decimal_type.scale)
    sketches_df = df.groupBy(*keys).agg(
        count(column).alias("n"),
        kll_sketch_agg_bigint(
            (col(column) * scale_factor).cast("long"), KLL_SIZE
        ).alias("sketch"),
    )
    quantile_levels = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_bigint("sketch", quantile_levels)
    exploded_estimates = explode(map_from_arrays(lit(list(percentiles)), estimates))
    value = (col("units").cast("decimal(18,0)") / scale_factor).cast(decimal_type)
    long_df = sketches_df.select(
        *keys, "n", exploded_estimates.alias("percentile", "units")
    )
    return long_df.select(*keys, "percentile", "n", value.alias(column))


def sketches_to_counts(
    sketches_df: DataFrame, keys: Sequence[str], sketch_columns: Sequence[str]
) -> DataFrame:
    """Convert ``quantile_sketch`` columns to counts in the ``count_by_value_with_band`` format.

    This lets the exact statistics run on sketches. Sketches have a fixed size, so one band suffices.
    """
    long_df = melt(sketches_df, {name: col(name) for name in sketch_columns}, keys)
    points_df = long_df.withColumn("value", explode("value"))
    count_aggs = (
        count_if(col("column_name") == name).alias(name) for name in sketch_columns
    )
    return with_band(points_df.groupBy(*keys, "value").agg(*count_aggs), edges=[])
