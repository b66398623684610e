"""Single-pass descriptive statistics that shuffle only partial aggregates."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    floor,
    inline,
    lit,
    posexplode,
    signum,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from churnlab.functions.values import category, finite, is_labelled, total, has_variance
from churnlab.operators.frames import fill_missing_column_stats, numeric_columns
from churnlab.sources.tables import create_local_df

# Maps each summary metric to the column it averages.
SUMMARY_MEANS = {"avg_age": "age", "avg_balance": "balance", "churn_rate": "churned"}


def describe_numbers(df: DataFrame) -> DataFrame:
    """Compute counts, mean, sample stddev, min and max of each numeric column's finite values."""
    columns = numeric_columns(df)

    def build_stats_struct(name: str) -> Column:
        stddev = stddev_samp(name)
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            (count("*") - count(name)).alias("n_missing"),
            avg(name).alias("mean"),
            when(has_variance(name), stddev).when(count(name) > 1, 0.0).alias("stddev"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )

    finite_df = df.select(*(finite(name).alias(name) for name in columns))
    return finite_df.agg(array(*map(build_stats_struct, columns)).alias("all")).select(
        inline("all")
    )


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, distinct counts, and min and max (by code point) of string columns."""
    long_df = df.unpivot([], list(columns), "column_name", "value")
    counts_df = long_df.groupBy("column_name", "value").agg(count("*").alias("rows"))
    is_not_null = col("value").isNotNull()
    stats_df = counts_df.groupBy("column_name").agg(
        total(when(is_not_null, col("rows"))).alias("n"),
        total(when(~is_not_null, col("rows"))).alias("n_null"),
        count("value").alias("n_distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return fill_missing_column_stats(stats_df, columns, ["n", "n_null", "n_distinct"])


def explode_column_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row into pairs of finite values ``x`` and ``y`` for column indices ``i <= j``.

    Grouping these keeps the generated code small regardless of the number of columns, and the
    pairs are aggregated map-side.
    """
    arrays_df = df.select(array(*map(finite, columns)).alias("values"))
    return (
        arrays_df.select("values", posexplode("values").alias("i", "x"))
        .select("i", "x", posexplode("values").alias("j", "y"))
        .filter((col("i") <= col("j")) & col("x").isNotNull() & col("y").isNotNull())
    )


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute the pairwise-complete Pearson correlation of every ordered pair of numeric columns.

    The correlation is null if either column is constant over the rows that have both values.
    """
    columns = numeric_columns(df)
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clamped = when(col("i") == col("j"), 1.0).when(F.abs(pearson) > 1, signum(pearson))
    upper_triangle_df = (
        explode_column_pairs(df, columns)
        .groupBy("i", "j")
        .agg(
            count("*").alias("n"),
            when(
                has_variance("x") & has_variance("y"), clamped.otherwise(pearson)
            ).alias("correlation"),
        )
    )
    column_pairs_df = create_local_df(
        df.sparkSession,
        [
            (x, y, min(i, j), max(i, j))
            for (i, x), (j, y) in product(enumerate(columns), repeat=2)
        ],
        "column_x string, column_y string, i int, j int",
    )
    return (
        column_pairs_df.join(upper_triangle_df, ["i", "j"], "left")
        .drop("i", "j")
        .fillna(0, ["n"])
    )


def summary_statistics(customers_df: DataFrame) -> DataFrame:
    """Return the three summary metrics as ``(stat_key, stat_value)`` rows."""
    means_df = customers_df.agg(
        *(avg(finite(name)).alias(key) for key, name in SUMMARY_MEANS.items())
    )
    return means_df.unpivot([], list(SUMMARY_MEANS), "stat_key", "stat_value")


def summary_cube(customers_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the summary metrics for all dimension combinations; a null dimension means "all"."""
    metrics = SUMMARY_MEANS.items()
    aggregated_df = customers_df.groupBy(
        *(category(name).alias(name) for name in dimensions)
    ).agg(
        count("*").alias("n"),
        *(F.sum(finite(name)).alias(f"{key}_sum") for key, name in metrics),
        *(count(finite(name)).alias(f"{key}_n") for key, name in metrics),
    )
    # The input is pre-aggregated because cube replicates it once per grouping set.
    return aggregated_df.cube(*dimensions).agg(
        F.sum("n").alias("n"),
        *(
            try_divide(F.sum(f"{key}_sum"), F.sum(f"{key}_n")).alias(key)
            for key in SUMMARY_MEANS
        ),
    )


def churn_rate_by(customers_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, labelled row count and churn rate per key."""
    return customers_df.groupBy(*keys).agg(
        count("*").alias("n"),
        count("churned").alias("n_labelled"),
        avg("churned").alias("churn_rate"),
    )


def density_by_class(
    df: DataFrame, column: str, label: str, bin_width: int
) -> DataFrame:
    """Compute a histogram per class, normalized to unit area so distributions are comparable."""
    histogram_df = (
        df.filter(is_labelled(label))
        .select(label, floor(finite(column) / bin_width).alias("bin"))
        .dropna(subset="bin")
        .groupBy(label, "bin")
        .agg(count("*").alias("n"))
    )
    class_sizes_df = histogram_df.groupBy(label).agg(F.sum("n").alias("class_size"))
    density = col("n") / col("class_size") / bin_width
    return histogram_df.join(broadcast(class_sizes_df), label).select(
        label, "bin", "n", density.alias("density")
    )
