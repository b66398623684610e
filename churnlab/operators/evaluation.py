"""Evaluation metrics for binary classifiers.

All functions take a DataFrame with a ``probability`` and a binary ``label``, and group by key.
"""

from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    rint,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from churnlab.functions.sketches import quantile_sketch
from churnlab.functions.values import exact_product, total
from churnlab.operators.frames import top_row_per_key
from churnlab.operators.ordering import (
    BAND,
    count_by_value_with_band,
    with_running_totals,
)
from churnlab.operators.quantiles import sketches_to_counts

CLASS_COUNT_COLUMNS = ("positives", "negatives")


def _count_classes() -> list[Column]:
    label = col("label")
    return [
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
    ]


def _counts_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    values_df = scored_df.select(*keys, "label", col("probability").alias("value"))
    return count_by_value_with_band(values_df, keys, *_count_classes())


def _auc_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute AUC by counting concordant pairs, first within each band and then across bands.

    Pair counts are doubled so they remain integers when ties count as half.
    """

    def sum_preceding_negatives(window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return zeroifnull(F.sum("negatives").over(preceding_window))

    positives = col("positives")
    negatives = col("negatives")
    negatives_below = col("below")
    class_sums = [F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS]
    band_window = Window.partitionBy(*keys, BAND).orderBy("value")
    band_totals_df = (
        counts_df.withColumn("below", sum_preceding_negatives(band_window))
        .groupBy(*keys, BAND)
        .agg(
            *class_sums,
            F.sum(exact_product(positives, 2 * negatives_below + negatives)).alias(
                "wins"
            ),
        )
    )
    group_totals_df = (
        band_totals_df.withColumn(
            "below", sum_preceding_negatives(Window.partitionBy(*keys).orderBy(BAND))
        )
        .groupBy(*keys)
        .agg(
            *class_sums,
            F.sum(col("wins") + exact_product(positives, 2 * negatives_below)).alias(
                "wins"
            ),
        )
    )
    doubled_pair_count = exact_product(positives, 2 * negatives)
    auc = try_divide(col("wins").cast("double"), doubled_pair_count.cast("double"))
    return group_totals_df.select(*keys, *CLASS_COUNT_COLUMNS, auc.alias("auc"))


def area_under_roc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The AUC is null if a class is missing."""
    return _auc_from_counts(_counts_by_score(scored_df, keys), keys)


def auc_by_key(scored_df: DataFrame, *keys: str) -> dict:
    """Collect the exact AUCs of a few models or periods into a dict, by key or tuple of keys.

    The input is scanned twice, so materialize scores that are expensive to compute first.
    """
    get_key = itemgetter(*keys)
    return {get_key(row): row.auc for row in area_under_roc(scored_df, keys).collect()}


def approximate_area_under_roc(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Estimate the ROC AUC to within 0.0025 in one pass, using a quantile sketch per class.

    The class counts ``n_positive`` and ``n_negative`` are exact, as are ``extra_aggs``.
    """
    label = col("label")
    probability = col("probability")
    sketches_df = scored_df.groupBy(*keys).agg(
        *extra_aggs,
        count_if(label == 1).alias("n_positive"),
        count_if(label == 0).alias("n_negative"),
        quantile_sketch(when(label == 1, probability)).alias("positives"),
        quantile_sketch(when(label == 0, probability)).alias("negatives"),
    )
    passthrough_columns = [
        name for name in sketches_df.columns if name not in CLASS_COUNT_COLUMNS
    ]
    counts_df = sketches_to_counts(
        sketches_df, passthrough_columns, CLASS_COUNT_COLUMNS
    )
    return _auc_from_counts(counts_df, passthrough_columns).select(
        *passthrough_columns, "auc"
    )


def roc_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and rates for ``probability > threshold`` in 1% steps."""
    probability = col("probability")
    # Multiplying by 100 adds rounding error, so compare against the nearest threshold directly.
    nearest_pct = rint(probability * 100)
    n_exceeded = nearest_pct.cast("int") + (probability > nearest_pct / 100).cast("int")
    counts_df = scored_df.groupBy(*keys, n_exceeded.alias("thresholds_exceeded")).agg(
        *_count_classes()
    )
    predicted_positive = col("threshold_pct") < col("thresholds_exceeded")
    confusion_df = (
        counts_df.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*keys, "threshold_pct")
        .agg(
            total(when(predicted_positive, col("positives"))).alias("tp"),
            total(when(predicted_positive, col("negatives"))).alias("fp"),
            total(when(~predicted_positive, col("positives"))).alias("fn"),
            total(when(~predicted_positive, col("negatives"))).alias("tn"),
        )
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return confusion_df.withColumns(
        {
            "tpr": try_divide(tp, tp + fn),
            "fpr": try_divide(fp, fp + tn),
            "ppv": try_divide(tp, tp + fp),
        }
    )


def best_cutoff(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the observed score that maximizes Youden's index when used as an inclusive cutoff.

    The index (TPR - FPR) is compared exactly, and ties resolve to the higher cutoff. Keys with a
    missing class are omitted.
    """
    cumulative_df = with_running_totals(
        _counts_by_score(scored_df, keys), keys, ["value"], CLASS_COUNT_COLUMNS
    )
    positives, negatives = (col(f"total_{name}") for name in CLASS_COUNT_COLUMNS)
    tp, fp = (
        col(f"total_{name}") - col(f"running_{name}") + col(name)
        for name in CLASS_COUNT_COLUMNS
    )
    candidates_df = cumulative_df.filter((positives > 0) & (negatives > 0)).select(
        *keys,
        (exact_product(tp, negatives) - exact_product(fp, positives)).alias("lead"),
        col("value").alias("cutoff"),
        (tp + fp).alias("n_flagged"),
        (tp / positives).alias("tpr"),
        (fp / negatives).alias("fpr"),
    )
    return top_row_per_key(
        candidates_df, keys, candidates_df.columns[len(keys) :]
    ).drop("lead")


def calibration(scored_df: DataFrame, keys: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute the mean prediction, observed rate and Brier score per equal-width probability bin."""
    probability = col("probability")
    bin_index = least(floor(probability * bins), lit(bins - 1)).cast("int")
    return scored_df.groupBy(*keys, bin_index.alias("bin")).agg(
        count("*").alias("n"),
        avg(probability).alias("mean_probability"),
        avg("label").alias("observed_rate"),
        avg((probability - col("label")) ** 2).alias("brier"),
    )


def lift_deciles(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute lift and cumulative gain by decile, highest risk first. Ties share a decile."""
    counts_df = _counts_by_score(scored_df, keys).withColumn(
        "n", col("positives") + col("negatives")
    )
    cumulative_df = with_running_totals(counts_df, keys, ["value"], ["n"])
    decile = expr("1 + 10 * (total_n - running_n) div total_n").cast("int")
    deciles_df = cumulative_df.groupBy(*keys, decile.alias("decile")).agg(
        F.sum("n").alias("n"),
        F.sum("positives").alias("positives"),
        F.min("value").alias("min_probability"),
    )
    group_window = Window.partitionBy(*keys)
    total_positives = F.sum("positives").over(group_window)
    overall_rate = total_positives / F.sum("n").over(group_window)
    cumulative_positives = F.sum("positives").over(group_window.orderBy("decile"))
    return deciles_df.withColumns(
        {
            "lift": try_divide(col("positives") / col("n"), overall_rate),
            "captured": try_divide(cumulative_positives, total_positives),
        }
    )
