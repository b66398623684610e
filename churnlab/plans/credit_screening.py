"""Univariate screening of card and loan features, before or alongside a credit default model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from churnlab.domain import CARD_FEATURES
from churnlab.functions.values import is_labelled
from churnlab.operators.card_lines import OK
from churnlab.operators.drift import count_sides, drift_report, with_psi_part
from churnlab.operators.evaluation import area_under_roc
from churnlab.operators.frames import numeric_values, union_all
from churnlab.operators.quantiles import assign_decile_bins
from churnlab.plans.card_files import card_csv_ingest
from churnlab.plans.default_models import CARDS, PORTFOLIOS, Portfolio
from churnlab.sources.tables import read_table


def _read_closed_credits(
    spark: SparkSession, data_dir: str, portfolio: Portfolio
) -> DataFrame:
    """Read a portfolio's credits with a known outcome and add ``table_name``."""
    credits_df = read_table(spark, data_dir, portfolio.table).filter(
        is_labelled("defaulted")
    )
    return credits_df.withColumn("table_name", lit(portfolio.table))


def credit_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each card and loan feature as a predictor of default.

    An AUC near 0.5 means no signal, and one below 0.5 means higher values carry lower risk.
    Unlike correlation, AUC is robust to outliers such as extreme incomes.
    """
    values_df = union_all(
        numeric_values(
            _read_closed_credits(spark, data_dir, portfolio),
            portfolio.numbers,
            ["table_name", "defaulted"],
        )
        for portfolio in PORTFOLIOS.values()
    )
    scored_df = values_df.withColumnsRenamed(
        {"defaulted": "label", "value": "probability"}
    )
    auc_df = area_under_roc(scored_df, ["table_name", "column_name"])
    return auc_df.withColumnsRenamed(
        {"positives": "n_defaulted", "negatives": "n_repaid"}
    )


def default_rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per decile of each card and loan feature.

    Bin -1 holds rows with a missing value, which the models exclude. Summing ``information`` over
    a feature gives its information value: the PSI between repaid and defaulted credits.
    """
    feature_keys = ["table_name", "column_name"]

    def bin_features(portfolio: Portfolio) -> DataFrame:
        credits_df = _read_closed_credits(spark, data_dir, portfolio)
        return assign_decile_bins(
            credits_df, credits_df, portfolio.numbers, ["table_name", "defaulted"]
        )

    counts_df = (
        union_all(map(bin_features, PORTFOLIOS.values()))
        .withColumn("is_current", col("defaulted") == 1)
        .groupBy(*feature_keys, "bin", "upper_edge")
        .agg(*count_sides())
    )
    n = col("n_reference") + col("n_current")
    return with_psi_part(counts_df, feature_keys).select(
        *feature_keys,
        "bin",
        "upper_edge",
        n.alias("n"),
        (col("n_current") / n).alias("default_rate"),
        col("psi_part").alias("information"),
    )


def card_delivery_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Report per-feature drift between the delivered card files and the card portfolio.

    Models are tuned on the files and applied to the portfolio, so the distributions must be similar.
    """
    delivered_df = card_csv_ingest(spark, data_dir, output, csv_folder).filter(
        col("status") == OK
    )
    portfolio_df = read_table(spark, data_dir, CARDS.table)
    return drift_report(
        portfolio_df, delivered_df, CARD_FEATURES, categories=(), target="defaulted"
    )


JOBS = (credit_feature_auc, default_rate_by_decile, card_delivery_drift)
