"""Feature preparation: encoding, train/test splits, folds, scaling and PCA."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
)

from churnlab.domain import (
    CARD_FEATURES,
    CATEGORY_COLUMNS,
    NUM_FOLDS,
    LOAN_FEATURES,
    NUMERIC_COLUMNS,
)
from churnlab.functions.splits import TEST, random_split, stable_fold, stable_split
from churnlab.functions.values import all_finite, category, is_labelled
from churnlab.operators.classifiers import select_trainable_rows
from churnlab.operators.components import fit_components, scale_to_unit_deviation
from churnlab.operators.dictionary import DictionaryEncoder, category_dictionary
from churnlab.operators.encoding import fit_encoding, explode_nonzero_slots
from churnlab.plans.extraction import labelled_customers
from churnlab.sources.models import save_model
from churnlab.sources.tables import create_local_df, read_table, store
from churnlab.workspace import new_shared_path, run_in_parallel

log = logging.getLogger(__name__)

ENCODING = "encoding"
ROW_COUNTS = "row_counts"
FEATURE_SETS = "feature_sets"


def build_churn_examples(customers: DataFrame) -> DataFrame:
    """Select labelled rows with complete numeric features and assign ``side`` by record ID."""
    examples = select_trainable_rows(customers, NUMERIC_COLUMNS, "churned")
    return examples.withColumn("side", random_split("record_id"))


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer history rows that are usable for churn model training."""
    return build_churn_examples(read_table(spark, data_dir, "customer_history"))


def prepare_feature_sets(customers: DataFrame, output: str) -> DataFrame:
    """Write ``(record_id, features, label)`` partitioned by ``side``, plus encoder and row counts.

    The train and test sets are written in one pass. If they already exist, the write fails before
    anything is overwritten, so the saved encoder always matches its feature sets.
    """
    spark = customers.sparkSession
    examples = build_churn_examples(customers)
    encoder = fit_encoding(examples).stages
    vectors = encoder.transform(examples).select(
        "record_id", "features", "label", "side"
    )
    feature_sets = store(vectors, f"{output}/{FEATURE_SETS}", partition_by=["side"])

    def report_counts() -> None:
        n_usable = feature_sets.count()
        counts = (n_usable, customers.count() - n_usable)
        log.info("encoded %d rows and left out %d", *counts)
        report = create_local_df(spark, [counts], "n_usable bigint, n_left_out bigint")
        store(report, f"{output}/{ROW_COUNTS}", replace=True)

    run_in_parallel(
        spark, [partial(save_model, encoder, f"{output}/{ENCODING}"), report_counts]
    )
    return feature_sets


def churn_feature_preparation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extract: str | None = None,
) -> DataFrame:
    """Encode and split labelled customers, write both sets, and return their non-zero vector slots.

    ``extract`` is a ``churn_extract`` output directory to read instead of the customer history.
    """
    output = output or new_shared_path(spark, "churn_feature_preparation")
    feature_sets = prepare_feature_sets(
        labelled_customers(spark, data_dir, extract), output
    )
    return explode_nonzero_slots(feature_sets).select(
        "record_id", "slot", "slot_value", "label", "side"
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category seen in training to its frequency rank and feature vector slot."""
    return category_dictionary(read_examples(spark, data_dir), CATEGORY_COLUMNS)


def encode_new_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the training category index and use it to look up vector slots for new customers."""
    output = output or new_shared_path(spark, "encode_new_customers")
    saved_index = store(
        category_index(spark, data_dir), f"{output}/category_index", replace=True
    )
    encoder = DictionaryEncoder(saved_index)
    new_customers = read_table(spark, data_dir, "new_customers")
    return encoder.with_slots(new_customers, CATEGORY_COLUMNS).select(
        "customer_id",
        "submitted_at",
        *(f"{name}_slot" for name in CATEGORY_COLUMNS),
        "n_unseen",
        lit(encoder.n_slots(*CATEGORY_COLUMNS) + len(NUMERIC_COLUMNS)).alias(
            "vector_size"
        ),
    )


def customer_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign train/test splits and folds by customer ID to prevent leakage between them."""
    return read_table(spark, data_dir, "customer_history").select(
        "record_id",
        "customer_id",
        stable_split("customer_id").alias("side"),
        stable_fold("customer_id").alias("fold"),
    )


def fold_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the test set and each fold for both classes, and count rows with an unseen ``job``."""
    fold = concat(lit("fold"), stable_fold("customer_id"))
    subset = when(stable_split("customer_id") == TEST, TEST).otherwise(fold)
    history = read_table(spark, data_dir, "customer_history")
    labelled = history.filter(is_labelled("churned")).withColumn("subset", subset)
    subset_counts = labelled.groupBy("subset").agg(
        count("*").alias("n_rows"),
        count_distinct("customer_id").alias("n_customers"),
        F.sum("churned").alias("n_churned"),
    )

    is_fold = (col("subset") != TEST).cast("int")
    job_counts = labelled.groupBy("subset", category("job").alias("job")).count()
    other_folds = F.sum(is_fold).over(Window.partitionBy("job")) - is_fold
    unseen_counts = (
        job_counts.withColumn("other_folds", other_folds)
        .filter(col("other_folds") == 0)
        .groupBy("subset")
        .agg(F.sum("count").alias("n_unseen_job"))
    )

    subset_names = [TEST, *(f"fold{index}" for index in range(NUM_FOLDS))]
    subsets = create_local_df(
        spark, [(name,) for name in subset_names], "subset string"
    )
    n_rows = col("n_rows")
    n_churned = col("n_churned")
    return (
        subsets.join(subset_counts, "subset", "left")
        .join(unseen_counts, "subset", "left")
        .fillna(0)
        .select(
            *subset_counts.columns,
            try_divide(n_churned, n_rows).alias("churn_rate"),
            ((n_churned > 0) & (n_churned < n_rows)).alias("both_classes"),
            "n_unseen_job",
        )
    )


def loan_standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of complete loan records to unit standard deviation, without centring."""
    complete = read_table(spark, data_dir, "loans").filter(all_finite(LOAN_FEATURES))
    return scale_to_unit_deviation(complete, LOAN_FEATURES)


def card_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component PCA on scaled card features; return loadings and explained variance."""
    complete = read_table(spark, data_dir, "card_holders").filter(
        all_finite(CARD_FEATURES)
    )
    pca = fit_components(complete, CARD_FEATURES)
    components = zip(pca.loadings.tolist(), pca.explained_share.tolist(), strict=True)
    rows = [
        (component, feature, loading, variance_ratio, pca.n_rows)
        for component, (loadings, variance_ratio) in enumerate(components, start=1)
        for feature, loading in zip(CARD_FEATURES, loadings, strict=True)
    ]
    return create_local_df(
        spark,
        rows if pca.explained_share.any() else [],
        "component int, feature string, loading double, explained_share double, n_rows bigint",
    )


def card_component_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the eight features of each complete card record onto three principal components."""
    complete = read_table(spark, data_dir, "card_holders").filter(
        all_finite(CARD_FEATURES)
    )
    pca = fit_components(complete, CARD_FEATURES)
    scores = pca.projection().transform(complete.filter(lit(pca.n_rows > 1)))
    return scores.select("card_id", *pca.names, "defaulted")


JOBS = (
    churn_feature_preparation,
    category_index,
    encode_new_customers,
    customer_stable_split,
    fold_balance_check,
    loan_standard_scaling,
    card_principal_components,
    card_component_projection,
)
