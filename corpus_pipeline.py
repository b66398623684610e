"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last return document rows with all input columns preserved. Rows with a null ``doc_id``
are dropped, null text is treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from churnlab.llm.corpus import read_corpus_table
from churnlab.llm.exact_dedup import drop_exact_duplicates
from churnlab.llm.mixing import mix_sources
from churnlab.llm.quality import keep_good_documents
from churnlab.llm.queries import (
    STANDARD_MIX,
    packing_report,
    fit_quality_model_with_holdout,
)
from churnlab.llm.simhash import drop_near_duplicates
from churnlab.session import build_session
from churnlab.sources.tables import store
from churnlab.workspace import new_shared_path, scratch_space


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labels in ``sf_dir``.

    All documents are kept if there are no labels.
    """
    return keep_good_documents(
        docs, fit_quality_model_with_holdout(spark, docs, sf_dir)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each connected component.

    Documents are connected if their SimHash fingerprints are within a Hamming distance of four.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero to three times."""
    return mix_sources(docs, STANDARD_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including duplicates, a position in a training sequence."""
    return packing_report(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``output``."""
    output = output or new_shared_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline with the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder of the tables documents and labels")
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_space(spark):
        run(spark, args.data_dir, args.output).show()


if __name__ == "__main__":
    main()
