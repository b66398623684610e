"""Shared corpus helpers for reading tables, selecting documents, tokenising and lowercasing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    translate,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def select_rows_with_id(df: DataFrame, id_column: str, *columns: Column) -> DataFrame:
    """Select the id, cast to long, and ``columns`` from the rows with a non-null id."""
    return df.filter(col(id_column).isNotNull()).select(
        col(id_column).cast("long"), *columns
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    return select_rows_with_id(docs, "doc_id", text_or_empty().alias("text"))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # Fast path: on pure ASCII, ``lower`` is equivalent to ``translate`` and many times faster.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def nest_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select ``doc_id`` and ``keys``, nesting each row in a ``row`` struct to avoid name clashes."""
    return select_rows_with_id(docs, "doc_id", *keys, struct("*").alias("row"))


def pick_deterministic_row() -> Column:
    """Aggregate ``nest_rows`` output to the row whose JSON sorts first, for any column types."""
    return min_by("row", to_json("row")).alias("row")
