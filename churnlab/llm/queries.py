"""Run the corpus operators on a data directory's tables, replacing large values with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from churnlab.domain import RUN_TIME
from churnlab.llm.additive_model import AdditiveModel
from churnlab.llm.chat import format_chats
from churnlab.llm.chat_digests import compute_chat_digests
from churnlab.llm.chat_templates import InstructTemplate
from churnlab.llm.corpus import read_corpus_table
from churnlab.llm.embedding_dedup import find_embedding_duplicates
from churnlab.llm.exact_dedup import find_exact_duplicates
from churnlab.llm.mixing import MixConfig, plan_mix
from churnlab.llm.packing import pack_pieces
from churnlab.llm.quality import fit_quality_model, score_quality
from churnlab.llm.simhash import find_simhash_duplicates
from churnlab.llm.substring_dedup import remove_repeated_words
from churnlab.llm.suffix_dedup import remove_repeated_bytes
from churnlab.llm.tokens import tokenize_pieces
from churnlab.llm.warc import parse_page_id, read_archives, write_archives
from churnlab.workspace import new_shared_path

# Weights cycle through 5, 2, 1 in source name order, and each source is capped at three epochs.
STANDARD_MIX = MixConfig(weights=(5, 2, 1), volume=1.0, max_epochs=3)

# Training data format: tokenizer file, end-of-document token id, and sequence length.
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of documents never trained on."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_quality_model_with_holdout(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    """Fit a quality model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def chat_format_report(conversations: DataFrame) -> DataFrame:
    """Format conversations with the instruct template and return digests of the parsed output."""
    template = InstructTemplate()
    return compute_chat_digests(format_chats(conversations, template), template)


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position and a CRC-32 of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_simhash_duplicates(read_corpus_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical document and the number of documents with the same text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score every document, flagging those in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_quality(docs, fit_quality_model_with_holdout(spark, docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position."""
    return packing_report(read_corpus_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then list the stored records."""
    output_dir = output or new_shared_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir, RUN_TIME)
    return read_archives(spark, output_dir).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and hash the remaining text."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), STANDARD_MIX)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences that occur in earlier documents and hash the remaining text."""
    deduplicated = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
