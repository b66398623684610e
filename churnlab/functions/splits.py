"""Deterministic train/test splits and cross-validation folds.

Rows are assigned by hashing their key. Unlike ``randomSplit`` or ``rand``, this is independent of
partitioning, row order and task retries, so a row can never appear in both splits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, conv, lit, md5, pmod, substring, when, xxhash64

from churnlab.domain import NUM_FOLDS, SEED, TRAIN_PERCENT

TRAIN = "train"
TEST = "test"


def _split_from_hash(key_hash: Column) -> Column:
    return when(pmod(key_hash, lit(100)) < TRAIN_PERCENT, TRAIN).otherwise(TEST)


def _fold_from_hash(key_hash: Column) -> Column:
    return pmod(key_hash, lit(NUM_FOLDS)).cast("int")


def random_split(*key_cols: str, seed: int = SEED) -> Column:
    """Assign 'train' or 'test' with probabilities 0.8 and 0.2."""
    return _split_from_hash(xxhash64(lit(f"side {seed}"), *key_cols))


def random_fold(*key_cols: str, seed: int = SEED) -> Column:
    """Assign one of three equally likely folds, independently of the train/test split."""
    return _fold_from_hash(xxhash64(lit(f"fold {seed}"), *key_cols))


def _md5_word(key_col: str, word_index: int) -> Column:
    digits = substring(md5(col(key_col).cast("string")), 8 * word_index + 1, 8)
    return conv(digits, 16, 10).cast("bigint")


def stable_split(key_col: str) -> Column:
    """Assign a split from the first eight hex digits of the key's MD5, portable across systems."""
    return _split_from_hash(_md5_word(key_col, 0))


def stable_fold(key_col: str) -> Column:
    """Assign a fold from hex digits 9 to 16 of the key's MD5."""
    return _fold_from_hash(_md5_word(key_col, 1))
