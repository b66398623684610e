"""Build feature vectors from one-hot encoded categories followed by numeric columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    octet_length,
    posexplode,
    unwrap_udt,
    when,
)

from churnlab.domain import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from churnlab.functions.values import UNKNOWN
from churnlab.operators.dictionary import (
    DictionaryEncoder,
    category_counts,
    category_dictionary,
    rank_order,
)
from churnlab.operators.frames import MAX_BROADCAST_ROWS
from churnlab.sources.tables import materialize

# The vocabulary is stored in the model only if no category exceeds this length.
MAX_VOCABULARY_CATEGORY_BYTES = 512


@dataclass(frozen=True)
class FeaturePipeline:
    """Fitted stages that add the ``features`` vector, and the slot count of each input column."""

    stages: PipelineModel
    widths: Mapping[str, int]


def numeric_features(numeric_cols: Sequence[str]) -> FeaturePipeline:
    """Build a pipeline that assembles numeric columns, unchanged, into a feature vector."""
    assembler = VectorAssembler(inputCols=list(numeric_cols), outputCol="features")
    return FeaturePipeline(PipelineModel([assembler]), dict.fromkeys(numeric_cols, 1))


def _vocabulary_stages(slots: Sequence[tuple[str, str]]) -> list[Transformer]:
    """Build stages that add the ``one_hot`` vector, with one slot per (column, category) pair.

    Each row becomes a bag of 'column=category' tokens, so one vocabulary covers all columns.
    """
    tokens_sql = ", ".join(
        f"concat('{name}=', coalesce(string(`{name}`), '{UNKNOWN}'))"
        for name in dict(slots)
    )
    vocabulary = [f"{name}={category}" for name, category in slots]
    return [
        SQLTransformer(
            statement=f"SELECT *, array({tokens_sql}) AS categories FROM __THIS__"
        ),
        CountVectorizerModel.from_vocabulary(vocabulary, "categories", "one_hot"),
    ]


def fit_encoding(
    df: DataFrame,
    category_cols: Sequence[str] = CATEGORY_COLUMNS,
    numeric_cols: Sequence[str] = NUMERIC_COLUMNS,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> FeaturePipeline:
    """Fit the Spark ML feature encoding stages for all columns at once.

    With at most ``max_broadcast`` categories, all short, the vocabulary is stored in the model;
    otherwise a dictionary table is joined. Both produce the same vectors. Constant categorical
    columns use no slots.
    """
    short_category = when(
        octet_length("category") <= MAX_VOCABULARY_CATEGORY_BYTES, col("category")
    )
    sorted_counts_df = category_counts(df, category_cols).orderBy(*rank_order())
    ranked = sorted_counts_df.select("column_name", short_category).take(
        max_broadcast + 1
    )
    if len(ranked) > max_broadcast or any(category is None for _, category in ranked):
        dictionary_df = materialize(category_dictionary(df, category_cols))
        encoder = DictionaryEncoder(dictionary_df, max_broadcast)
        widths = {name: encoder.n_slots(name) for name in category_cols}
        one_hot_stages = [encoder]
    else:
        slots_by_col = {
            name: [tuple(row) for row in ranked if row[0] == name][:-1]
            for name in category_cols
        }
        slots = [slot for col_slots in slots_by_col.values() for slot in col_slots]
        widths = {name: len(col_slots) for name, col_slots in slots_by_col.items()}
        one_hot_stages = _vocabulary_stages(slots) if slots else []
    assembler = VectorAssembler(
        inputCols=["one_hot", *numeric_cols], outputCol="features"
    )
    has_slots = any(widths.values())
    stages = (
        PipelineModel([*one_hot_stages, assembler])
        if has_slots
        else numeric_features(numeric_cols).stages
    )
    return FeaturePipeline(stages, widths | dict.fromkeys(numeric_cols, 1))


def explode_nonzero_slots(df: DataFrame) -> DataFrame:
    """Explode non-zero ``features`` entries into ``(slot, slot_value)`` rows without densifying."""
    vector_struct = unwrap_udt("features")
    slot = coalesce(get(vector_struct["indices"], "position"), col("position"))
    return (
        df.select(
            "*", posexplode(vector_struct["values"]).alias("position", "slot_value")
        )
        .filter(col("slot_value") != 0)
        .withColumn("slot", slot)
        .drop("features", "position")
    )
