"""Small test corpora and related helpers. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from churnlab.sources.tables import create_local_df

# Column names used internally by the operators, which input columns may conflict with.
CONFLICTING_COLUMNS = (
    "row key bytes bucket block node size copies score predicted length offset words content "
    "source_key stays kept component_id segment place payload vector count"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vö é za the an of".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 14 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, unusual whitespace, long text, duplicates and extreme IDs."""
    return [
        (None, generate_text(1, 80)),
        (-(2**63), None),
        (-5, ""),
        (900, " \t\r\n\v\f"),
        (901, "one"),
        (902, "ONE"),
        (903, "Ünï cödé İ \x1c\x85 \U0001f600\x00 words"),
        (904, "ünï cödé İ \x1c\x85 \U0001f600\x00 WORDS"),
        (905, generate_text(2, 30_000)),
        (906, generate_text(3, 70)),
        (906, generate_text(3, 70)),
        (907, generate_text(4, 70)),
        (907, generate_text(5, 70)),
        (2**63 - 1, f"  {generate_text(3, 70)}\n"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def drop_null_ids(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def min_reachable_ids(ids: list[int], edges: list[tuple[int, int]]) -> list[int]:
    """Return the minimum ID in each node's connected component. Edges are pairs of indices."""
    min_ids = list(ids)
    while unconverged_edges := [
        (src, dst) for src, dst in edges if min_ids[src] != min_ids[dst]
    ]:
        for src, dst in unconverged_edges:
            min_ids[src] = min_ids[dst] = min(min_ids[src], min_ids[dst])
    return min_ids
