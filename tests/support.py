"""Helpers to write small input tables and check results against DuckDB or brute-force references."""

import io
import math
from bisect import bisect
from collections.abc import Callable, Hashable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from fractions import Fraction
from importlib.resources import files
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from churnlab.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EXPECTED_SQL = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for package in ("churnlab.plans", "churnlab.streaming")
    for file in (files(package) / "sql").iterdir()
}


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((col, ARROW_TYPES[dtype]) for col, dtype in columns)
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        return pa.table(connection.sql(sql))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first so rounding errors do not misalign the comparison."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{row[i] + 0.0:.7g}" if isinstance(row[i], float) else str(row[i])
            for i in column_order
        ]

    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=sort_key
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def filter_complete_rows(
    rows: Iterable[dict], numeric_cols: Sequence[str], label_col: str = ""
) -> list[dict]:
    """Return rows with finite values in all `numeric_cols` and 0 or 1 in `label_col`, if given."""
    return [
        row
        for row in rows
        if all(
            row[name] is not None and math.isfinite(row[name]) for name in numeric_cols
        )
        and (not label_col or row[label_col] in (0, 1))
    ]


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def truncate_to_month(timestamp: datetime) -> date:
    return timestamp.astimezone(UTC).date().replace(day=1)


def pairwise_auc(rows: Sequence[dict], score_col: str, label_col: str) -> float | None:
    """Compute ROC AUC over all positive-negative pairs, or return None if a class is missing."""
    positives, negatives = (
        [r[score_col] for r in rows if r[label_col] == label] for label in (1, 0)
    )
    if not positives or not negatives:
        return None
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def reference_ks_statistic(left: Iterable, right: Iterable) -> Fraction:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic from the empirical CDFs."""
    left, right = sorted(left), sorted(right)
    diffs = (
        bisect(left, x) * len(right) - bisect(right, x) * len(left)
        for x in {*left, *right}
    )
    return Fraction(max(map(abs, diffs)), len(left) * len(right))


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]
