"""Parity tests for queries that have reference SQL, and end-to-end pipeline tests."""

from importlib.resources import files

import duckdb
import pytest

import corpus_pipeline
from churnlab.llm import queries
from churnlab.sources.tables import create_local_df
from tests.llm.corpora import (
    sort_rows,
    edge_case_texts,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("name", ["exact_dedup", "warc_round_trip", "substring_dedup"])
def test_query_matches_reference_sql(spark, small_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(
        (files("churnlab.llm") / "sql" / f"{name}.sql").read_text()
    )
    result_df = getattr(queries, name)(spark, small_dir)
    assert result_df.columns == expected.columns
    assert collect_sorted_rows(result_df) == sort_rows(expected.fetchall())


def write_data_folder(spark, folder, docs, labels) -> str:
    docs_df = with_conflicting_columns(
        create_local_df(spark, docs, "doc_id long, text string, source string")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, generate_text(n + 100, 1500), "rare" if n < 4 else "web") for n in range(40)
    ]
    # Synthetic low-quality documents: uppercased text with symbols inserted.
    low_quality = [
        (n, generate_text(n, 1500).upper().replace(" ", "$$!! "), "web")
        for n in range(40, 60)
    ]
    duplicate = (60, clean[10][1], "web")
    near_duplicate = (61, clean[11][1] + " more.", "web")
    edge_cases = [(doc_id, text, None) for doc_id, text in edge_case_texts()]
    labels = [(n, int(n < 40)) for n in range(60)]
    folder = write_data_folder(
        spark,
        tmp_path,
        [*clean, *low_quality, duplicate, near_duplicate, *edge_cases],
        labels,
    )

    packed_df = corpus_pipeline.run(spark, folder, f"{folder}/out")
    stage_dfs = [
        spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_dfs)
    filtered_ids, exact_deduped_ids, near_deduped_ids, mixed_ids, packed_ids = (
        sorted(
            row.doc_id for row in stage_df.filter("doc_id BETWEEN 0 AND 99").collect()
        )
        for stage_df in [*stage_dfs, packed_df.filter("piece = 0")]
    )
    assert filtered_ids == [*range(40), 60, 61]
    assert exact_deduped_ids == [doc_id for doc_id in filtered_ids if doc_id != 10]
    assert near_deduped_ids == exact_deduped_ids[:-1]
    assert mixed_ids[:12] == sorted([0, 1, 2, 3] * 3) and set(mixed_ids) <= set(
        near_deduped_ids
    )
    assert packed_ids == mixed_ids


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [], [])
    ).isEmpty()
