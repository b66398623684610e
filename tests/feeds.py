"""Test helpers that simulate incremental file arrival and streaming query failures."""

import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq

from tests.awkward_tables import make_edge_case_tables
from tests.support import arrow_table


class IncrementalFileSource:
    """Write the edge-case tables, adding one file of shuffled rows to ``table_name`` per iteration."""

    def __init__(self, folder: Path, table_name: str, n_files: int):
        self.data_dir = str(folder)
        self._table, self._n_files = table_name, n_files
        self._folder = folder / f"{table_name}.parquet"
        self._folder.mkdir(parents=True)
        tables = make_edge_case_tables()
        self._rows = tables.pop(table_name)
        random.Random(5).shuffle(self._rows)
        for name, rows in tables.items():
            pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")

    def __iter__(self) -> Iterator[int]:
        for file_index in range(self._n_files):
            batch = arrow_table(self._table, self._rows[file_index :: self._n_files])
            pq.write_table(batch, self._folder / f"{file_index}.parquet")
            yield file_index


def delete_last_commit(output: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output / "progress" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
