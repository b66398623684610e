"""A keyed Parquet table that merges each batch exactly once."""

import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnlab.sources.files import Folder, Journal
from churnlab.sources.tables import create_local_df


class MergedTable:
    """A single-writer table that supports upserts on plain Parquet.

    ``combine`` reduces rows to one per key, for example by keeping the latest or summing. It must
    be commutative and associative.

    A merge writes one new part and then publishes a commit file listing the active parts. Until
    then readers see the previous snapshot, so an interrupted merge has no effect. Merges compact
    parts of similar size, so a small batch never rewrites a large table and the number of active
    parts stays logarithmic. Neither merges nor reads list past commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._commits = Journal(spark, f"{path}/commits")
        self._schema = StructType.fromDDL(schema)
        self._combine = combine

    def applied(self) -> list[str]:
        """Return the IDs of the merged batches, oldest first."""
        return [
            self._commits.entry(index)["delivery"]
            for index in range(len(self._commits))
        ]

    def read(
        self, as_of: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot committed by batch ``as_of``.

        If ``keys`` is given, only rows matching those keys are combined and returned.
        """
        commit = self._commits.last()
        if as_of is not None and not (commit := self._commit_of(as_of, commit)):
            raise LookupError(
                f"{self._folder.path} has not taken the delivery {as_of!r}"
            )
        if not commit:
            return create_local_df(self._spark, [], self._schema.toDDL())
        df = self._scan(commit["parts"])
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return (df if len(commit["parts"]) == 1 else self._combine(df)).to(self._schema)

    def merge(self, batch_id: str, df: DataFrame) -> bool:
        """Upsert a batch. Return False if it has already been merged.

        Columns missing from ``df`` are filled with nulls.
        """
        head = self._commits.last()
        if self._commit_of(batch_id, head):
            return False
        # Every commit except the latest has a marker file for lookup by batch ID.
        if head and not self._folder.exists(_commit_marker_path(head["delivery"])):
            self._folder.publish_json(_commit_marker_path(head["delivery"]), head)
        unchanged_parts, parts_to_compact = _split_parts_for_compaction(
            head["parts"] if head else []
        )
        changes = df.to(self._schema)
        if parts_to_compact:
            changes = changes.unionByName(self._scan(parts_to_compact))
        name = f"parts/{uuid.uuid4().hex}"
        self._combine(changes).to(self._schema).write.parquet(
            f"{self._folder.path}/{name}"
        )
        part = {"name": name, "bytes": self._folder.size(name)}
        self._commits.append({"delivery": batch_id, "parts": [*unchanged_parts, part]})
        return True

    def superseded(self) -> list[str]:
        """List part paths not in the latest commit. They may be expired while no merge runs."""
        active_parts = {
            part["name"] for part in (self._commits.last() or {"parts": []})["parts"]
        }
        all_parts = (f"parts/{name}" for name in self._folder.names("parts"))
        return [
            f"{self._folder.path}/{name}"
            for name in all_parts
            if name not in active_parts
        ]

    def _commit_of(self, batch_id: str, head: dict | None) -> dict | None:
        if head and head["delivery"] == batch_id:
            return head
        marker_path = _commit_marker_path(batch_id)
        return (
            self._folder.read_json(marker_path)
            if self._folder.exists(marker_path)
            else None
        )

    def _scan(self, parts: list[dict]) -> DataFrame:
        paths = [f"{self._folder.path}/{part['name']}" for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)


def _commit_marker_path(batch_id: str) -> str:
    return f"deliveries/of-{quote(batch_id, safe='')}.json"


def _split_parts_for_compaction(parts: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return the parts to keep and the parts to compact.

    Compaction starts at the oldest part that is at most twice the total size of all newer parts.
    """
    for index, part in enumerate(parts[:-1]):
        if part["bytes"] <= 2 * sum(newer["bytes"] for newer in parts[index + 1 :]):
            return parts[:index], parts[index:]
    return parts, []
