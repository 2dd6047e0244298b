"""A versioned Parquet table with atomic commits.

An in-place overwrite leaves partial output if the job is interrupted, and cannot read the data it replaces.
Instead, new rows are written to a new folder and become visible only once a numbered revision file references it.
"""

from __future__ import annotations

import bisect
import itertools
from collections import deque

from pyspark.sql import DataFrame, SparkSession

from txscore.frames import create_local_df
from txscore.sources import files

KEPT_REVISIONS = 10


class VersionedTable:
    """A table at ``path`` with the given schema. It is empty, at revision 0, until the first commit."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: list[files.ManagedFolder] = []
        self._recently_used: deque[set[str]] = deque(maxlen=KEPT_REVISIONS)

    def revision(self) -> int:
        """Return the latest revision. Revisions are contiguous, so exponential search avoids listing them all."""

        def is_missing(revision: int) -> bool:
            return not files.exists(self.spark, self._revision_file(revision))

        upper_bound = next(
            filter(is_missing, (1 << exponent for exponent in itertools.count()))
        )
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)

    def read(self, revision: int | None = None, skip_layers: int = 0) -> DataFrame:
        """Read a revision (the latest by default), optionally skipping its oldest layers."""
        folders = list(self.layers(self.revision() if revision is None else revision))[
            skip_layers:
        ]
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def layers(self, revision: int) -> dict[str, int]:
        """Return a revision's data folders, oldest first, mapped to the sizes reported at commit time."""
        return (
            files.read_json(self.spark, self._revision_file(revision))
            if revision
            else {}
        )

    def commit(
        self, df: DataFrame, revision: int, kept_layers: int = 0, size: int = 0
    ) -> None:
        """Commit the next ``revision``, failing if another writer has already committed it.

        The new revision retains the oldest ``kept_layers`` layers of the previous one and replaces the rest with ``df``.
        """
        folder = files.ManagedFolder(self.spark, self.path, "rows")
        df.write.parquet(folder.path)
        layers = dict(
            itertools.islice(self.layers(revision - 1).items(), kept_layers)
        ) | {folder.name: size}
        files.write_json_atomic(self.spark, self._revision_file(revision), layers)
        self._written.append(folder)
        self._recently_used.append(set(layers))
        self._remove_superseded()

    def unused_folders(self) -> list[str]:
        """List folders that no recent revision references. Writers delete only their own, so restarts leave orphans."""
        latest = self.revision()
        referenced = set().union(
            *map(self.layers, range(max(latest - KEPT_REVISIONS, 0) + 1, latest + 1))
        )
        names = files.list_entries(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("rows-") and name not in referenced
        ]

    def _revision_file(self, revision: int) -> str:
        return f"{self.path}/revisions/{revision:012d}.json"

    def _remove_superseded(self) -> None:
        """Delete folders written by this instance that none of its recent revisions reference."""
        referenced = set().union(*self._recently_used)
        for folder in [
            folder for folder in self._written if folder.name not in referenced
        ]:
            folder.remove()
            self._written.remove(folder)
