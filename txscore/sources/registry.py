"""Persistent storage for the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.sources.tables import SCHEMAS
from txscore.sources.versioned import VersionedTable

DECISION_SCHEMA = (
    "model_name string, manifest_id bigint, metric string, min_delta double, outcome string, candidate_name string, "
    "candidate_metric double, incumbent_version bigint, incumbent_metric double, new_version bigint, reason string, "
    "promoted boolean, decided_at timestamp"
)

# Versions registered here record their manifest ID to prevent duplicate registration. Promoted versions also record
# the promotion gate's decision and the previously serving version.
REGISTRY_SCHEMA = f"{SCHEMAS['model_versions']}, manifest_id bigint, decision struct<{DECISION_SCHEMA}>, fallback_version bigint"


class ModelRegistry:
    """Model versions and their saved models. Each change is committed atomically as a single revision."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, REGISTRY_SCHEMA)

    def initialise(self, versions: DataFrame | None = None) -> ModelRegistry:
        """Create the registry, either empty or seeded from ``versions``. Do nothing if it already exists."""
        if self._table.revision() == 0:
            self.replace(
                self._table.read(0) if versions is None else versions, based_on=0
            )
        return self

    def revision(self) -> int:
        """Return the current revision. A missing registry raises, as treating it as empty would promote any model."""
        revision = self._table.revision()
        if revision == 0:
            raise FileNotFoundError(
                f"there is no registry at {self._table.path}; initialise it first"
            )
        return revision

    def read(self, revision: int | None = None) -> DataFrame:
        return self._table.read(revision or self.revision())

    def replace(self, versions: DataFrame, based_on: int) -> None:
        """Commit ``versions`` as the next revision. Fail if another job has committed since revision ``based_on``."""
        empty = self._table.read(0)
        self._table.commit(
            empty.unionByName(versions, allowMissingColumns=True).select(empty.columns),
            based_on + 1,
        )
