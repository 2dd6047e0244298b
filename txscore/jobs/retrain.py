"""Retraining pipeline: ingest, preprocess, tune, train and register, from raw deliveries to a promotion decision.

After a stage runs, a marker file in ``receipts`` records its settings and the fingerprints of its inputs and output.
Later runs skip the stage as long as all three match. Any mismatch, including a partially written output, reruns the
stage, and its new files in turn invalidate the downstream stages.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from txscore.jobs.ingest import REPORT as INGEST_REPORT
from txscore.jobs.ingest import ingest, load_snapshot
from txscore.jobs.preprocess import preprocess
from txscore.jobs.register import load_decision, register
from txscore.jobs.train import load_candidates, train
from txscore.jobs.tune import load_trials, tune
from txscore.jobs.workspace import Workspace
from txscore.settings import Settings
from txscore.sources import files
from txscore.sources.deliveries import landing_fingerprint
from txscore.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageSpec:
    """A stage's upstream dependencies and the summary key that holds its row count."""

    reads: tuple[str, ...]
    size: str


# Stages in execution order.
STAGES = {
    "ingest": StageSpec(("deliveries",), "snapshot_rows"),
    "preprocess": StageSpec(("ingest",), "train_rows"),
    "tune": StageSpec(("preprocess",), "tuning_rows"),
    "train": StageSpec(("preprocess", "tune"), "test_rows"),
    "register": StageSpec(("train",), "decisions"),
}


@dataclass(frozen=True)
class StageResult:
    """Whether a stage ``ran`` or was ``skipped``, and the number of rows its stored output covers."""

    stage: str
    action: str
    n_rows: int


@dataclass(frozen=True)
class RetrainingPipeline:
    """Runs the retraining stages, skipping those that are up to date.

    ``run_metrics`` holds the logged metrics of model versions trained outside the workspace.
    """

    workspace: Workspace
    settings: Settings
    run_metrics: DataFrame | None = None

    def run(
        self, stages: Sequence[str] = tuple(STAGES), *, force: bool = False
    ) -> list[StageResult]:
        """Run the given stages in pipeline order, skipping up-to-date ones unless ``force`` is set."""
        if unknown := [stage for stage in stages if stage not in STAGES]:
            raise ValueError(f"unknown stages {unknown}; choose from {list(STAGES)}")
        names = {name for stage in stages for name in (stage, *STAGES[stage].reads)}
        fingerprints = files.compute_fingerprints(
            self.workspace.spark, self.workspace.root, sorted(names & STAGES.keys())
        )
        fingerprints |= {
            name: self._fingerprint(name) for name in names - STAGES.keys()
        }
        return [
            self._bring_up_to_date(stage, fingerprints, force)
            for stage in STAGES
            if stage in stages
        ]

    def outcome(self) -> DataFrame:
        """Return the latest run's metrics per model family, with the promotion decision for the best candidate."""
        workspace = self.workspace
        is_best = col("is_best")
        decision = load_decision(workspace).first()
        best_trials = (
            load_trials(workspace).filter("is_best").select("model_family", "val_f1")
        )
        return (
            load_candidates(workspace)
            .join(best_trials, "model_family")
            .select(
                "model_family",
                (col("train_rows") + col("test_rows")).alias("n_rows"),
                "test_rows",
                "val_f1",
                "f1",
                "roc_auc",
                "is_best",
                lit(decision.incumbent_version)
                .cast("bigint")
                .alias("incumbent_version"),
                lit(decision.incumbent_metric)
                .cast("double")
                .alias(f"incumbent_{decision.metric}"),
                (is_best & lit(decision.new_version is not None)).alias("promoted"),
                when(is_best, decision.new_version).cast("bigint").alias("new_version"),
            )
        )

    def _bring_up_to_date(
        self, stage: str, fingerprints: dict[str, str | None], force: bool
    ) -> StageResult:
        spark = self.workspace.spark
        count_key = STAGES[stage].size
        marker = {
            "model_name": self.settings.model_name if stage == "register" else None,
            "settings": json.loads(json.dumps(asdict(getattr(self.settings, stage)))),
            "read": {name: fingerprints[name] for name in STAGES[stage].reads},
            "wrote": fingerprints[stage],
        }
        marker_path = self.workspace.path("receipts", f"{stage}.json")
        is_current = not force and files.read_marker(spark, marker_path) == marker
        if not is_current:
            self._execute(stage)
            fingerprints[stage] = self._fingerprint(stage)
            files.write_json(
                spark, marker_path, marker | {"wrote": fingerprints[stage]}
            )
        result = StageResult(
            stage,
            "skipped" if is_current else "ran",
            self.workspace.summary(stage)[count_key],
        )
        log.info("%s %s: %s = %d", result.action, stage, count_key, result.n_rows)
        return result

    def _fingerprint(self, name: str) -> str | None:
        spark = self.workspace.spark
        if name == "deliveries":
            return landing_fingerprint(spark, self.settings.ingest.locations)
        return files.fingerprint(spark, self.workspace.path(name))

    def _execute(self, stage: str) -> None:
        workspace = self.workspace
        settings = self.settings
        match stage:
            case "ingest":
                if ingest(workspace, settings.ingest).filter("is_valid").isEmpty():
                    raise FileNotFoundError(
                        f"there is no valid delivery; see {workspace.path(INGEST_REPORT)}"
                    )
            case "preprocess":
                # The split scans its input several times, so materialize it to parse the CSV only once.
                preprocess(
                    workspace,
                    materialize(load_snapshot(workspace)),
                    settings.preprocess,
                )
            case "tune":
                tune(workspace, settings.model_name, settings.tune)
            case "train":
                train(workspace, settings.model_name, settings.train)
            case "register":
                register(
                    workspace, settings.model_name, settings.register, self.run_metrics
                )
