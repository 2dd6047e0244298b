"""Streaming model scoring for incoming requests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode
from pyspark.sql.streaming import StreamingQuery

from txscore.frames import broadcast_if_small
from txscore.operators.requests import (
    deduplicate_requests,
    validate_requests,
    parse_requests,
)
from txscore.operators.scoring import (
    VERSION_KEY,
    Scorer,
    score_requests,
    predicted_label,
    select_failed_requests,
)
from txscore.operators.versions import live_intervals, with_live_version
from txscore.session import settings_applied
from txscore.sources.registry import ModelRegistry
from txscore.streaming.batches import Trigger, append_batch, cached, read_batches, start

PREDICTIONS_SCHEMA = "request_id bigint, record_no int, model_name string, version_no bigint, probability double, label int"

# These streams keep every request ID in state, which outgrows the default on-heap state store.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def score_with_production(
    requests: DataFrame, scorer: Scorer, folder: str, trigger: Trigger = None
) -> StreamingQuery:
    """Score requests with the models that ``scorer`` loaded before the stream started."""
    return _start_scoring_stream(
        requests, partial(_score_batch, scorer), folder, trigger
    )


def score_with_stage(
    requests: DataFrame,
    registry: ModelRegistry,
    stage: str,
    folder: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Score with the model versions in ``stage`` at the start of each batch, for stages without promotion times."""

    @lru_cache(maxsize=1)
    def load_scorer(revision: int) -> Scorer:
        return Scorer.for_stage(registry.read(revision), stage)

    return _start_scoring_stream(
        requests,
        lambda judged: _score_batch(load_scorer(registry.revision()), judged),
        folder,
        trigger,
    )


def score_with_live_versions(
    requests: DataFrame, registry: ModelRegistry, folder: str, trigger: Trigger = None
) -> StreamingQuery:
    """Score each request with the model version that was live when it was received, however late it arrives.

    The registry revision is checked on every micro-batch, and models are reloaded only when it changes.
    """

    @lru_cache(maxsize=1)
    def load_promoted_models(revision: int) -> tuple[DataFrame, Scorer]:
        promoted_versions = registry.read(revision).filter(
            col("promoted_at").isNotNull()
        )
        scorer = Scorer(promoted_versions)
        servable_intervals = live_intervals(promoted_versions).join(
            scorer.available, list(VERSION_KEY), "left_semi"
        )
        return broadcast_if_small(servable_intervals), scorer

    def score_point_in_time(judged: DataFrame) -> DataFrame:
        intervals, scorer = load_promoted_models(registry.revision())
        return score_requests(with_live_version(judged, intervals), scorer)

    return _start_scoring_stream(requests, score_point_in_time, folder, trigger)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions a scoring stream has written so far, one row per scored record."""
    return read_batches(spark, f"{folder}/predictions", PREDICTIONS_SCHEMA)


def _score_batch(scorer: Scorer, judged: DataFrame) -> DataFrame:
    return score_requests(judged.join(scorer.available, "model_name", "left"), scorer)


def _start_scoring_stream(
    requests: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    folder: str,
    trigger: Trigger,
) -> StreamingQuery:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(score_fn(validate_requests(parse_requests(batch)))) as results:
            exploded_probabilities = posexplode("probabilities").alias(
                "record_no", "probability"
            )
            predictions = results.select(
                "request_id", *VERSION_KEY, exploded_probabilities
            )
            labelled_predictions = predictions.withColumn(
                "label", predicted_label(col("probability"))
            )
            append_batch(labelled_predictions, f"{folder}/predictions", batch_id)
            append_batch(
                select_failed_requests(results), f"{folder}/quarantine", batch_id
            )

    # Duplicates can arrive at any time, so no watermark bounds the state. It stores only IDs, never payloads.
    partially_deduplicated = requests.mapInArrow(
        _deduplicate_partition, requests.schema
    )
    with settings_applied(requests.sparkSession, ROCKSDB_STATE_SETTINGS):
        return start(
            deduplicate_requests(partially_deduplicated), process_batch, folder, trigger
        )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by request ID before the shuffle to reduce skew.

    Streaming deduplication has no map-side combine, so a burst of redeliveries would otherwise all go to one task.
    """
    for batch in batches:
        yield batch.take(
            pc.index_in(pc.unique(batch["request_id"]), batch["request_id"])
        )
