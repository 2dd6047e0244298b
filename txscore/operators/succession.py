"""Replay of each model's retraining history through the promotion gate, where each promotion sets the next baseline.

Each decision depends on the previous one. To avoid processing a model's whole history in one task, it is
range-partitioned into slices. This works because a promotion resets the state: after a slice's first promotion,
its remaining decisions no longer depend on its initial incumbent.

1. For each slice, find the few candidates that could be its first promotion (``openers``), along with the
   final incumbent that each would lead to.
2. Keeping those candidates partitioned by slice, compute each slice's final incumbent from an assumed initial
   one and propagate it to the next slice. Repeat until the results converge across all of a model's slices.
3. Replay each slice from its resolved initial incumbent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lead, nullifzero, unix_micros, when

from txscore.frames import create_local_df
from txscore.operators.manifests import ARRIVAL_ORDER
from txscore.operators.ordering import (
    SLICE,
    assign_range_slices,
    repartition_by_slice,
    running_sums,
)
from txscore.schema import ARCHIVED, PRODUCTION
from txscore.sources.scratch import checkpoint

SLICE_KEY = ["model_name", SLICE]
GATE_RULE_COLUMNS = ["metric", "min_delta"]
GATE_INPUT_COLUMNS = [*GATE_RULE_COLUMNS, "candidate_metric"]
KEY_SCHEMA = f"model_name string, {SLICE} int"
METRICS_TYPE = "map<string,double>"


def replay_promotions(candidates: DataFrame) -> DataFrame:
    """Return the promotion decision for each valid candidate, assuming every model starts with no versions."""
    valid_df = (
        candidates.where(col("status") == "ok")
        .withColumn("written_at", unix_micros("written_at"))
        .select("model_name", *ARRIVAL_ORDER, *GATE_INPUT_COLUMNS, "metrics")
    )
    # Slicing reads its input twice, so checkpoint to parse the manifests only once.
    slices = repartition_by_slice(
        assign_range_slices(checkpoint(valid_df), ["model_name"], ARRIVAL_ORDER)
    )
    openers = slices.groupBy(SLICE_KEY).applyInArrow(
        _first_promotion_candidates,
        f"{KEY_SCHEMA}, metric string, min_delta double, candidate_metric double, "
        f"metrics {METRICS_TYPE}, place bigint",
    )
    initial_incumbents = broadcast(_initial_incumbents(checkpoint(openers)))
    decisions = (
        slices.join(initial_incumbents, SLICE_KEY, "left")
        .groupBy(SLICE_KEY)
        .applyInArrow(
            _replay_slice,
            f"{KEY_SCHEMA}, written_at bigint, manifest_id bigint, candidate_metric double, "
            "incumbent_metric double, promotions bigint",
        )
    )
    is_promoted = col("promotions") == 1
    running_promotions = col("running_promotions")
    final_stage = when(
        running_promotions == col("total_promotions"), PRODUCTION
    ).otherwise(ARCHIVED)
    return running_sums(
        checkpoint(decisions), ["model_name"], ARRIVAL_ORDER, ["promotions"]
    ).select(
        "manifest_id",
        "model_name",
        "candidate_metric",
        nullifzero(running_promotions - col("promotions")).alias("incumbent_version"),
        "incumbent_metric",
        is_promoted.alias("promoted"),
        when(is_promoted, running_promotions).alias("new_version"),
        when(is_promoted, final_stage).alias("final_stage"),
    )


class _CandidateQueue:
    """Candidates in arrival order. An incumbent is passed as a dict of its metrics, empty if there is none."""

    def __init__(self, table: pa.Table, order: tuple[str, ...]) -> None:
        self.table = table.sort_by(
            [(name, "ascending") for name in order]
        ).combine_chunks()
        gate_metrics = pc.dictionary_encode(self.table["metric"]).combine_chunks()
        self.gate_names = gate_metrics.dictionary.to_pylist()
        self.gate_no = gate_metrics.indices.to_numpy()
        self.values, self.min_deltas = (
            self.table["candidate_metric"].to_numpy(),
            self.table["min_delta"].to_numpy(),
        )

    def metrics_at(self, index: int) -> dict:
        return dict(self.table["metrics"][index].as_py())

    def bars(self, incumbent: dict) -> np.ndarray:
        """Return the incumbent's baseline value for each gate metric in use, or NaN where it is missing."""
        return np.array([incumbent.get(name) for name in self.gate_names], dtype=float)

    def first_to_beat(self, incumbent: dict, start: int) -> int | None:
        """Return the index of the first candidate from ``start`` onwards that passes the gate, or None.

        The search window doubles each step, so the cost is proportional to the distance to the next promotion.
        """
        baselines, window_size = self.bars(incumbent), 16
        while start < len(self.values):
            window = slice(start, start + window_size)
            baseline = baselines[self.gate_no[window]]
            passes = np.isnan(baseline) | (
                self.values[window] - baseline >= self.min_deltas[window]
            )
            if passes.any():
                return start + int(passes.argmax())
            start = start + window_size
            window_size = 2 * window_size
        return None

    def promotions(self, incumbent: dict, start: int = 0) -> Iterator[int]:
        while (index := self.first_to_beat(incumbent, start)) is not None:
            yield index
            incumbent = self.metrics_at(index)
            start = index + 1

    def endings(self, openers: Sequence[int]) -> list[int]:
        """Return the final promotion's index for each first promotion in ``openers``, memoising shared chains."""
        final_index: dict[int, int] = {}
        for first_index in reversed(openers):
            chain = [first_index]
            for index in self.promotions(self.metrics_at(first_index), first_index + 1):
                chain.append(final_index.get(index, index))
                if index in final_index:
                    break
            final_index |= dict.fromkeys(chain, chain[-1])
        return [final_index[first_index] for first_index in openers]


def _first_promotion_candidates(candidates: pa.Table) -> pa.Table:
    """Return a slice's possible first promotions, each with the ``metrics`` of the resulting final incumbent."""
    queue = _CandidateQueue(candidates, ARRIVAL_ORDER)
    gate_inputs = queue.table.select(GATE_INPUT_COLUMNS).to_pandas()
    # A candidate can be the first to pass only if it outperforms all earlier candidates with the same gate rule.
    gate_inputs["record"] = gate_inputs.groupby(GATE_RULE_COLUMNS, dropna=False)[
        "candidate_metric"
    ].cummax()
    openers = gate_inputs.drop_duplicates([*GATE_RULE_COLUMNS, "record"])
    openers = openers.assign(ending=queue.endings(openers.index))
    # Consecutive candidates with the same final incumbent are interchangeable, so a steadily improving history
    # collapses to one row.
    streak = openers["ending"].ne(openers["ending"].shift()).cumsum()
    openers = openers.assign(streak=streak).drop_duplicates(
        ["streak", *GATE_RULE_COLUMNS], keep="last"
    )
    indices = pa.array(openers.index, pa.int64())
    return (
        queue.table.select([*SLICE_KEY, *GATE_INPUT_COLUMNS])
        .take(indices)
        .append_column(
            "metrics", queue.table["metrics"].take(openers["ending"].to_numpy())
        )
        .append_column("place", indices)
    )


def _initial_incumbents(openers: DataFrame) -> DataFrame:
    """Return the incumbent's metrics at the start of each slice, excluding each model's first slice.

    Only the first model in a slice can continue from an earlier slice, so there is at most one row per slice. Each
    iteration re-evaluates the slices whose assumed initial incumbent changed, and resolves at least one more slice
    per model.
    """
    next_slice = lead(SLICE).over(Window.partitionBy("model_name").orderBy(SLICE))
    links = (
        openers.select(SLICE_KEY)
        .distinct()
        .withColumn("following", next_slice)
        .dropna(subset="following")
    )
    links = sorted(links.collect(), key=lambda link: link[SLICE])
    successors = {
        (model, slice_no): (model, next_slice_no)
        for model, slice_no, next_slice_no in links
    }

    def to_df(metrics_by_slice: dict) -> DataFrame:
        records = (
            dict(zip(SLICE_KEY, key), beginning=metrics)
            for key, metrics in metrics_by_slice.items()
        )
        return create_local_df(
            openers.sparkSession, records, f"{KEY_SCHEMA}, beginning {METRICS_TYPE}"
        )

    # Metrics may contain NaN, so identify an incumbent by the slice and index of the first promotion that led to it.
    initial_metrics, incumbent_ids, results, pending = {}, {}, {}, list(successors)
    while pending:
        pending_df = broadcast(
            to_df({key: initial_metrics.get(key) for key in pending})
        )
        promoted = repartition_by_slice(openers.join(pending_df, SLICE_KEY)).groupBy(
            SLICE_KEY
        )
        promoted = promoted.applyInArrow(
            _find_first_promotion, f"{KEY_SCHEMA}, place bigint, metrics {METRICS_TYPE}"
        )
        results |= dict.fromkeys(pending) | {
            (row.model_name, row[SLICE]): row for row in promoted.collect()
        }
        previous_ids = dict(incumbent_ids)
        for key, successor in successors.items():
            if result := results[key]:
                incumbent_ids[successor], initial_metrics[successor] = (
                    key,
                    result.place,
                ), result.metrics
            else:
                incumbent_ids[successor], initial_metrics[successor] = (
                    incumbent_ids.get(key),
                    initial_metrics.get(key),
                )
        pending = [
            key for key in successors if incumbent_ids.get(key) != previous_ids.get(key)
        ]
    return to_df(initial_metrics)


def _find_first_promotion(openers: pa.Table) -> pa.Table:
    """Return the first candidate in ``openers`` that beats the slice's assumed initial incumbent, if any."""
    queue = _CandidateQueue(openers, ("place",))
    first_index = queue.first_to_beat(dict(openers["beginning"][0].as_py() or ()), 0)
    indices = pa.array([] if first_index is None else [first_index], pa.int64())
    return queue.table.select([*SLICE_KEY, "place", "metrics"]).take(indices)


def _replay_slice(candidates: pa.Table) -> pa.Table:
    """Replay one slice, returning the incumbent's metric and a 0/1 promotion flag for each candidate."""
    queue = _CandidateQueue(candidates, ARRIVAL_ORDER)
    incumbent = dict(candidates["beginning"][0].as_py() or ())
    promoted_indices = list(queue.promotions(incumbent))
    baselines = np.stack(
        [
            queue.bars(incumbent),
            *(queue.bars(queue.metrics_at(index)) for index in promoted_indices),
        ]
    )
    promotions = np.bincount(
        np.array(promoted_indices, dtype=int), minlength=candidates.num_rows
    )
    baseline = baselines[promotions.cumsum() - promotions, queue.gate_no]
    return (
        queue.table.select([*SLICE_KEY, *ARRIVAL_ORDER, "candidate_metric"])
        .append_column("incumbent_metric", pa.array(baseline, mask=np.isnan(baseline)))
        .append_column("promotions", pa.array(promotions, pa.int64()))
    )
