import itertools
import math
from datetime import date

from tests.builders import (
    NAN,
    make_archive,
    make_archived_delivery,
    at,
    collect_by_key,
    make_csv_text,
    make_run_metric,
    make_request,
    table,
    make_txn,
    collect_sorted_values,
    make_model_version,
)
from txscore.frames import create_local_df
from txscore.operators.scoring import Scorer
from txscore.sources.registry import ModelRegistry
from txscore.sources.tables import SCHEMAS
from txscore.streaming import ingest, monitors, scoring, upsert
from txscore.streaming.batches import read_inbox

AVAILABLE_NOW_TRIGGER = {"availableNow": True}


class StreamHarness:
    """Write rows to an inbox directory and restart the streaming query for each delivery."""

    def __init__(self, spark, folder, schema, start):
        self.spark = spark
        self.schema = schema
        self.start = start
        self.folder = folder
        self.output = str(folder / "output")
        self.numbers = itertools.count()
        (folder / "inbox").mkdir()

    def stream(self):
        return read_inbox(self.spark, str(self.folder / "inbox"), self.schema)

    def deliver(self, rows):
        name = str(next(self.numbers))
        create_local_df(self.spark, rows, self.schema).coalesce(1).write.parquet(
            str(self.folder / name)
        )
        (self.folder / name).rename(self.folder / "inbox" / name)

    def process(self, *rows):
        if rows:
            self.deliver(rows)
        self.start(self.stream(), self.output, AVAILABLE_NOW_TRIGGER).awaitTermination()

    def replay_last_batch(self):
        """Replay the last micro-batch, simulating a crash between the output write and the checkpoint commit."""
        commits_dir = self.folder / "output/checkpoint/commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self.process()


def test_scores_requests_exactly_once_across_restarts_replays_and_redeliveries(
    spark, tmp_path
):
    scorer = Scorer.for_stage(
        table(spark, "model_versions", [make_model_version("a", 1)])
    )
    harness = StreamHarness(
        spark,
        tmp_path,
        SCHEMAS["score_requests"],
        lambda stream, *args: scoring.score_with_production(stream, scorer, *args),
    )
    valid_request = make_request(1, {"Amount": 1, "V1": -1}, {"Amount": 1})
    invalid_request = make_request(2, {})
    harness.process(valid_request, valid_request, invalid_request)
    harness.process(
        valid_request,
        invalid_request,
        make_request(3, {"Amount": 1}),
        make_request(4, {"Amount": 1}, model_name=None),
    )
    harness.replay_last_batch()
    predictions_df = scoring.read_predictions(spark, harness.output)
    assert collect_sorted_values(
        predictions_df, "request_id", "record_no", "label"
    ) == [(1, 0, 0), (1, 1, 1), (3, 0, 1)]
    quarantine_df = spark.read.parquet(f"{harness.output}/quarantine")
    assert collect_sorted_values(quarantine_df, "request_id", "reasons") == [
        (2, ["missing_amount"]),
        (4, ["no_live_model"]),
    ]
    assert "RocksDB" in (tmp_path / "output/checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_running_stream_picks_up_promotions_and_scores_late_requests_by_event_time(
    spark, tmp_path
):
    history = [
        make_model_version("a", 1, "Archived", promoted_at=at(1)),
        make_model_version("a", 2, promoted_at=at(5)),
    ]
    registry = ModelRegistry(spark, f"{tmp_path}/registry").initialise(
        table(spark, "model_versions", history[:1])
    )
    harness = StreamHarness(spark, tmp_path, SCHEMAS["score_requests"], None)
    harness.deliver(
        [
            make_request(1, {"Amount": 1}, hours=0),
            make_request(2, {"Amount": 1}, hours=2),
        ]
    )
    query = scoring.score_with_live_versions(harness.stream(), registry, harness.output)
    try:
        query.processAllAvailable()
        registry.replace(table(spark, "model_versions", history), based_on=1)
        harness.deliver(
            [
                make_request(3, {"Amount": 1}, hours=5),
                make_request(4, {"Amount": 1}, hours=3),
            ]
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    predictions_df = scoring.read_predictions(spark, harness.output)
    assert collect_sorted_values(predictions_df, "request_id", "version_no") == [
        (2, 1),
        (3, 2),
        (4, 1),
    ]
    assert collect_sorted_values(
        spark.read.parquet(f"{harness.output}/quarantine"), "request_id", "status"
    ) == [(1, "unavailable")]


def test_file_becomes_invalid_when_invalid_line_arrives(spark, tmp_path):
    archive = make_archive(
        make_archived_delivery(
            1, make_csv_text([make_txn(1, 1), make_txn(1, 1), make_txn(2, 7)]) + " "
        ),
        make_archived_delivery(2, make_csv_text([])),
        make_archived_delivery(3, "id"),
    )
    csv_files_df = table(spark, "csv_files", archive["csv_files"])
    lines = archive["csv_lines"]
    harness = StreamHarness(
        spark,
        tmp_path,
        SCHEMAS["csv_lines"],
        lambda stream, *args: ingest.ingest_lines(stream, lambda: csv_files_df, *args),
    )
    harness.process(lines[0], lines[0] | {"file_id": 9})
    initial_results = collect_sorted_values(
        ingest.read_validation_results(csv_files_df, harness.output)
    )
    assert initial_results == [
        (1, 1, 0, 1, True),
        (2, 0, 0, 0, True),
        (3, 0, 0, 0, False),
    ]
    harness.process(*lines[1:])
    harness.replay_last_batch()
    assert collect_sorted_values(
        ingest.read_validation_results(csv_files_df, harness.output)
    ) == [(1, 2, 1, 2, False), *initial_results[1:]]
    assert collect_sorted_values(
        spark.read.parquet(f"{harness.output}/staging"), "line_no", "class_label"
    ) == [(1, 1), (2, 1)]
    assert collect_sorted_values(
        spark.read.parquet(f"{harness.output}/quarantine"), "file_id", "line_no"
    ) == [(1, 3)]


def test_late_transactions_update_aggregates_for_their_utc_date(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, SCHEMAS["card_txns"], monitors.track_class_balance
    )
    harness.process(
        make_txn(1, 0, amount=1, booked_at=at(23.9)),
        make_txn(2, 0, amount=0.1, booked_at=at(2400)),
        make_txn(3, NAN),
    )
    harness.process(
        make_txn(4, 0, amount=3),
        make_txn(5, 0, amount=NAN),
        make_txn(6, 1, amount=None),
        make_txn(7, booked_at=None),
    )
    harness.replay_last_batch()
    assert collect_sorted_values(
        monitors.class_balance_table(spark, harness.output).read()
    ) == [
        (date(2025, 3, 1), 0, 3, 75, 2, 1),
        (date(2025, 3, 1), 1, 1, 25, None, None),
        (date(2025, 6, 9), 0, 1, 100, 0.1, 0),
    ]


def test_upsert_does_not_overwrite_newer_metric(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, SCHEMAS["run_metrics"], upsert.track_current_metrics
    )
    harness.process(
        make_run_metric("a", 0.5, hours=2),
        make_run_metric("b", 0.5),
        *(make_run_metric(f"other-{n}", 0.1) for n in range(50)),
    )
    harness.process(
        make_run_metric("a", 0.9, hours=1),
        make_run_metric("b", NAN),
        make_run_metric("b", 0.7, "recall"),
    )
    harness.replay_last_batch()
    metrics_table = upsert.current_metrics_table(spark, harness.output)
    current_metrics = collect_by_key(
        upsert.read_current_metrics(spark, harness.output), "run_id", "metric"
    )
    assert (
        len(current_metrics),
        current_metrics["a", "f1"]["metric_value"],
        metrics_table.revision(),
    ) == (53, 0.5, 2)
    assert math.isnan(current_metrics["b", "f1"]["metric_value"])
    assert set(metrics_table.read(1).inputFiles()) < set(
        metrics_table.read(2).inputFiles()
    )
    assert metrics_table.read(2, skip_layers=1).count() == 3


def test_many_small_batches_are_compacted_into_few_layers(spark, tmp_path):
    metrics_table = upsert.current_metrics_table(spark, str(tmp_path))
    for batch_id in range(12):
        batch_df = table(
            spark,
            "run_metrics",
            [make_run_metric(f"run-{batch_id % 5}", batch_id, hours=batch_id)],
        )
        upsert.upsert(metrics_table, batch_df, batch_id)
        assert len(metrics_table.layers(batch_id + 1)) <= 3
    assert collect_sorted_values(
        upsert.read_current_metrics(spark, str(tmp_path)), "metric_value"
    ) == [(n,) for n in range(7, 12)]
