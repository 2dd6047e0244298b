import pytest

from tests.builders import (
    make_csv_text,
    make_random_txns,
    make_request,
    collect_sorted_values,
    make_model_version,
    write_warehouse,
)
from txscore.cli import main
from txscore.plans.catalog import named_queries
from txscore.streaming.scoring import read_predictions

SETTINGS_TOML = """
model_name = "a"
ingest.locations = ["{raw}"]
tune = {{ families = ["logistic"], n_trials = 1 }}
train.families = ["logistic"]
"""


def test_stages_run_individually_from_csv_to_predictions(spark, tmp_path):
    raw_path = tmp_path / "raw.csv"
    settings_path = tmp_path / "settings.toml"
    work_arg = f"--work={tmp_path}/work"
    raw_path.write_text(make_csv_text(make_random_txns(200)))
    settings_path.write_text(SETTINGS_TOML.format(raw=raw_path))
    main(["init", work_arg])
    for stage in ("ingest", "preprocess", "tune", "train", "register", "retrain"):
        main([stage, work_arg, f"--settings={settings_path}"])

    main(
        [
            "predict",
            work_arg,
            f"--settings={settings_path}",
            f"--deliveries={raw_path}",
            f"--output={tmp_path}/batch",
        ]
    )
    assert (
        collect_sorted_values(
            spark.read.parquet(f"{tmp_path}/batch/scores"), "version_no"
        )
        == [(1,)] * 200
    )
    requests = [make_request(1, {"Amount": 5, "V1": 9}, {"Amount": 5, "V1": -9})]
    inbox = write_warehouse(spark, tmp_path, score_requests=requests)
    main(
        [
            "stream-scores",
            work_arg,
            f"--inbox={inbox}",
            f"--output={tmp_path}/stream",
            "--once",
        ]
    )
    assert collect_sorted_values(
        read_predictions(spark, f"{tmp_path}/stream"), "record_no", "label"
    ) == [(0, 1), (1, 0)]


def test_batch_and_stream_scoring_use_selected_model_stage(spark, tmp_path):
    versions = [make_model_version("a", 1), make_model_version("a", 2, "Staging")]
    tables_dir = write_warehouse(
        spark,
        tmp_path,
        model_versions=versions,
        score_requests=[make_request(1, {"Amount": 5})],
    )
    options = [f"--work={tmp_path}/work", "--stage=Staging"]
    requests_path = f"{tables_dir}/score_requests.parquet"
    main(["init", options[0], f"--versions={tables_dir}/model_versions.parquet"])
    main(
        [
            "predict",
            *options,
            f"--requests={requests_path}",
            f"--output={tmp_path}/batch",
        ]
    )
    main(
        [
            "stream-scores",
            *options,
            f"--inbox={requests_path}",
            f"--output={tmp_path}/stream",
            "--once",
            "--refresh",
        ]
    )
    assert collect_sorted_values(
        spark.read.json(f"{tmp_path}/batch/responses"), "model_version"
    ) == [(2,)]
    assert collect_sorted_values(
        read_predictions(spark, f"{tmp_path}/stream"), "version_no"
    ) == [(2,)]


def test_query_command_writes_output(spark, tables, tmp_path):
    main(["query", "check_nulls", f"--tables={tables}", f"--output={tmp_path}/gaps"])
    assert spark.read.parquet(f"{tmp_path}/gaps").count() == 30


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_missing_input_exits_with_actionable_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["tune", f"--work={tmp_path}"])
    assert "run the preprocess stage first" in capsys.readouterr().err


def test_unknown_stage_is_rejected():
    with pytest.raises(SystemExit):
        main(["retrain", "--work=unused", "--stages", "deploy"])
