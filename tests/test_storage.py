from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.builders import collect_sorted_values
from txscore.frames import broadcast_if_small, join_group_summary, create_local_df
from txscore.sources import files, scratch, versioned
from txscore.sources.versioned import VersionedTable


def numbers(spark, *values):
    return create_local_df(spark, [{"n": value} for value in values], "n bigint")


def test_failed_commit_preserves_previous_revision(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "n bigint")
    assert (table.revision(), table.read().count()) == (0, 0)
    table.commit(numbers(spark, 1, 2), 1)
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("stop")).alias("n")
    )
    with pytest.raises(Exception, match="stop"):
        table.commit(failing_df, 2)
    assert (table.revision(), collect_sorted_values(table.read())) == (1, [(1,), (2,)])


def test_two_writers_cannot_commit_same_revision(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), "n bigint") for _ in range(2)
    )
    first_writer.commit(numbers(spark, 1), 1)
    with pytest.raises(Exception, match="already exists"):
        second_writer.commit(numbers(spark, 2), 1)
    assert collect_sorted_values(second_writer.read()) == [(1,)]


def test_commit_can_retain_oldest_layers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "n bigint")
    for revision in (1, 2, 3):
        table.commit(numbers(spark, revision), revision, kept_layers=1)
    assert collect_sorted_values(table.read()) == [(1,), (3,)]
    assert collect_sorted_values(table.read(revision=2, skip_layers=1)) == [(2,)]


def test_writer_deletes_only_its_own_expired_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_REVISIONS", 2)
    VersionedTable(spark, str(tmp_path), "n bigint").commit(numbers(spark, 1), 1)
    table = VersionedTable(spark, str(tmp_path), "n bigint")
    for revision in range(2, 6):
        table.commit(numbers(spark, revision), revision)
    assert len(list(tmp_path.glob("rows-*"))) == 3
    assert table.unused_folders() == [f"{tmp_path}/{name}" for name in table.layers(1)]
    assert [collect_sorted_values(table.read(revision)) for revision in (1, 4, 5)] == [
        [(1,)],
        [(4,)],
        [(5,)],
    ]


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    assert files.fingerprint(spark, str(tmp_path / "absent")) is None
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep/a.txt").write_text("1")
    before = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "deep/a.txt").write_text("12")
    assert files.fingerprint(spark, str(tmp_path)) != before


def test_batch_fingerprints_match_individual_fingerprints(spark, tmp_path):
    root = tmp_path / "train/é [1]+%20"
    for name in (
        "train/tune/a",
        "train/side=b/c",
        "tune/a",
        "hidden/_SUCCESS",
        "a+b c/d",
        "file",
        "unasked/a",
    ):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)
    for names in (
        ["train", "tune", "hidden", "a+b c", "file", "absent"],
        ["hidden"],
        ["absent"],
    ):
        expected = {name: files.fingerprint(spark, f"{root}/{name}") for name in names}
        assert files.compute_fingerprints(spark, f"{root}/", names) == expected


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = scratch.materialize(numbers(spark, 1))
    assert all(
        Path(spark.conf.get("spark.checkpoint.dir")).name in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)


@pytest.mark.parametrize("max_rows", [1, 2])
def test_summary_join_returns_same_rows_with_or_without_broadcast(spark, max_rows):
    summary_df = numbers(spark, 1, None, None).groupBy("n").count()
    prepared_df = broadcast_if_small(summary_df, max_rows)
    assert (prepared_df is summary_df) == (max_rows == 1)
    assert collect_sorted_values(
        join_group_summary(numbers(spark, 1, 2, None), prepared_df, ["n"])
    ) == [(None, 2), (1, 1)]
