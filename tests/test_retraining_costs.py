"""Tests for the scan and shuffle costs of the retraining stages."""

import pytest

from tests.builders import table, collect_sorted_values
from txscore import frames
from txscore.jobs.ingest import ingest


@pytest.mark.parametrize("keys", [[], [None], ["a", "a", None], ["", "a", "B", "c"]])
def test_filter_by_keys_matches_left_semi_join(spark, keys, monkeypatch):
    monkeypatch.setattr(frames, "MAX_LISTED_KEYS", 3)
    df, keys_df = (
        frames.create_local_df(spark, ({"key": key} for key in values), "key string")
        for values in (["a", "a", "b", "c", "", None], keys)
    )
    assert collect_sorted_values(
        frames.filter_by_keys(df, keys_df, "key")
    ) == collect_sorted_values(df.join(keys_df, "key", "left_semi"))
