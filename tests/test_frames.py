import pytest

from txscore import frames
from txscore.frames import broadcast_or_none, create_local_df

SCHEMA = (
    "row long, text string, nested array<struct<blob:binary>>, named map<string,double>"
)
SMALL_RECORDS = [
    {"row": 1, "text": "é", "nested": [{"blob": b"x"}, None], "named": [("f1", 0.5)]},
    {},
]


@pytest.mark.parametrize(
    "records", [SMALL_RECORDS, []], ids=["with a row of nulls", "empty"]
)
def test_small_table_is_broadcast_unchanged(spark, records):
    df = create_local_df(spark, records, SCHEMA).repartition(3)
    broadcast_df = broadcast_or_none(df, max_rows=2)
    assert broadcast_df.schema == df.schema
    assert sorted(broadcast_df.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_table_over_row_limit_is_not_broadcast(spark):
    assert (
        broadcast_or_none(create_local_df(spark, SMALL_RECORDS, SCHEMA), max_rows=1)
        is None
    )


@pytest.mark.parametrize(
    "wide",
    [
        {"text": "x" * 9000},
        {"nested": [{"blob": b"x" * 90}] * 100},
        {"named": [("x" * 9000, 1.0)]},
    ],
    ids=["text", "list", "map"],
)
def test_table_over_byte_limit_is_not_broadcast_or_fully_collected(
    spark, monkeypatch, wide
):
    df = create_local_df(spark, [wide] * 50, SCHEMA)
    collected_tables = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(self):
        collected_tables.append(original_to_arrow(self))
        return collected_tables[-1]

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 25_000)
    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    assert broadcast_or_none(df) is None
    assert 0 < sum(arrow_table.nbytes for arrow_table in collected_tables) < 25_000
