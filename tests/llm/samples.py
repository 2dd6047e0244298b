"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txscore.frames import create_local_df

# Column names that could collide with the operators' internal columns.
CLASHING_NAMES = (
    "text_key",
    "given",
    "lines",
    "bucket",
    "shard",
    "class_id",
    "score",
    "words",
    "key",
    "a.b",
)


def make_random_text(
    seed: int, n_words: int, letters: str = "abcdefghiklmnoprstu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that test for name collisions."""
    names = [field.split()[0] for field in schema.split(", ")]
    df = create_local_df(spark, (dict(zip(names, row)) for row in rows), schema)
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES}).repartition(
        3
    )


def make_corpus(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def stored(tables_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{tables_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())
