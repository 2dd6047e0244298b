"""Streaming daily aggregates over labelled rows.

There is no watermark because late rows must always be counted. State is one small row per day and class or
model family, so it grows with the number of days rather than with data volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from txscore.functions.numeric import deviation, finite_or_null, is_binary
from txscore.functions.times import utc_date
from txscore.operators.metrics import compute_confusion_metrics
from txscore.schema import AMOUNT, LABEL
from txscore.sources.versioned import VersionedTable
from txscore.streaming.batches import Trigger, start

BALANCE_SCHEMA = "booked_on date, class_label int, n_rows bigint, percent double, amount_mean double, amount_deviation double"
OUTCOMES_SCHEMA = (
    "scored_on date, model_family string, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy double, precision double, recall double, f1 double"
)


def track_class_balance(
    transactions: DataFrame, folder: str, trigger: Trigger = None
) -> StreamingQuery:
    """Track row count, percentage of daily rows, and mean and stddev of finite amounts per UTC day and class."""
    amount = finite_or_null(AMOUNT)
    daily_aggregates = (
        transactions.filter(col("booked_at").isNotNull() & is_binary(LABEL))
        .groupBy(
            utc_date("booked_at").alias("booked_on"),
            col(LABEL).cast("int").alias(LABEL),
        )
        .agg(
            count("*").alias("n_rows"),
            avg(amount).alias("amount_mean"),
            deviation(amount).alias("amount_deviation"),
        )
    )
    percent = (
        100.0 * col("n_rows") / F.sum("n_rows").over(Window.partitionBy("booked_on"))
    )
    table = class_balance_table(transactions.sparkSession, folder)
    return _publish_daily_aggregates(
        daily_aggregates,
        table,
        folder,
        trigger,
        lambda df: df.withColumn("percent", percent),
    )


def track_outcomes(
    predictions: DataFrame, folder: str, trigger: Trigger = None
) -> StreamingQuery:
    """Track confusion matrix counts, accuracy, precision, recall and F1 per UTC day and model family."""
    daily_aggregates = compute_confusion_metrics(
        predictions.withColumn("scored_on", utc_date("scored_at")),
        ["scored_on", "model_family"],
    )
    return _publish_daily_aggregates(
        daily_aggregates,
        outcomes_table(predictions.sparkSession, folder),
        folder,
        trigger,
    )


def class_balance_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table that ``track_class_balance`` writes under ``folder``."""
    return VersionedTable(spark, f"{folder}/class_balance", BALANCE_SCHEMA)


def outcomes_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table that ``track_outcomes`` writes under ``folder``."""
    return VersionedTable(spark, f"{folder}/outcomes", OUTCOMES_SCHEMA)


def _publish_daily_aggregates(
    daily_aggregates: DataFrame,
    table: VersionedTable,
    folder: str,
    trigger: Trigger,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Commit the full aggregation state on every micro-batch, so replaying a batch after a restart is idempotent."""

    def process_batch(batch: DataFrame, _: int) -> None:
        table.commit(transform(batch).repartition(1), table.revision() + 1)

    return start(daily_aggregates, process_batch, folder, trigger, mode="complete")
