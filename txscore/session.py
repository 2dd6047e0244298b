"""Spark session setup for command-line jobs."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid a sort when writing a small number of partitions, such as train and test.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A retraining run generates more classes than the default cache holds, forcing the next run to recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows query planning on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_previous_conf_values: defaultdict[tuple[SparkSession, str], list[str | None]] = (
    defaultdict(list)
)


def build_session(
    app_name: str = "txscore", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` are the cluster's to set."""
    settings = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Concurrent use is safe only if all threads set the same values; the last to exit restores the original value.
    """
    with _lock:
        for key, value in settings.items():
            _previous_conf_values[spark, key].append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            for key in settings:
                if (value := _previous_conf_values[spark, key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
