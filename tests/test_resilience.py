"""Check that results are unaffected by mid-task failures or lost cached data, as happens on executor loss."""

from dataclasses import replace

import numpy as np
from pyspark import TaskContext

from tests.builders import make_random_txns, table
from txscore.operators.quartiles import box_statistics
from txscore.sources.documents import read_documents, to_json_documents, write_documents
from txscore.sources.snapshot import read_snapshot, write_snapshot


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has yielded all its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    return df.mapInArrow(inject_failure, df.schema)


def test_task_retry_does_not_duplicate_documents(spark, tmp_path):
    flaky_df = to_json_documents(
        fail_first_task_attempt(
            table(spark, "card_txns", make_random_txns(40)).coalesce(2)
        )
    )
    assert (
        write_documents(flaky_df, str(tmp_path))
        == read_documents(spark, str(tmp_path)).count()
        == 40
    )
