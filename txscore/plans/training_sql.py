"""DuckDB SQL equivalent of the only training query whose result does not depend on a fitted model."""

from txscore.plans.ingestion_sql import DELIVERIES

RETRAIN_RESUME_JOB = f"""WITH {DELIVERIES},
pool AS (SELECT sum(n_rows) AS n, (n + 4) // 5 AS test, n - test AS train FROM verdicts WHERE is_valid),
stages AS (
    SELECT unnest(['ingest', 'preprocess', 'tune', 'train', 'register']) AS stage,
        unnest([n, train, if(train > 5000, train // 5, train), test, 1])::BIGINT AS size,
        unnest([[1], [1], [1], [2], [2, 4]]) AS runs_in
    FROM pool)
SELECT attempt, stage,
    CASE WHEN attempt IN runs_in THEN 'ran' WHEN attempt < runs_in[1] THEN 'not_reached' ELSE 'skipped' END AS action,
    CASE WHEN action <> 'not_reached' THEN size END AS n_rows
FROM (SELECT *, unnest([1, 2, 3, 4]) AS attempt FROM stages)"""
