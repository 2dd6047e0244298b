"""DuckDB SQL queries that reproduce the final results of the streaming jobs."""

from txscore.plans.ingestion_sql import DELIVERIES
from txscore.plans.serving_sql import PRODUCTION_PREDICTIONS, REQUESTS
from txscore.plans.shared_sql import (
    CURRENT_METRICS,
    FEATURE_LIST,
    FINITE_FEATURES,
    OUTCOME_COUNTS,
    THRESHOLD_RATES,
    scoring_cte,
)

_PREDICTIONS = "SELECT request_id, record_no, model_name, version_no, probability, label FROM scored"

SCORE_STREAM = f"WITH RECURSIVE {PRODUCTION_PREDICTIONS} {_PREDICTIONS}"

SCORE_STREAM_REFRESH = f"""WITH RECURSIVE {REQUESTS},
assigned AS (
    SELECT request_id, record_no, model_name, version_no, {FEATURE_LIST} AS features
    FROM request_rows JOIN requests USING (request_id) JOIN model_versions USING (model_name)
    WHERE promoted_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY request_id, record_no ORDER BY promoted_at DESC, version_no DESC) = 1),
{scoring_cte("assigned")}
{_PREDICTIONS}"""

INGEST_STREAM = f"""WITH {DELIVERIES},
good AS (SELECT * FROM delivery_rows WHERE {FINITE_FEATURES} AND class_label IN (0, 1))
SELECT file_id, count(line_no) AS n_good, n_rows - n_good AS n_bad, count(*) FILTER (class_label = 1) AS n_fraud,
    is_valid
FROM verdicts LEFT JOIN good USING (file_id) GROUP BY file_id, n_rows, is_valid"""

CLASS_BALANCE_STREAM = """
SELECT booked_on, class_label, count(*) AS n_rows, 100 * n_rows / sum(n_rows) OVER (PARTITION BY booked_on) AS percent,
    avg(amount) AS amount_mean, if(min(amount) = max(amount), 0, stddev_pop(amount)) AS amount_deviation
FROM (
    SELECT make_timestamp(epoch_us(booked_at))::DATE AS booked_on, class_label::INT AS class_label,
        CASE WHEN isfinite(amount) THEN amount END AS amount
    FROM card_txns WHERE booked_at IS NOT NULL AND class_label IN (0, 1))
GROUP BY booked_on, class_label"""

THRESHOLD_METRICS_STREAM = f"""
SELECT make_timestamp(epoch_us(scored_at))::DATE AS scored_on, model_family, {OUTCOME_COUNTS}, {THRESHOLD_RATES}
FROM holdout_scores WHERE class_label IN (0, 1) AND prediction IN (0, 1) GROUP BY scored_on, model_family"""

RUN_METRICS_UPSERT_STREAM = f"WITH {CURRENT_METRICS} SELECT * FROM current_metrics"
