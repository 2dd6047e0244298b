"""DuckDB SQL equivalents of the request and scoring queries."""

from txscore.plans.ingestion_sql import DELIVERIES
from txscore.plans.shared_sql import (
    FEATURE_LIST,
    FINITE_FEATURES,
    OUTCOME_COUNTS,
    PRODUCTION_VERSIONS,
    THRESHOLD_RATES,
    USABLE,
    json_list,
    ranking_metrics_cte,
    readable,
    scoring_cte,
)
from txscore.schema import FEATURE_FIELDS, FEATURES, METRICS

_FEATURES_WITH_DEFAULTS = ", ".join(
    f"coalesce(max(number) FILTER (field_name = '{field}'), 0) AS {name}"
    for field, name in zip(FEATURE_FIELDS, FEATURES)
)

REQUESTS = rf"""requests AS (
    SELECT *, {readable("payload")} AS content, {json_list("content -> 'transactions'")} AS listed,
        len(listed)::INT AS n_records
    FROM (SELECT DISTINCT * FROM score_requests)),
records AS (
    SELECT *, CASE WHEN json_type(record) = 'OBJECT' THEN list_sort(list_distinct(json_keys(record))) END
        AS field_names
    FROM (
        SELECT request_id, model_name, n_records, unnest(range(n_records))::INT AS record_no, unnest(listed) AS record
        FROM requests WHERE n_records BETWEEN 1 AND 1000)),
fields AS (
    SELECT request_id, record_no, field_name, record ->> field_name AS spelled,
        CASE WHEN regexp_full_match(spelled, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(spelled AS DOUBLE)) THEN TRY_CAST(spelled AS DOUBLE) END AS number
    FROM (SELECT *, unnest(field_names) AS field_name FROM records)),
faults AS (
    SELECT request_id, record_no, field_name,
        CASE WHEN field_name NOT IN {FEATURE_FIELDS} THEN 'unknown_field' WHEN number IS NULL THEN 'not_number'
            WHEN field_name = 'Amount' AND number < 0 THEN 'negative_amount'
        END AS reason
    FROM fields WHERE reason IS NOT NULL
    UNION ALL SELECT request_id, record_no, '', 'not_object' FROM records WHERE field_names IS NULL
    UNION ALL SELECT request_id, record_no, 'Amount', 'missing_amount' FROM records
    WHERE NOT list_contains(field_names, 'Amount')),
request_rows AS (
    SELECT request_id, record_no, {_FEATURES_WITH_DEFAULTS}, ({len(FEATURES)} - count(*))::INT AS n_defaulted
    FROM fields ANTI JOIN faults USING (request_id) GROUP BY request_id, record_no)"""

PRODUCTION_PREDICTIONS = f"""{REQUESTS}, {PRODUCTION_VERSIONS},
assigned AS (
    SELECT request_id, record_no, model_name, version_no, {FEATURE_LIST} AS features
    FROM request_rows JOIN requests USING (request_id) JOIN production USING (model_name)),
{scoring_cte("assigned")}"""

REQUEST_EXPLODE = f"""WITH {REQUESTS}
SELECT request_id, model_name, record_no, n_records, field_names, number AS amount
FROM records LEFT JOIN (SELECT * FROM fields WHERE field_name = 'Amount') USING (request_id, record_no)"""

REQUEST_VALIDATE = f"""WITH {REQUESTS},
judged AS (
    SELECT request_id, n_records,
        CASE WHEN n_records IS NULL THEN ['unreadable'] WHEN n_records NOT BETWEEN 1 AND 1000 THEN ['bad_size']
            ELSE list_sort(list_distinct(list(reason)))
        END AS reasons
    FROM requests LEFT JOIN faults USING (request_id) GROUP BY request_id, n_records)
SELECT request_id, n_records, len(reasons) = 0 AS accepted, reasons FROM judged"""

REQUEST_FIELD_ERRORS = f"WITH {REQUESTS} SELECT * FROM faults"

REQUEST_DEFAULTS = f"WITH {REQUESTS} SELECT * FROM request_rows"

PREDICT_JOB = f"""WITH RECURSIVE {PRODUCTION_PREDICTIONS},
answers AS (
    SELECT request_id, version_no, list(label ORDER BY record_no) AS labels,
        list(probability ORDER BY record_no) AS probabilities
    FROM scored GROUP BY request_id, version_no)
SELECT request_id, model_name,
    CASE WHEN version_no IS NOT NULL THEN 'ok'
        WHEN request_id IN (SELECT request_id FROM request_rows) THEN 'unavailable' ELSE 'rejected'
    END AS status,
    version_no, labels, probabilities
FROM requests LEFT JOIN answers USING (request_id)"""

SCORE_BATCH = f"""WITH RECURSIVE {PRODUCTION_VERSIONS},
judged AS (
    SELECT id, model_name, version_no, {FEATURE_LIST} AS features,
        CASE WHEN ({FINITE_FEATURES}) IS NOT TRUE THEN 'rejected'
            WHEN version_no IS NULL THEN 'unavailable' ELSE 'ok'
        END AS status
    FROM card_txns LEFT JOIN production USING (model_name)),
{scoring_cte("(SELECT * FROM judged WHERE status = 'ok')")}
SELECT id, model_name, version_no, status, probability, label FROM scored
UNION ALL SELECT id, model_name, version_no, status, NULL, NULL FROM judged WHERE status <> 'ok'"""

SCORE_DELIVERIES = f"""WITH RECURSIVE {DELIVERIES}, {PRODUCTION_VERSIONS},
assigned AS (
    SELECT file_id, id, model_name, version_no, {FEATURE_LIST} AS features
    FROM delivery_rows JOIN verdicts USING (file_id) JOIN production USING (model_name)
    WHERE missing_columns IN ([], ['Class']) AND null_columns = [] AND bad_label_rows = 0),
{scoring_cte("assigned")}
SELECT file_id, id, version_no, probability, label FROM scored"""

PRODUCTION_METRICS = f"""WITH RECURSIVE {USABLE}, {PRODUCTION_VERSIONS},
assigned AS (
    SELECT model_name, version_no, class_label, {FEATURE_LIST} AS features
    FROM usable JOIN production USING (model_name)),
{scoring_cte("assigned")},
predictions AS (
    SELECT model_name, version_no, class_label, label AS prediction, round(probability, 9) AS score FROM scored),
{ranking_metrics_cte("predictions", "model_name")},
rates AS (
    SELECT model_name, version_no, {OUTCOME_COUNTS}, {THRESHOLD_RATES}
    FROM predictions GROUP BY model_name, version_no)
SELECT model_name, version_no, n_fraud + n_legit AS n_rows, {", ".join(METRICS)}
FROM areas JOIN rates USING (model_name)"""

CHALLENGER_GATE = f"""WITH RECURSIVE {USABLE},
assigned AS (
    SELECT txn_no, model_name, stage, version_no, class_label, {FEATURE_LIST} AS features
    FROM (SELECT *, row_number() OVER () AS txn_no FROM usable)
    JOIN (
        SELECT model_name, stage, max(version_no) AS version_no FROM model_versions
        WHERE stage IN ('Staging', 'Production') GROUP BY ALL) USING (model_name)),
{scoring_cte("assigned")}
SELECT c.model_name, count(*) AS n_rows, c.version_no AS challenger_version, i.version_no AS incumbent_version,
    2 * sum(c.label * c.class_label) / greatest(sum(c.label + c.class_label), 1) AS challenger_f1,
    2 * sum(i.label * i.class_label) / greatest(sum(i.label + i.class_label), 1) AS incumbent_f1,
    sum(abs(c.label - i.label))::BIGINT AS n_disagree, coalesce(challenger_f1 >= incumbent_f1, true) AS promoted
FROM scored c LEFT JOIN scored i ON i.txn_no = c.txn_no AND i.stage = 'Production'
WHERE c.stage = 'Staging' GROUP BY c.model_name, c.version_no, i.version_no"""
