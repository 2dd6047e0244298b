"""DuckDB SQL equivalents of the registry and promotion queries."""

from txscore.plans.serving_sql import REQUESTS
from txscore.plans.shared_sql import (
    CURRENT_METRICS,
    FEATURE_LIST,
    METRIC_NAMES,
    PRODUCTION_VERSIONS,
    is_nan,
    json_number,
    scoring_cte,
)
from txscore.plans.tracking_sql import MANIFEST_SCAN, MANIFESTS

_LAST_VERSIONS = """last_versions AS (
    SELECT model_name, max(version_no) AS last_version FROM model_versions GROUP BY model_name)"""

_DECISIONS = f"""{MANIFESTS}, {PRODUCTION_VERSIONS}, {CURRENT_METRICS}, {_LAST_VERSIONS},
decisions AS (
    SELECT nominees.*, version_no AS incumbent_version, metric_value AS incumbent_metric,
        candidate_metric - incumbent_metric AS delta,
        CASE WHEN status <> 'ok' THEN 'error' WHEN incumbent_metric IS NULL THEN 'first'
            WHEN delta >= min_delta AND NOT {is_nan("delta")} THEN 'promoted' ELSE 'kept'
        END AS outcome,
        CASE WHEN outcome IN ('first', 'promoted') THEN coalesce(last_version, 0) + 1 END AS new_version
    FROM nominees
    LEFT JOIN last_versions USING (model_name)
    LEFT JOIN production ON production.model_name = nominees.model_name AND status = 'ok'
    LEFT JOIN current_metrics logged ON logged.run_id = production.run_id AND logged.metric = nominees.metric),
newest AS (
    SELECT * FROM decisions
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY written_at DESC, manifest_id DESC) = 1)"""

SERVING_HEALTH = f"""WITH {PRODUCTION_VERSIONS}
SELECT model_name, version_no, model_family, promoted_at, intercept IS NOT NULL AS can_score,
    amount_mean + amount_scale IS NOT NULL AS has_scaler,
    (SELECT count(DISTINCT request_id) FROM score_requests WHERE model_name IS NOT DISTINCT FROM names.model_name)
        AS n_requests
FROM (SELECT model_name FROM model_versions UNION SELECT model_name FROM score_requests) names
LEFT JOIN production USING (model_name)"""

INCUMBENT_METRIC = f"""WITH {PRODUCTION_VERSIONS}, {CURRENT_METRICS}
SELECT model_name, metric, version_no, run_id, metric_value
FROM (SELECT DISTINCT model_name, unnest({METRIC_NAMES}) AS metric FROM model_versions)
LEFT JOIN production USING (model_name) LEFT JOIN current_metrics USING (run_id, metric)"""

PROMOTION_GATE = f"""WITH {_DECISIONS}
SELECT manifest_id, model_name, candidate_metric, incumbent_version, incumbent_metric, delta, outcome
FROM decisions WHERE status = 'ok'"""

# The promotion report without its free-text reason.
PROMOTION_DECISIONS = f"""WITH {_DECISIONS}
SELECT model_name, manifest_id, metric, min_delta, outcome, CASE WHEN status = 'ok' THEN best END AS candidate_name,
    candidate_metric, incumbent_version, incumbent_metric, new_version
FROM newest"""

VERSION_TRANSITION = f"""WITH {_DECISIONS},
added AS (SELECT * FROM newest WHERE new_version IS NOT NULL),
earlier AS (
    SELECT *, stage = 'Production' AND model_name IN (SELECT model_name FROM added) AS replaced FROM model_versions)
SELECT model_name, version_no, if(replaced, 'Archived', stage) AS stage, run_id, model_uri,
    if(replaced, 'archived', 'unchanged') AS transition
FROM earlier
UNION ALL SELECT model_name, new_version, 'Production', run_id, model_uri, 'added' FROM added"""

_MODEL_COLUMNS = "model_uri, amount_mean, amount_scale, intercept, weights, trees"
PROMOTE_SERVE_JOB = f"""WITH RECURSIVE {REQUESTS},
added AS MATERIALIZED (SELECT * FROM ({VERSION_TRANSITION}) WHERE transition = 'added'),
serving AS MATERIALIZED (
    SELECT * FROM (
        SELECT model_name, version_no, {_MODEL_COLUMNS} FROM model_versions WHERE stage = 'Production'
        UNION ALL SELECT model_name, version_no, {_MODEL_COLUMNS} FROM added JOIN saved_models USING (model_uri))
    QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name)),
assigned AS (
    SELECT request_id, record_no, model_name, version_no, model_uri, {FEATURE_LIST} AS features
    FROM request_rows JOIN requests USING (request_id) JOIN serving USING (model_name)),
{scoring_cte("assigned", "serving")},
answers AS (
    SELECT request_id, version_no, model_uri, list(probability ORDER BY record_no) AS probabilities,
        list(label ORDER BY record_no) AS labels
    FROM scored GROUP BY request_id, version_no, model_uri),
reloads AS (
    SELECT model_name, if(model_uri IN (SELECT model_uri FROM saved_models), 'loaded', 'failed') AS reload FROM added)
SELECT request_id, model_name, coalesce(reload, 'unchanged') AS reload,
    CASE WHEN version_no IS NOT NULL THEN 'ok'
        WHEN request_id IN (SELECT request_id FROM request_rows) THEN 'unavailable' ELSE 'rejected'
    END AS status,
    version_no, model_uri, probabilities, labels
FROM requests LEFT JOIN answers USING (request_id) LEFT JOIN reloads USING (model_name)"""

REGISTER_UNGATED = f"""WITH {_LAST_VERSIONS},
winners AS (
    SELECT * FROM ({MANIFEST_SCAN}) WHERE f1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY manifest_id ORDER BY f1 DESC, entry_no) = 1)
SELECT manifest_id, model_name,
    coalesce(last_version, 0) + row_number() OVER (PARTITION BY model_name ORDER BY written_at, manifest_id)
        AS version_no,
    candidate_name, model_uri, f1
FROM winners JOIN train_manifests USING (manifest_id, model_name) LEFT JOIN last_versions USING (model_name)
WHERE model_uri IS NOT NULL"""

_INCUMBENT_METRIC_EXPR = json_number("holder -> metric")
PROMOTION_REPLAY = f"""WITH RECURSIVE {MANIFESTS},
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY written_at, manifest_id) AS place
    FROM nominees WHERE status = 'ok'),
replay AS (
    SELECT DISTINCT model_name, 0::BIGINT AS place, NULL::DOUBLE AS bar, false AS promoted,
        0::BIGINT AS versions, NULL::JSON AS holder
    FROM queue
    UNION ALL
    SELECT queue.model_name, queue.place, {_INCUMBENT_METRIC_EXPR}, coalesce(candidate_metric - {_INCUMBENT_METRIC_EXPR} >= min_delta, true) AS passes,
        versions + passes::INT, if(passes, metrics, holder)
    FROM replay JOIN queue ON queue.model_name = replay.model_name AND queue.place = replay.place + 1)
SELECT manifest_id, model_name, candidate_metric, nullif(versions - promoted::INT, 0) AS incumbent_version,
    bar AS incumbent_metric, promoted, CASE WHEN promoted THEN versions END AS new_version,
    CASE WHEN promoted THEN if(versions = max(versions) OVER (PARTITION BY model_name), 'Production', 'Archived')
    END AS final_stage
FROM replay JOIN queue USING (model_name, place)"""

PRODUCTION_INTERVALS = """
SELECT *, (
    SELECT count(DISTINCT request_id) FROM score_requests
    WHERE model_name = live.model_name AND received_at >= live_from AND received_at < coalesce(live_until, 'infinity')
) AS n_requests
FROM (
    SELECT model_name, version_no, promoted_at AS live_from,
        lead(promoted_at) OVER (PARTITION BY model_name ORDER BY promoted_at, version_no) AS live_until
    FROM model_versions WHERE promoted_at IS NOT NULL) live"""
