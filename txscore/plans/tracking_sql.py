"""DuckDB SQL equivalents of the run, tuning report and manifest queries."""

from txscore.plans.shared_sql import (
    CURRENT_METRICS,
    METRIC_NAMES,
    json_list,
    json_number,
    json_string,
    readable,
)
from txscore.schema import METRICS

_RUN_DETAILS_CTES = f"""{CURRENT_METRICS},
param_lists AS (
    SELECT run_id, list(struct_pack(param, param_value) ORDER BY param) AS params FROM run_params GROUP BY run_id),
eligible AS (
    SELECT parent_run_id, run_id, trial_no, metric_value AS val_f1
    FROM tracking_runs JOIN current_metrics USING (run_id)
    WHERE kind = 'trial' AND status = 'FINISHED' AND metric = 'val_f1' AND isfinite(metric_value))"""

RUN_HISTORY = f"""WITH {_RUN_DETAILS_CTES},
metric_lists AS (
    SELECT run_id, list(struct_pack(metric, metric_value) ORDER BY metric) AS metrics
    FROM current_metrics GROUP BY run_id)
SELECT run_id, parent_run_id, model_name, kind, model_family,
    coalesce(params, []) AS params, coalesce(metrics, []) AS metrics,
    CASE WHEN kind = 'study' THEN
        (SELECT count(*) FROM tracking_runs t WHERE t.kind = 'trial' AND t.parent_run_id = run.run_id)
    END AS n_trials,
    CASE WHEN kind = 'study' THEN
        (SELECT max(val_f1) FROM eligible WHERE eligible.parent_run_id = run.run_id)
    END AS best_val_f1
FROM tracking_runs run LEFT JOIN param_lists USING (run_id) LEFT JOIN metric_lists USING (run_id)"""

BEST_TRIAL = f"""WITH {_RUN_DETAILS_CTES}
SELECT study.run_id AS study_run_id, model_name, model_family, trial.run_id AS trial_run_id, trial.trial_no,
    val_f1, coalesce(params, []) AS params
FROM tracking_runs study
JOIN eligible trial ON trial.parent_run_id = study.run_id
LEFT JOIN param_lists ON param_lists.run_id = trial.run_id
WHERE kind = 'study'
QUALIFY row_number() OVER (
    PARTITION BY study.run_id ORDER BY val_f1 DESC, trial.trial_no NULLS LAST, trial.run_id) = 1"""

_REPORTS = f"""reports AS (
    SELECT *, {readable("body")} AS content, coalesce(json_keys(content -> 'best_params'), []) AS tuned
    FROM tuning_reports)"""


def _parameter(name: str) -> str:
    return json_number(f"params -> '{name}'")


def _integer_parameter(name: str) -> str:
    value = _parameter(name)
    return f"CASE WHEN {value} = floor({value}) THEN TRY_CAST({value} AS INT) END"


TUNING_REPORT_SCAN = f"""WITH {_REPORTS}
SELECT report_id, model_name, model_family, {_parameter("C")} AS inverse_penalty,
    {json_string("params -> 'solver'")} AS solver, {_integer_parameter("n_estimators")} AS n_estimators,
    {_integer_parameter("max_depth")} AS max_depth, {_parameter("learning_rate")} AS learning_rate,
    {_parameter("subsample")} AS subsample, {_parameter("colsample_bytree")} AS colsample_bytree,
    {_integer_parameter("num_leaves")} AS num_leaves,
    {json_number("content -> 'best_scores' -> model_family")} AS best_score
FROM (
    SELECT *, content -> 'best_params' -> model_family AS params
    FROM (SELECT *, unnest(tuned) AS model_family FROM reports))"""

UNTUNED_MODELS = f"""WITH {_REPORTS}
SELECT report_id, model_name, model_family, min(place)::INT AS request_no
FROM (SELECT *, unnest(requested) AS model_family, unnest(range(len(requested))) AS place FROM reports)
WHERE NOT list_contains(tuned, model_family) GROUP BY ALL"""

MANIFESTS = f"""manifests AS (
    SELECT manifest_id, model_name, written_at, coalesce(gate_metric, 'f1') AS metric,
        coalesce(min_delta, 0) AS min_delta, {readable("body")} AS content,
        nullif({json_string("content -> 'best'")}, '') AS best, {json_list("content -> 'candidates'")} AS listed
    FROM train_manifests),
entries AS (
    SELECT manifest_id, entry_no::INT AS entry_no, {json_string("entry -> 'name'")} AS name,
        {json_string("entry -> 'run_id'")} AS run_id, {json_string("entry -> 'model_uri'")} AS model_uri,
        entry -> 'metrics' AS metrics
    FROM (SELECT manifest_id, unnest(range(len(listed))) AS entry_no, unnest(listed) AS entry FROM manifests)),
nominees AS (
    SELECT manifests.*, run_id, model_uri, metrics, {json_number("metrics -> metric")} AS candidate_metric,
        CASE WHEN content IS NULL THEN 'unreadable' WHEN best IS NULL THEN 'no_best'
            WHEN entry_no IS NULL THEN 'not_listed' WHEN candidate_metric IS NULL THEN 'no_metric' ELSE 'ok'
        END AS status
    FROM manifests LEFT JOIN entries ON entries.manifest_id = manifests.manifest_id AND name = best
    QUALIFY row_number() OVER (PARTITION BY manifests.manifest_id ORDER BY entry_no) = 1)"""

_ENTRY_METRICS = ", ".join(
    json_number(f"metrics -> '{name}'") + f" AS {name}" for name in METRICS
)
MANIFEST_SCAN = f"""WITH {MANIFESTS}
SELECT manifest_id, model_name, entry_no, name AS candidate_name, run_id, model_uri, {_ENTRY_METRICS}
FROM entries JOIN manifests USING (manifest_id)"""

BEST_CANDIDATE = f"""WITH {MANIFESTS}
SELECT manifest_id, metric, entry_no, name AS candidate_name, {json_number("metrics -> metric")} AS metric_value
FROM (SELECT *, unnest({METRIC_NAMES}) AS metric FROM entries)
QUALIFY row_number() OVER (PARTITION BY manifest_id, metric ORDER BY metric_value DESC NULLS LAST, entry_no) = 1"""

CANDIDATE_LOOKUP = f"""WITH {MANIFESTS}
SELECT manifest_id, metric, status, best AS candidate_name, run_id, model_uri, candidate_metric FROM nominees"""
