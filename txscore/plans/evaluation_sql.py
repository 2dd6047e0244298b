"""DuckDB SQL reference implementations of the exact evaluation queries."""

from txscore.plans.shared_sql import (
    METRIC_NAMES,
    OUTCOME_COUNTS,
    THRESHOLD_RATES,
    ranking_metrics_cte,
)
from txscore.schema import MODEL_FAMILIES, METRICS

_VALID_SCORES_CTE = "scores AS (SELECT * FROM holdout_scores WHERE class_label IN (0, 1) AND isfinite(score))"
_VALID_PREDICTIONS_CTE = """decided AS (
    SELECT * REPLACE (CASE WHEN isfinite(score) THEN score ELSE prediction END AS score)
    FROM holdout_scores WHERE class_label IN (0, 1) AND prediction IN (0, 1))"""

THRESHOLD_METRICS = f"""WITH {_VALID_PREDICTIONS_CTE}
SELECT model_name, model_family, {OUTCOME_COUNTS}, {THRESHOLD_RATES} FROM decided GROUP BY model_name, model_family"""

ROC_AUC = f"WITH {_VALID_SCORES_CTE}, {ranking_metrics_cte('scores', 'model_family')} SELECT * EXCLUDE (avg_precision) FROM areas"

AVERAGE_PRECISION = f"""WITH {_VALID_SCORES_CTE}, {ranking_metrics_cte("scores", "model_family")}
SELECT model_family, n_fraud + n_legit AS n_rows, n_fraud, avg_precision FROM areas"""

RANKING_CURVES = f"""WITH {_VALID_SCORES_CTE}
SELECT DISTINCT model_family, score AS threshold,
    (sum(class_label) OVER above)::BIGINT AS tp, (sum(1 - class_label) OVER above)::BIGINT AS fp,
    tp / (tp + fp) AS precision,
    coalesce(tp / nullif(sum(class_label) OVER whole, 0), 0) AS recall,
    coalesce(fp / nullif(sum(1 - class_label) OVER whole, 0), 0) AS false_positive_rate
FROM scores
WINDOW whole AS (PARTITION BY model_family), above AS (PARTITION BY model_family ORDER BY score DESC)"""

METRIC_BUNDLE = f"""WITH {_VALID_PREDICTIONS_CTE}, {ranking_metrics_cte("decided", "model_name, model_family")}
SELECT model_name, model_family, n_fraud + n_legit AS n_rows, {", ".join(METRICS)}
FROM areas JOIN ({THRESHOLD_METRICS}) USING (model_name, model_family)"""

_FAMILY_PIVOT_COLUMNS = ", ".join(
    f"max(value) FILTER (model_family = '{family}') AS {family}"
    for family in MODEL_FAMILIES
)
MODEL_COMPARISON = f"""
WITH figures AS (
    SELECT model_name, model_family, unnest({METRIC_NAMES}) AS metric, unnest([{", ".join(METRICS)}]) AS value
    FROM ({METRIC_BUNDLE}) WHERE model_family IN {MODEL_FAMILIES})
SELECT model_name, metric, {_FAMILY_PIVOT_COLUMNS},
    coalesce(list(model_family ORDER BY list_position({list(MODEL_FAMILIES)}, model_family)) FILTER (leads), []) AS leaders
FROM (SELECT *, max(value) OVER (PARTITION BY model_name, metric) - value <= 1e-9 AS leads FROM figures)
GROUP BY model_name, metric"""
