"""DuckDB SQL reference implementations of the preparation queries whose results do not depend on random sampling."""

from txscore.plans.shared_sql import FEATURE_LIST, PRODUCTION_VERSIONS, USABLE

FEATURE_PROJECT = f"WITH {USABLE} SELECT id, {FEATURE_LIST} AS features, class_label::INT AS class_label FROM usable"

SPLIT_SUMMARY = f"""WITH {USABLE},
classes AS (
    SELECT model_name, class_label, count(*) AS size, sum(size) OVER portfolio AS n, (n + 4) // 5 AS k
    FROM usable GROUP BY model_name, class_label
    WINDOW portfolio AS (PARTITION BY model_name) QUALIFY min(size) OVER portfolio > 1),
quotas AS (
    SELECT *, size * k // n + (
        row_number() OVER (PARTITION BY model_name ORDER BY size * k - size * k // n * n DESC, class_label)
            <= k - sum(size * k // n) OVER (PARTITION BY model_name))::INT AS quota
    FROM classes)
SELECT model_name, side, sum(n_side)::BIGINT AS n_rows, sum(n_side * class_label)::BIGINT AS n_fraud,
    n_fraud / n_rows AS fraud_rate, 29 AS n_features
FROM (SELECT *, unnest(['test', 'train']) AS side, unnest([quota, size - quota]) AS n_side FROM quotas)
GROUP BY model_name, side"""

SCALER_FIT = """
SELECT model_name, count(*) AS n_rows, avg(amount) AS amount_mean,
    if(min(amount) = max(amount), 1, stddev_pop(amount)) AS amount_scale
FROM card_txns WHERE isfinite(amount) GROUP BY model_name"""

SCALER_APPLY = f"""WITH {PRODUCTION_VERSIONS}
SELECT id, model_name, version_no, amount_mean IS NOT NULL AND amount_scale IS NOT NULL AS has_scaler,
    CASE WHEN isfinite(amount) THEN coalesce((amount - amount_mean) / amount_scale, amount) END AS amount_scaled
FROM card_txns LEFT JOIN production USING (model_name)"""
