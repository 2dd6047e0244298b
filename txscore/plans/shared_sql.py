"""DuckDB SQL fragments shared by the cross-check queries."""

from txscore.schema import COMPONENTS, FEATURES, METRICS

FINITE_FEATURES = " AND ".join(f"isfinite({name})" for name in FEATURES)
USABLE = f"usable AS (SELECT * FROM card_txns WHERE {FINITE_FEATURES} AND class_label IN (0, 1))"
FEATURE_LIST = f"[{', '.join(FEATURES)}]"
METRIC_NAMES = str(list(METRICS))

PRODUCTION_VERSIONS = """production AS (
    SELECT * FROM model_versions WHERE stage = 'Production'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name))"""

CURRENT_METRICS = """current_metrics AS (
    SELECT run_id, metric, metric_value, logged_at FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, metric_value DESC) = 1)"""

OUTCOME_COUNTS = """
    count(*) FILTER (class_label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (class_label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (class_label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (class_label = 0 AND prediction = 0) AS tn"""

THRESHOLD_RATES = """
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def is_nan(value: str) -> str:
    """Build a string-based NaN check, since DuckDB evaluates ``isnan`` from Parquet statistics, which exclude NaN."""
    return f"({value}::VARCHAR LIKE '%nan')"


def without_nan(value: str) -> str:
    return f"CASE WHEN NOT {is_nan(value)} THEN {value} END"


def readable(text: str) -> str:
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def json_number(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({value} AS DOUBLE) END"


def json_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value}) ->> '$' END"


def json_list(value: str) -> str:
    return (
        f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END"
    )


def ranking_metrics_cte(source: str, group_keys: str) -> str:
    """Build a CTE that computes ROC AUC from the Mann-Whitney rank sum and average precision from per-row precision."""
    return f"""areas AS (
        SELECT {group_keys}, count(*) FILTER (class_label = 1) AS n_fraud, count(*) FILTER (class_label = 0) AS n_legit,
            (sum(mid_rank * class_label) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0) AS roc_auc,
            coalesce(avg(fraud_share) FILTER (class_label = 1), 0) AS avg_precision
        FROM (
            SELECT *,
                rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mid_rank,
                avg(class_label) OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS fraud_share
            FROM {source})
        GROUP BY {group_keys})"""


def scoring_cte(source: str, models_table: str = "model_versions") -> str:
    """Build CTEs adding a fraud probability to ``source``, which needs model_name, version_no and a ``features`` list."""
    return f"""inputs AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, r.*, intercept, weights, len(trees) AS n_trees,
            list_append(features[1:{len(COMPONENTS)}],
                coalesce((features[-1] - amount_mean) / amount_scale, features[-1])) AS x
        FROM {source} r JOIN {models_table} USING (model_name, version_no)),
    nodes AS MATERIALIZED (
        SELECT model_name, version_no, tree_no, unnest(range(len(tree))) AS node_no, unnest(tree, recursive := true)
        FROM (
            SELECT model_name, version_no, unnest(range(len(trees))) AS tree_no, unnest(trees) AS tree
            FROM {models_table})),
    walk AS (
        SELECT row_no, unnest(range(n_trees)) AS tree_no, 0 AS node_no, 0::DOUBLE AS leaf_value FROM inputs
        UNION ALL
        SELECT row_no, tree_no,
            CASE WHEN feature IS NULL THEN NULL WHEN x[feature + 1] <= threshold THEN low_child ELSE high_child END,
            CASE WHEN feature IS NULL THEN nodes.leaf_value ELSE 0 END
        FROM walk JOIN inputs USING (row_no) JOIN nodes USING (model_name, version_no, tree_no, node_no)),
    scored AS (
        SELECT *,
            1 / (1 + exp(-(intercept + coalesce(list_dot_product(weights, x), 0) + coalesce(leaves, 0))))
                AS probability,
            (probability >= 0.5)::INT AS label
        FROM inputs LEFT JOIN (SELECT row_no, sum(leaf_value) AS leaves FROM walk GROUP BY row_no) USING (row_no))"""
