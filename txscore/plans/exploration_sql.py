"""DuckDB SQL reference implementations of the exploration queries."""

from txscore.plans.shared_sql import is_nan, without_nan
from txscore.schema import CANONICAL_COLUMNS, FEATURES, ID, REQUIRED_COLUMNS

_RANKED_COLUMNS = [ID, *FEATURES]
_NULL_CELL_COUNT = " + ".join(
    f"({name} IS NULL OR {is_nan(name)})::INT" for name in CANONICAL_COLUMNS
)
_CONTENT_COLUMNS = ", ".join(map(without_nan, REQUIRED_COLUMNS))

_FEATURE_VALUES_CTE = f"""feature_values AS (
    SELECT * FROM (
        SELECT model_name, class_label, unnest({_RANKED_COLUMNS}) AS feature, unnest(range({len(_RANKED_COLUMNS)})) AS feature_no,
            unnest([{", ".join(_RANKED_COLUMNS)}]) AS value
        FROM card_txns WHERE class_label IN (0, 1))
    WHERE isfinite(value))"""

_ABS_R = """CASE WHEN min(value) < max(value) AND min(class_label) < max(class_label)
    THEN abs(corr(value, class_label)) END"""


def _fences_cte(partition_keys: str) -> str:
    return f"""fenced AS (
        SELECT id, model_name, class_label::INT AS class_label, amount,
            quantile_cont(amount, 0.25) OVER same AS q1, quantile_cont(amount, 0.5) OVER same AS median,
            quantile_cont(amount, 0.75) OVER same AS q3, min(amount) OVER same < max(amount) OVER same AS varies,
            round(q1 - 1.5 * (q3 - q1), 6) AS low, round(q3 + 1.5 * (q3 - q1), 6) AS high
        FROM card_txns WHERE isfinite(amount) AND class_label IN (0, 1)
        WINDOW same AS (PARTITION BY {partition_keys}))"""


def _duplicate_count_sql(scope: str, columns: str) -> str:
    return f"""SELECT '{scope}' AS scope, coalesce(sum(copies), 0)::BIGINT AS n_rows,
        n_rows - count(*) AS duplicate_rows, count(*) FILTER (copies > 1) AS duplicated_groups
    FROM (SELECT count(*) AS copies FROM card_txns GROUP BY {columns})"""


TABLE_PROFILE = f"""
SELECT model_name, count(*) AS n_rows, sum(gaps)::BIGINT AS null_cells,
    count(*) FILTER (gaps > 0) AS rows_with_gaps, count(*) < 1000 AS is_small
FROM (SELECT model_name, {_NULL_CELL_COUNT} AS gaps FROM card_txns) GROUP BY model_name"""

DUPLICATE_COUNT = f"""{_duplicate_count_sql("all_columns", f"id, model_name, booked_at, {_CONTENT_COLUMNS}")}
UNION ALL {_duplicate_count_sql("content", _CONTENT_COLUMNS)}"""

CLASS_DISTRIBUTION = f"""
SELECT class_label, count(id) AS n_rows,
    coalesce(100 * n_rows / (SELECT nullif(count(*), 0) FROM card_txns), 0) AS percent
FROM (SELECT class_label, id FROM card_txns UNION ALL VALUES (0, NULL), (1, NULL))
WHERE NOT {is_nan("class_label")} GROUP BY class_label"""

AMOUNT_BOX_STATS = f"""WITH {_fences_cte("class_label")}
SELECT class_label, count(*) AS n_rows, q1, median, q3,
    min(amount) FILTER (amount BETWEEN low AND high) AS whisker_low,
    max(amount) FILTER (amount BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (amount < low) AS n_below, count(*) FILTER (amount > high) AS n_above
FROM fenced GROUP BY class_label, q1, median, q3"""

AMOUNT_OUTLIERS = f"""WITH {_fences_cte("model_name, class_label")}
SELECT id, model_name, class_label, amount, if(amount < low, 'low', 'high') AS direction,
    if(amount < low, low, high) AS fence
FROM fenced WHERE varies AND amount NOT BETWEEN low AND high"""

CORRELATION_MATRIX = f"""
WITH listed AS (
    SELECT list_transform([{", ".join(_RANKED_COLUMNS)}, CASE WHEN class_label IN (0, 1) THEN class_label END],
        lambda value: CASE WHEN isfinite(value) THEN value END) AS cells
    FROM card_txns UNION ALL SELECT []),
pairs AS (
    SELECT column_a, a, unnest({list(CANONICAL_COLUMNS)}) AS column_b, unnest(cells) AS b
    FROM (SELECT cells, unnest({list(CANONICAL_COLUMNS)}) AS column_a, unnest(cells) AS a FROM listed))
SELECT column_a, column_b, count(a + b) AS n_pairs,
    CASE WHEN min(a + 0 * b) < max(a + 0 * b) AND min(b + 0 * a) < max(b + 0 * a) THEN corr(a, b) END AS r
FROM pairs GROUP BY column_a, column_b"""

TARGET_CORRELATION = f"""WITH {_FEATURE_VALUES_CTE}
SELECT feature, n_pairs, abs_r, coalesce(abs_r > 0.2, false) AS is_strong,
    (row_number() OVER (ORDER BY round(abs_r, 9) DESC NULLS LAST, list_position({_RANKED_COLUMNS}, feature)))::INT
        AS rank_no
FROM (
    SELECT feature, count(value) AS n_pairs, {_ABS_R} AS abs_r
    FROM (SELECT unnest({_RANKED_COLUMNS}) AS feature) LEFT JOIN feature_values USING (feature) GROUP BY feature)"""

TOP_FEATURES = f"""WITH {_FEATURE_VALUES_CTE}
SELECT model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY round(abs_r, 9) DESC, feature_no))::INT AS rank_no,
    feature, abs_r
FROM (SELECT model_name, feature, feature_no, {_ABS_R} AS abs_r FROM feature_values GROUP BY ALL)
WHERE abs_r IS NOT NULL QUALIFY rank_no <= 10"""

CLASS_DENSITY = f"""WITH {_FEATURE_VALUES_CTE},
curves AS (
    SELECT feature, class_label, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
        min(value) - 3 * bandwidth AS low, max(value) + 3 * bandwidth AS high
    FROM feature_values
    WHERE feature IN (SELECT feature FROM ({TARGET_CORRELATION}) WHERE rank_no <= 6 AND abs_r IS NOT NULL)
    GROUP BY feature, class_label HAVING min(value) < max(value)),
grid AS (
    SELECT *, low + (high - low) * point_no / 199 AS x FROM (SELECT *, unnest(range(200)) AS point_no FROM curves))
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (
    SELECT feature, class_label::INT AS class_label, point_no::INT AS point_no, x, bandwidth,
        avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth) / sqrt(2 * pi()) AS density
    FROM grid JOIN feature_values USING (feature, class_label) GROUP BY ALL)"""

EXPLORE_JOB = f"""
SELECT 'table' AS section, 'all' AS subject, unnest(['n_rows', 'null_cells']) AS stat,
    unnest([count(*), coalesce(sum({_NULL_CELL_COUNT} + (model_name IS NULL)::INT + (booked_at IS NULL)::INT), 0)])::DOUBLE
        AS figure
FROM card_txns
UNION ALL
SELECT 'table', 'all', 'duplicate_rows', duplicate_rows FROM ({DUPLICATE_COUNT}) WHERE scope = 'all_columns'
UNION ALL
SELECT 'class', class_label::INT::VARCHAR, unnest(['n_rows', 'percent', 'amount_q1', 'amount_median', 'amount_q3']),
    unnest([balance.n_rows, percent, q1, median, q3])
FROM ({CLASS_DISTRIBUTION}) balance LEFT JOIN ({AMOUNT_BOX_STATS}) USING (class_label) WHERE class_label IN (0, 1)
UNION ALL
SELECT 'correlation', feature, 'abs_r', abs_r FROM ({TARGET_CORRELATION}) WHERE rank_no <= 10 AND abs_r IS NOT NULL"""
