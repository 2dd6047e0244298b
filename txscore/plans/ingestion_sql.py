"""DuckDB SQL reference implementations of the ingestion queries."""

from txscore.plans.shared_sql import is_nan, without_nan
from txscore.schema import (
    CANONICAL_COLUMNS,
    CANONICAL_FIELDS,
    FEATURE_FIELDS,
    FEATURES,
    COLUMN_TO_FIELD,
    REQUIRED_COLUMNS,
    REQUIRED_FIELDS,
)


def _split_csv_line(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)"""


def _cell_text(field: str) -> str:
    return f"trim(cells[list_position(header, '{field}')], ' ')"


def _parse_number(field: str) -> str:
    cell = _cell_text(field)
    return rf"""CASE WHEN regexp_full_match({cell}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({cell} AS DOUBLE)) THEN TRY_CAST({cell} AS DOUBLE) END"""


def _names_where(conditions: dict[str, str]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_filter([{case_exprs}], lambda name: name IS NOT NULL)"


_ERRORS = _names_where(
    {
        "missing columns": "len(missing_columns) > 0",
        "unexpected nulls": "len(null_columns) > 0",
        "invalid target values": "bad_label_rows > 0",
    }
)
_DELIVERY_NULL_COLUMNS = _names_where(
    {
        COLUMN_TO_FIELD[
            name
        ]: f"list_contains(header, '{COLUMN_TO_FIELD[name]}') AND count({name}) < count(line_no)"
        for name in REQUIRED_COLUMNS
    }
)

DELIVERIES = rf"""headers AS (SELECT *, coalesce({_split_csv_line("header_line")}, []) AS header FROM csv_files),
delivery_rows AS (
    SELECT file_id, line_no,
        CASE WHEN regexp_full_match({_cell_text("id")}, '[+-]?\d+') THEN TRY_CAST({_cell_text("id")} AS BIGINT) END AS id,
        {", ".join(f"{_parse_number(field)} AS {name}" for field, name in zip(FEATURE_FIELDS, FEATURES))},
        CASE {_cell_text("Class")} WHEN 'True' THEN 1 WHEN 'False' THEN 0 ELSE {_parse_number("Class")} END AS class_label
    FROM (SELECT *, {_split_csv_line("line_text")} AS cells FROM csv_lines WHERE trim(line_text, ' ') <> '')
    JOIN headers USING (file_id)),
findings AS (
    SELECT file_id, model_name, delivered_at, header, count(line_no) AS n_rows,
        count(*) FILTER (class_label = 1) AS n_fraud,
        list_filter({list(REQUIRED_FIELDS)}, lambda name: NOT list_contains(header, name)) AS missing_columns,
        {_DELIVERY_NULL_COLUMNS} AS null_columns,
        count(line_no) FILTER (list_contains(header, 'Class') AND (class_label IN (0, 1)) IS NOT TRUE)
            AS bad_label_rows
    FROM headers LEFT JOIN delivery_rows USING (file_id)
    GROUP BY file_id, model_name, delivered_at, header),
verdicts AS (SELECT *, {_ERRORS} AS errors, len(errors) = 0 AS is_valid FROM findings)"""

CSV_SCAN = f"WITH {DELIVERIES} SELECT file_id, {', '.join(CANONICAL_COLUMNS)} FROM delivery_rows"

PREVIEW_ROWS = f"""WITH {DELIVERIES}
SELECT * FROM delivery_rows QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) <= 3"""

VALIDATE_DELIVERIES = f"""WITH {DELIVERIES}
SELECT file_id, n_rows, missing_columns, null_columns, bad_label_rows, errors, is_valid FROM verdicts"""

INGEST_JOB = f"""WITH {DELIVERIES}
SELECT file_id, is_valid, n_rows, if(is_valid, n_rows, 0) AS n_documents, n_documents AS snapshot_rows,
    CASE WHEN is_valid THEN
        array_to_string(list_filter({list(CANONICAL_FIELDS)}, lambda name: list_contains(header, name)), ',')
    END AS snapshot_header
FROM verdicts"""

DOCUMENT_RELOAD = f"""WITH {DELIVERIES},
loads AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY delivered_at DESC, file_id DESC) = 1 AS is_last
    FROM verdicts WHERE is_valid AND model_name IS NOT NULL)
SELECT load_mode, model_name, count(*) AS n_loads, max(file_id) FILTER (is_last) AS last_file_id,
    (sum(n_rows) FILTER (is_last OR load_mode = 'append'))::BIGINT AS n_documents,
    (sum(n_fraud) FILTER (is_last OR load_mode = 'append'))::BIGINT AS n_fraud
FROM (SELECT *, unnest(['replace', 'append']) AS load_mode FROM loads)
GROUP BY load_mode, model_name"""

VALIDATE_TABLE = f"""
SELECT *, {_ERRORS} AS errors, len(errors) = 0 AS is_valid,
    (SELECT coalesce(list(text ORDER BY text), []) FROM (
        SELECT if({is_nan("class_label")}, 'NaN', coalesce(class_label::VARCHAR, '')) AS text FROM card_txns
        WHERE (class_label IN (0, 1)) IS NOT TRUE GROUP BY text ORDER BY count(*) DESC, text LIMIT 20)
    ) AS invalid_labels
FROM (
    SELECT count(*) AS n_rows,
        (SELECT list_filter({list(REQUIRED_COLUMNS)}, lambda name: NOT list_contains(stored, name))
            FROM (SELECT list(column_name) AS stored FROM (DESCRIBE card_txns))) AS missing_columns,
        {_names_where({name: f"bool_or(isfinite({name}) IS NOT TRUE)" for name in REQUIRED_COLUMNS})} AS null_columns,
        count(*) FILTER ((class_label IN (0, 1)) IS NOT TRUE) AS bad_label_rows
    FROM card_txns)"""

CHECK_NULLS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null,
        count(*) FILTER ({is_nan(name)}) AS n_nan, n_null + n_nan > 0 AS has_gaps FROM card_txns"""
    for name in REQUIRED_COLUMNS
)

CHECK_LABELS = f"""
SELECT {without_nan("class_label")} AS bad_label, count(*) AS n_rows, min(id) AS first_id
FROM card_txns WHERE (class_label IN (0, 1)) IS NOT TRUE GROUP BY bad_label"""

_INVALID_FEATURE_CONDITIONS = {
    name: f"isfinite({name}) IS NOT TRUE" for name in FEATURES
}
QUARANTINE_ROWS = f"""
SELECT id, model_name, {_names_where(_INVALID_FEATURE_CONDITIONS | {"class_label": "(class_label IN (0, 1)) IS NOT TRUE"})} AS bad_columns
FROM card_txns WHERE len(bad_columns) > 0"""

_WITHOUT_NAN = ", ".join(f"{without_nan(name)} AS {name}" for name in REQUIRED_COLUMNS)
SNAPSHOT_SINK = f"SELECT id, {_WITHOUT_NAN} FROM card_txns"
