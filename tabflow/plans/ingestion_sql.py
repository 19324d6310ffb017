"""DuckDB reference queries used by the tests to verify ``ingestion``."""

from tabflow.plans.preparation_sql import POSITION_SQL
from tabflow.plans.row_features_sql import COMBINED_SQL

PASSENGER_COLUMNS_SQL = "passenger_id, survived, pclass, full_name, sex, age, sibsp, parch, ticket, fare, cabin, embarked"

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_SPLIT_LINES_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)+') THEN [
    nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    FOR cell IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)
] END AS cells
FROM (SELECT DISTINCT * FROM manifest_lines WHERE line_text <> '')
"""

_CHECKED_LINES_SQL = rf"""
SELECT *,
       CASE WHEN kind IS NULL THEN 'unlisted_file'
            WHEN cells IS NULL OR len(f) <> 12 THEN 'malformed'
            WHEN f[1] || f[3] || f[4] || f[5] || f[7] || f[8] || f[9] IS NULL OR (kind = 'train' AND f[2] IS NULL)
                THEN 'missing_value'
            WHEN NOT (regexp_full_match(f[1], '[0-9]{{1,18}}') AND f[2] IN ('0', '1') AND f[3] IN ('1', '2', '3')
                      AND f[5] IN ('female', 'male') AND regexp_full_match(f[6], '[0-9]+(\.[0-9]+)?')
                      AND regexp_full_match(f[7], '[0-9]{{1,9}}') AND regexp_full_match(f[8], '[0-9]{{1,9}}')
                      AND regexp_full_match(f[10], '[0-9]+(\.[0-9]+)?')) THEN 'bad_value' END AS reason
FROM (
    SELECT *, CASE WHEN kind = 'train' THEN cells ELSE cells[:1] || [NULL] || cells[2:] END AS f
    FROM ({_SPLIT_LINES_SQL}) LEFT JOIN manifest_files USING (file_id)
    WHERE line_no > 1
)
"""

MANIFEST_RECORDS_SQL = f"""
SELECT file_id, line_no, kind, try_cast(f[1] AS BIGINT) AS passenger_id, try_cast(f[2] AS INT) AS survived,
       try_cast(f[3] AS INT) AS pclass, f[4] AS full_name, f[5] AS sex, try_cast(f[6] AS DOUBLE) AS age,
       try_cast(f[7] AS INT) AS sibsp, try_cast(f[8] AS INT) AS parch, f[9] AS ticket,
       try_cast(f[10] AS DOUBLE) AS fare, f[11] AS cabin, f[12] AS embarked
FROM ({_CHECKED_LINES_SQL})
WHERE reason IS NULL
"""

MANIFEST_QUARANTINE_SQL = f"""
SELECT file_id, line_no, line_text, reason FROM ({_CHECKED_LINES_SQL}) WHERE reason IS NOT NULL
"""

MANIFEST_TYPE_INFERENCE_SQL = rf"""
WITH fields AS (
    SELECT file_id, line_no, len(cells) AS width, generate_subscripts(cells, 1)::INT AS field_no, unnest(cells) AS cell
    FROM ({_SPLIT_LINES_SQL})
)
SELECT file_id, field_no, coalesce(header.cell, '') AS field_name, count(record.cell) AS filled,
       CASE WHEN bool_and(regexp_full_match(record.cell, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(record.cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       CASE WHEN field_name = 'Age' THEN 'double' ELSE inferred_type END AS read_type
FROM (SELECT * FROM fields WHERE line_no = 1) header
LEFT JOIN (SELECT * FROM fields WHERE line_no > 1) record USING (file_id, width, field_no)
GROUP BY file_id, field_no, header.cell
"""

MANIFEST_ROW_COUNT_CHECK_SQL = """
SELECT file_id, declared_rows AS expected_rows, coalesce(records, 0) AS actual_rows,
       CASE WHEN kind IS NULL THEN 'unlisted' WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN declared_rows = actual_rows THEN 'ok' ELSE 'mismatch' END AS status
FROM manifest_files FULL JOIN (
    SELECT file_id, count(*) FILTER (WHERE line_no > 1 AND line_text <> '') AS records
    FROM (SELECT DISTINCT * FROM manifest_lines) GROUP BY file_id
) USING (file_id)
"""

MANIFEST_MERGE_SQL = f"""
SELECT kind, {PASSENGER_COLUMNS_SQL}, file_id, line_no
FROM ({MANIFEST_RECORDS_SQL}) JOIN manifest_files USING (file_id, kind)
QUALIFY row_number() OVER (PARTITION BY kind, passenger_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
"""

PASSENGER_CSV_ROUND_TRIP_SQL = """
SELECT * REPLACE (nullif(full_name, '') AS full_name, nullif(sex, '') AS sex, nullif(ticket, '') AS ticket,
                  nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked)
FROM train_passengers
"""

COMBINE_AND_SPLIT_SQL = f"SELECT split, {POSITION_SQL} - 1 AS row_no, {PASSENGER_COLUMNS_SQL} FROM ({COMBINED_SQL})"

_IS_LATEST_SQL = "row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC, record_id DESC) = 1"

CURRENT_RECORDS_SQL = f"SELECT {PASSENGER_COLUMNS_SQL}, record_id FROM passenger_feed QUALIFY {_IS_LATEST_SQL}"

PASSENGER_UPSERT_SQL = f"""
WITH starting AS (
    SELECT * FROM ({COMBINED_SQL}) QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY split = 'test') = 1
)
SELECT *, CASE WHEN passenger_id IN (SELECT passenger_id FROM starting) THEN 'updated' ELSE 'inserted' END
          AS merge_action
FROM ({CURRENT_RECORDS_SQL})
UNION ALL
SELECT {PASSENGER_COLUMNS_SQL}, NULL, 'kept' FROM starting ANTI JOIN passenger_feed USING (passenger_id)
"""

PATCH_MISSING_AGES_SQL = f"""
SELECT split, passenger_id, coalesce(p.age, patch.age) AS age,
       CASE WHEN p.age IS NOT NULL THEN 'known' WHEN patch.age IS NOT NULL THEN 'patched'
            ELSE 'missing' END AS age_source
FROM ({COMBINED_SQL}) p
LEFT JOIN (SELECT * FROM passenger_feed WHERE age IS NOT NULL QUALIFY {_IS_LATEST_SQL}) patch USING (passenger_id)
"""
