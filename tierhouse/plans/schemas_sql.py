"""DuckDB SQL equivalents of the queries in :mod:`tierhouse.plans.schemas`."""

from tierhouse.plans.fragments_sql import (
    csv_field,
    csv_match,
    parse_digits,
    json_files,
    json_objects,
    lower,
)

_WIDTHS = {"cause": 4, "dates": 3, "population": 9}

_CELLS = " UNION ALL ".join(
    f"""SELECT dataset, file_name, line_no, {column_no} AS column_no, {csv_field(column_no, column_count)} AS cell
        FROM extract_lines WHERE dataset = '{dataset}' AND {csv_match(column_count)}
        UNION ALL SELECT '{dataset}', NULL, NULL, {column_no}, NULL"""
    for dataset, column_count in _WIDTHS.items()
    for column_no in range(1, column_count + 1)
)


def _infer_type(cell: str) -> str:
    is_integer = f"regexp_full_match({cell}, '-?[0-9]+')"
    return f"""CASE
        WHEN bool_and({is_integer}) AND count(TRY_CAST({cell} AS INT)) = count({cell}) THEN 'int'
        WHEN bool_and({is_integer}) AND count(TRY_CAST({cell} AS BIGINT)) = count({cell}) THEN 'bigint'
        WHEN bool_and(regexp_full_match({cell}, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        ELSE 'string' END"""


CSV_COLUMN_TYPES = f"""
    SELECT dataset, column_no, first(coalesce(cell, '') ORDER BY file_name) FILTER (line_no = 1) AS column_name,
           {_infer_type("plain")} AS plain_type, {_infer_type("without_tokens")} AS token_type,
           count(plain) - count(without_tokens) AS token_cells
    FROM (
        SELECT *, CASE WHEN line_no > 1 THEN cell END AS plain,
               CASE WHEN trim(plain, ' ') NOT IN ('-', 'NA') THEN plain END AS without_tokens
        FROM ({_CELLS})
    ) GROUP BY dataset, column_no
"""

HINTED_REPORT_FIELDS = f"""
    WITH cells AS (
        SELECT {lower("e.key")} AS field_name,
               CASE WHEN e.type = 'UBIGINT' THEN if(TRY_CAST(e.value::VARCHAR AS BIGINT) IS NULL, 'DOUBLE', 'BIGINT')
                    ELSE nullif(e.type, 'NULL') END AS kind
        FROM {json_objects("stream_files")} o, json_each(o.item) e
    ), seen AS (
        SELECT field_name,
               CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
                    WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
                    WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                    WHEN bool_and(kind = 'OBJECT') THEN 'struct'
                    WHEN bool_and(kind = 'ARRAY') THEN 'array' ELSE 'string' END AS inferred_type
        FROM cells GROUP BY field_name
    ), hints AS (
        SELECT unnest(['incident_id', 'location_id']) AS field_name, 'int' AS hint
        UNION ALL
        SELECT unnest(['law_enforcement_agency', 'cause', 'armed', 'street_address', 'city', 'state', 'victim_id',
                       'name', 'age', 'gender', 'race']), 'string'
    )
    SELECT field_name, inferred_type, hint IS NOT NULL AS hinted, coalesce(hint, inferred_type) AS typed_type,
           coalesce(hint, 'string') AS untyped_type
    FROM seen FULL JOIN hints USING (field_name)
"""

FILE_MANIFEST = f"""
    SELECT 'stream_files' AS folder, file_name, strlen(file_text) AS size_bytes, len(items) AS record_count
    FROM {json_files("stream_files")}
    UNION ALL
    SELECT 'batch_files', file_name, strlen(file_text), len(items) FROM {json_files("batch_files")}
    UNION ALL
    SELECT 'extract_lines', file_name, sum(strlen(line_text) + 2)::BIGINT,
           count(*) FILTER (line_no > 1 AND line_text <> '')
    FROM extract_lines GROUP BY file_name
"""


def _last_matching_field(name: str) -> str:
    return f"json_extract_string(item, list_filter(json_keys(item), lambda k: {lower('k')} = '{name}')[-1])"


CONFORMED_LOCATIONS = f"""
    SELECT file_name, item_no::INT AS item_no, {parse_digits("written_id")} AS location_id,
           {_last_matching_field("street_address")} AS street_address, {_last_matching_field("city")} AS city,
           {_last_matching_field("state")} AS state, {_last_matching_field("latitude")} AS latitude,
           {_last_matching_field("longitude")} AS longitude,
           CASE WHEN location_id IS NULL THEN 'missing_key'
                WHEN greatest(length(street_address), length(city), length(state), length(latitude),
                              length(longitude)) > 50 THEN 'too_long'
                ELSE 'ok' END AS verdict
    FROM (SELECT *, {_last_matching_field("location_id")} AS written_id FROM {json_objects("stream_files")})
"""
