"""DuckDB SQL fragments shared by the ``_sql`` modules. Tables are views registered under their snapshot names."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

_CSV_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
DECIMAL_PATTERN = "-?[0-9]{1,18}([.][0-9]{1,18})?"
INTEGER_PATTERN = "-?[0-9]{1,18}"


def parse_number(
    expr: str, data_type: str = "DOUBLE", pattern: str = DECIMAL_PATTERN
) -> str:
    """Cast ``expr`` to ``data_type`` if its trimmed value matches ``pattern``; otherwise null."""
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_digits(expr: str) -> str:
    """Cast ``expr`` to a bigint if it contains only digits; otherwise null."""
    return parse_number(expr, "BIGINT", "[0-9]{1,18}")


def parse_in_range(expr: str, max_value: int) -> str:
    """Cast ``expr`` to a double if it is a number between 0 and ``max_value`` inclusive; otherwise null."""
    return f"CASE WHEN {parse_number(expr, 'DECIMAL(38,18)')} BETWEEN 0 AND {max_value} THEN {parse_number(expr)} END"


def is_missing(expr: str) -> str:
    """Check whether ``expr`` is null or a missing-value placeholder."""
    return f"coalesce(trim({expr}, ' ') IN ('', '-', 'NA'), true)"


def lower(expr: str) -> str:
    """Lowercase the ASCII letters in ``expr``."""
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_text(expr: str) -> str:
    """Trim spaces from ``expr`` and lowercase its ASCII letters."""
    return lower(f"trim({expr}, ' ')")


def normalize_label(expr: str, default: str = "'unknown'") -> str:
    """Normalize ``expr``, replacing nulls and missing-value placeholders with ``default``."""
    return f"CASE WHEN {normalize_text(expr)} NOT IN ('', '-', 'na') THEN {normalize_text(expr)} ELSE {default} END"


def csv_match(num_fields: int) -> str:
    """Check whether ``line_text`` is a CSV record with exactly ``num_fields`` fields."""
    return f"regexp_full_match(line_text, '{','.join([_CSV_FIELD] * num_fields)}')"


def csv_field(position: int, num_fields: int) -> str:
    """Extract and unquote the field of ``line_text`` at a 1-based position. Empty fields become null."""
    raw = f"regexp_extract(line_text, '^{','.join([_CSV_FIELD] * num_fields)}$', {position})"
    return f"""nullif(CASE WHEN {raw} LIKE '"%' THEN replace({raw}[2:-2], '""', '"') ELSE {raw} END, '')"""


def csv_records(dataset: str, columns: Sequence[str]) -> str:
    """Select file_name, line_no, load_id and ``columns`` from a dataset's well-formed data lines."""
    fields = ", ".join(
        f'{csv_field(pos, len(columns))} AS "{name}"'
        for pos, name in enumerate(columns, 1)
    )
    return f"""(
        SELECT file_name, line_no, load_id, {fields}
        FROM (
            SELECT *, 29 + row_number() OVER (ORDER BY file_name, line_no) AS load_id
            FROM extract_lines WHERE dataset = '{dataset}' AND line_no > 1 AND line_text <> ''
        ) WHERE {csv_match(len(columns))})"""


def json_files(table: str) -> str:
    """Parse each file in a table into an ``items`` list of JSON objects, which is null for malformed files."""
    return f"""(
        SELECT *, CASE WHEN len(list_filter(json_type(body, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
                       AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
        FROM (SELECT *, CASE WHEN json_valid(file_text) THEN file_text END AS body FROM {table}))"""


def json_objects(table: str, collection: str | None = None) -> str:
    """Unnest a table's well-formed files into one row per object, with ``item_no`` and the object as ``item``."""
    where_clause = f"WHERE collection_name = '{collection}'" if collection else ""
    return f"""(
        SELECT * EXCLUDE (file_text, body, items), unnest(items) AS item, generate_subscripts(items, 1) AS item_no
        FROM {json_files(table)} {where_clause})"""


def json_text(path: str) -> str:
    """Extract a field of ``item`` as text."""
    return f"json_extract_string(item, '$.{path}')"


def json_string(path: str) -> str:
    """Extract a field of ``item`` if it is a string; otherwise null."""
    return (
        f"CASE WHEN json_type(item, '$.{path}') = 'VARCHAR' THEN {json_text(path)} END"
    )


def json_integer(path: str) -> str:
    """Extract a field of ``item`` if it is a 64-bit integer; otherwise null."""
    is_integer = f"json_type(item, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({json_text(path)} AS BIGINT) END"


def json_number(path: str) -> str:
    """Extract a field of ``item`` as a double if it is a number; otherwise null."""
    is_number = f"json_type(item, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({json_text(path)} AS DOUBLE) END"


CALENDAR_DATE = f"""
    CASE WHEN regexp_full_match(trim("day", ' '), '[0-9]{{1,2}}')
          AND regexp_full_match(trim("year", ' '), '[1-9][0-9]{{3}}')
          AND list_contains([lower(monthname(make_date(2000, m, 1))) FOR m IN range(1, 13)], {normalize_text('"month"')})
         THEN try_strptime(concat_ws(' ', trim("month"), trim("day"), trim("year")), '%B %d %Y')::DATE END"""

CAUSES = f"""(
    SELECT * REPLACE ({parse_digits("incident_id")} AS incident_id)
    FROM {csv_records("cause", ["incident_id", "law_enforcement_agency", "cause", "armed"])})"""

NUMBERED_REPORTS = f"(SELECT * REPLACE ({parse_digits('victim_id')} AS victim_id) FROM incident_reports)"

FACT = """(
    SELECT i.incident_id, v.name, v.age, v.race, l.city, l.state, i.law_enforcement_agency, i.cause, i.armed,
           p.share_white, p.share_black, p.share_hispanic, p.poverty_rate, p.unemployment_rate,
           p.college_degree_rate, d."month", d."year", d."day"
    FROM incident_facts i
    JOIN victims v ON v.victim_id = i.incident_id
    JOIN locations l ON l.location_id = i.incident_id
    JOIN population_facts p ON p.population_id = i.incident_id
    JOIN incident_dates d ON d.date_id = i.incident_id)"""

SILVER = f"""(
    SELECT r.incident_id, r.location_id, r.victim_id, r.population_facts_id,
           v.name AS victim_name, v.age AS victim_age, v.race AS victim_race,
           p.population_size, p.share_white, p.share_black, p.share_hispanic, p.poverty_rate,
           p.unemployment_rate, p.college_degree_rate, p.median_personal_income,
           i.law_enforcement_agency, i.armed, i.cause, l.street_address, l.city, l.state
    FROM {NUMBERED_REPORTS} r
    JOIN victims v ON v.victim_id = r.victim_id
    JOIN population_facts p ON p.population_id = r.population_facts_id
    JOIN incident_facts i ON i.incident_id = r.incident_id
    JOIN locations l ON l.location_id = r.location_id)"""
