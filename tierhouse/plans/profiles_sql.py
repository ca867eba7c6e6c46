"""DuckDB SQL equivalents of the queries in :mod:`tierhouse.plans.profiles`."""

from tierhouse.model import (
    MEASURES,
    RATES,
    REPORT_COLUMNS,
    SHARES,
    STAR_TABLES,
    INTEGER_MEASURES,
)
from tierhouse.plans.fragments_sql import DECIMAL_PATTERN, INTEGER_PATTERN, parse_number

PREVIEW = " UNION ALL ".join(f"""
    (SELECT '{table.name}' AS table_name, {table.key} AS row_id, '{name}' AS column_name, "{name}" AS cell_value
     FROM {table.name} ORDER BY {table.key} LIMIT 5)
    """ for table in STAR_TABLES for name in table.attributes)

REPORT_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, min({name})::VARCHAR AS min_value,
           max({name})::VARCHAR AS max_value, max(length({name}::VARCHAR))::INT AS max_length
    FROM incident_reports
    """ for name in REPORT_COLUMNS)

_NUMERIC = [
    ("victims", ["age"], INTEGER_PATTERN),
    ("incident_dates", ["day", "year"], INTEGER_PATTERN),
    ("population_facts", INTEGER_MEASURES, INTEGER_PATTERN),
    ("population_facts", SHARES + RATES, DECIMAL_PATTERN),
    ("locations", ["latitude", "longitude"], DECIMAL_PATTERN),
]

CAST_OUTCOMES = " UNION ALL ".join(f"""(
    WITH cells AS (
        SELECT trim("{name}", ' ') AS cell, cell IN ('', '-', 'NA') AS is_token,
               regexp_full_match(cell, '{pattern}') AS is_valid
        FROM {table}
    )
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) - count(cell) AS null_count,
           count(*) FILTER (is_token) AS token_count, count(*) FILTER (is_valid) AS valid_count,
           count(*) FILTER (NOT is_token AND NOT is_valid) AS rejected_count,
           (SELECT cell FROM cells WHERE NOT is_token AND NOT is_valid GROUP BY cell
            ORDER BY count(*) DESC, cell LIMIT 1) AS top_rejected
    FROM cells)""" for table, columns, pattern in _NUMERIC for name in columns)

DUPLICATE_AREAS = f"""
    SELECT population_id, min(population_id) OVER copies AS first_id, count(*) OVER copies AS copy_count
    FROM population_facts WINDOW copies AS (PARTITION BY {", ".join(MEASURES)}) QUALIFY copy_count > 1
"""

AREA_RULE_VIOLATIONS = f"""
    WITH areas AS (
        SELECT population_id, {", ".join(f"{parse_number(name, 'DECIMAL(38,18)')} AS {name}" for name in MEASURES)}
        FROM population_facts
    )
    SELECT population_id, 'no_population' AS rule_name FROM areas WHERE population_size <= 0
    UNION ALL
    SELECT population_id, 'percent_range' FROM areas
    WHERE share_white NOT BETWEEN 0 AND 100 OR share_black NOT BETWEEN 0 AND 100
       OR share_hispanic NOT BETWEEN 0 AND 100 OR poverty_rate NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT population_id, 'fraction_range' FROM areas
    WHERE unemployment_rate NOT BETWEEN 0 AND 1 OR college_degree_rate NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT population_id, 'negative_income' FROM areas WHERE median_personal_income < 0 OR median_household_income < 0
    UNION ALL
    SELECT population_id, 'shares_over_100' FROM areas WHERE share_white + share_black + share_hispanic > 100
"""
