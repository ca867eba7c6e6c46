"""DuckDB SQL reference queries for :mod:`tierhouse.plans.area_documents`."""

from tierhouse.plans.fragments_sql import json_integer, json_number, json_string

_DOCUMENTS = """(
    SELECT * FROM (SELECT *, CASE WHEN json_valid(doc_text) THEN doc_text END AS item FROM population_documents)
    WHERE json_type(item) = 'OBJECT')"""
_INCOME_TYPE = "json_type(item, '$.median_household_income')"


def _number_predicate(name: str, comparison: str) -> str:
    return f"coalesce({json_number(name)} {comparison}, false)"


def _number_columns(*names: str) -> str:
    return ", ".join(f"{json_number(name)} AS {name}" for name in names)


FIELD_TYPES = f"""
    WITH RECURSIVE fields AS (
        SELECT doc_id, e.key AS field_path, e.type AS kind, e.value AS content
        FROM {_DOCUMENTS} d, json_each(d.item) e
        UNION ALL
        SELECT doc_id, field_path || '.' || e.key, e.type, e.value
        FROM (SELECT * FROM fields WHERE kind = 'OBJECT') f, json_each(f.content) e
    ), counts AS (
        SELECT field_path,
               CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
                    ELSE lower(kind) END AS json_type,
               count(DISTINCT doc_id) AS document_count
        FROM fields GROUP BY 1, 2
    )
    SELECT *, count(nullif(json_type, 'null')) OVER (PARTITION BY field_path) > 1 AS mixed FROM counts
"""

POOREST_AREAS = f"""
    SELECT *, row_number() OVER (ORDER BY poverty_rate DESC, population_size, doc_id) AS sort_position
    FROM (SELECT doc_id, {_number_columns("population_size", "poverty_rate", "median_household_income")} FROM {_DOCUMENTS})
    WHERE poverty_rate >= 30 AND population_size > 0
"""

STRUGGLING_AREAS = f"""
    SELECT doc_id, doc_text FROM {_DOCUMENTS}
    WHERE ({_number_predicate("unemployment_rate", "> 0.15")}
           OR ({_number_predicate("poverty_rate", ">= 25")} AND {_number_predicate("college_degree_rate", "< 0.2")}))
      AND NOT {_number_predicate("population_size", "<= 1000")}
      AND NOT {_number_predicate("median_personal_income", "> 40000")}
      AND NOT {_number_predicate("median_household_income", "> 50000")}
"""

ECONOMIC_FIGURES = f"""
    SELECT {json_integer("population_ID")} AS population_id,
           {_number_columns("population_size", "median_personal_income", "median_household_income")},
           {_number_columns("poverty_rate", "unemployment_rate", "college_degree_rate")}
    FROM {_DOCUMENTS}
    WHERE coalesce({json_string("poverty_rate")} NOT IN ('-', 'NA'), true) AND NOT {_number_predicate("population_size", "= 0")}
"""

NORTH_AND_SOUTH_AREAS = f"""
    SELECT doc_id, {json_string("area.name")} AS area_name, {json_string("area.state")} AS area_state,
           {_number_columns("poverty_rate")}
    FROM {_DOCUMENTS}
    WHERE {json_string("area.kind")} IN ('urban', 'suburban') AND (area_name LIKE 'North %' OR area_name LIKE 'South %')
"""

AREAS_WITHOUT_INCOME = f"""
    SELECT 'absent' AS filter_name, doc_id FROM {_DOCUMENTS} WHERE {_INCOME_TYPE} IS NULL
    UNION ALL SELECT 'null_or_absent', doc_id FROM {_DOCUMENTS} WHERE coalesce({_INCOME_TYPE}, 'NULL') = 'NULL'
    UNION ALL SELECT 'explicit_null', doc_id FROM {_DOCUMENTS} WHERE {_INCOME_TYPE} = 'NULL'
    UNION ALL SELECT 'token', doc_id FROM {_DOCUMENTS} WHERE {json_string("median_household_income")} = 'NA'
"""

AREAS_BY_INCOME = f"""
    SELECT doc_id, doc_text, row_number() OVER (
        ORDER BY coalesce({_INCOME_TYPE}, 'NULL') <> 'NULL', {json_number("median_household_income")} NULLS LAST,
                 {json_string("median_household_income")} NULLS LAST, doc_id) AS sort_position
    FROM {_DOCUMENTS}
"""
