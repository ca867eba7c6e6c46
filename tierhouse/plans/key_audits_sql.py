"""DuckDB SQL equivalents of the queries in :mod:`tierhouse.plans.key_audits`."""

from tierhouse.model import REPORT_KEYS
from tierhouse.plans.fragments_sql import (
    CAUSES,
    NUMBERED_REPORTS,
    json_integer,
    json_objects,
)

DIMENSION_COVERAGE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys,
           count(*) FILTER (id IS NULL OR holders > 1) AS key_violations, min(id) AS min_id, max(id) AS max_id,
           (SELECT count(*) FROM {NUMBERED_REPORTS} r ANTI JOIN {table.name} t ON r.{key} = t.{table.key})
               AS unmatched_reports,
           (SELECT count(*) FROM {table.name} t ANTI JOIN {NUMBERED_REPORTS} r ON r.{key} = t.{table.key})
               AS unused_rows
    FROM (SELECT {table.key} AS id, count(*) OVER (PARTITION BY {table.key}) AS holders FROM {table.name})
    """ for key, table in REPORT_KEYS.items())

UNMATCHED_REPORT_KEYS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS dimension_name, r.{key} AS key_value, count(*) AS report_rows,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM {NUMBERED_REPORTS} r ANTI JOIN {table.name} t ON r.{key} = t.{table.key} GROUP BY r.{key}
    """ for key, table in REPORT_KEYS.items())

KEY_VIOLATIONS = f"""
    SELECT source_name, key_value, if(key_value IS NULL, 'missing', 'duplicate') AS violation, count(*) AS row_count
    FROM (
        SELECT 'cause_csv' AS source_name, incident_id AS key_value FROM {CAUSES}
        UNION ALL
        SELECT 'population_json', {json_integer("population_ID")} FROM {json_objects("batch_files", "population_facts")}
    ) GROUP BY source_name, key_value HAVING key_value IS NULL OR count(*) > 1
"""
