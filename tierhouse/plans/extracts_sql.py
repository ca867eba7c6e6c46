"""DuckDB SQL equivalents of the plans in :mod:`tierhouse.plans.extracts`."""

from tierhouse.model import MEASURES, RATES, SHARES
from tierhouse.plans.fragments_sql import (
    CALENDAR_DATE,
    CAUSES,
    csv_records,
    parse_digits,
    json_objects,
    json_text,
    parse_number,
)

_DATE_RECORDS = csv_records("dates", ["month", "day", "year"])

TYPED_FACT = f"""
    SELECT c.incident_id, v.name, {parse_digits("v.age")} AS age, v.race, l.city, l.state,
           c.law_enforcement_agency, c.cause, c.armed,
           {", ".join(f"{parse_number(f'p.{name}')} AS {name}" for name in (*SHARES, *RATES))},
           {CALENDAR_DATE} AS incident_date
    FROM {CAUSES} c
    JOIN {_DATE_RECORDS} d ON d.load_id = c.incident_id
    JOIN {csv_records("population", MEASURES)} p ON p.load_id = c.incident_id
    JOIN victims v ON v.victim_id = c.incident_id
    JOIN locations l ON l.location_id = c.incident_id
"""

LOAD_ORDER_KEYS = """
    SELECT dataset, 29 + row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_no) AS surrogate_id,
           file_name, line_no, line_text
    FROM extract_lines WHERE dataset IN ('dates', 'population') AND line_no > 1 AND line_text <> ''
"""

APPENDED_DATES = f"""
    SELECT *, false AS is_new FROM incident_dates
    UNION ALL
    SELECT greatest((SELECT max(date_id) FROM incident_dates), 29) + row_number() OVER (ORDER BY file_name, line_no),
           "month", "day", "year", true
    FROM {_DATE_RECORDS}
"""

DATE_DIMENSION = f"""
    SELECT *, {CALENDAR_DATE} AS calendar_date
    FROM (
        SELECT 29 + row_number() OVER (ORDER BY file_name, item_no) AS date_id,
               {json_text("month")} AS "month", {json_text("day")} AS "day", {json_text("year")} AS "year"
        FROM {json_objects("batch_files", "dates")}
    )
"""
