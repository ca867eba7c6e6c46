"""DuckDB SQL equivalents of the queries in :mod:`tierhouse.plans.gold`."""

from tierhouse.plans.fragments_sql import SILVER, parse_digits

VICTIM_COUNTS = f"""
    SELECT victim_id, victim_name, victim_age, victim_race, count(*) AS victim_count
    FROM {SILVER} GROUP BY ALL ORDER BY victim_count DESC
"""

AREA_COUNTS = (
    f"SELECT population_facts_id, count(*) AS victim_count FROM {SILVER} GROUP BY ALL"
)

INCIDENT_DETAIL = f"""
    SELECT incident_id, population_facts_id, cause AS cause_of_death, armed, poverty_rate,
           count(*) OVER (PARTITION BY population_facts_id) AS victim_count
    FROM {SILVER} ORDER BY population_facts_id DESC
"""

VICTIM_VARIANTS = """
    SELECT victim_id, name AS victim_name, age AS victim_age, race AS victim_race,
           count(*) AS report_rows, count(victim_id) AS victim_count
    FROM incident_reports GROUP BY ALL ORDER BY victim_count DESC
"""

AREA_VICTIM_RATES = f"""
    SELECT *, 100000::DOUBLE * distinct_victims / nullif(population_size, 0) AS victims_per_100k
    FROM (
        SELECT p.population_id, {parse_digits("p.population_size")} AS population_size,
               count(s.victim_id) AS silver_rows, count(DISTINCT s.victim_id) AS distinct_victims
        FROM population_facts p LEFT JOIN {SILVER} s ON s.population_facts_id = p.population_id GROUP BY 1, 2
    )
"""
