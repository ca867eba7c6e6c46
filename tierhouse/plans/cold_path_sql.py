"""DuckDB SQL equivalents of the plans in :mod:`tierhouse.plans.cold_path`."""

from tierhouse.model import MEASURES
from tierhouse.plans.fragments_sql import (
    CAUSES,
    json_files,
    json_integer,
    json_number,
    json_objects,
)

CAUSE_RECORDS = (
    f"SELECT incident_id, law_enforcement_agency, cause, armed FROM {CAUSES}"
)

# Excludes doc_id because its values are generated by the document store.
POPULATION_FIGURES = f"""
    SELECT {json_integer("population_ID")} AS population_id,
           {", ".join(f"{json_number(name)} AS {name}" for name in MEASURES)}
    FROM {json_objects("batch_files", "population_facts")}
"""

COLLECTION_SIZES = f"""
    SELECT collection_name, count(*) AS file_count, count(*) - count(items) AS rejected_files,
           coalesce(sum(len(items)), 0)::BIGINT AS document_count, document_count AS distinct_ids
    FROM {json_files("batch_files")} GROUP BY collection_name
"""
