"""DuckDB SQL equivalent of the plan in :mod:`tierhouse.plans.compaction`."""

REPORTS_BY_LANDING_MONTH = (
    "SELECT *, strftime(landed_at, '%Y-%m') AS landing_month FROM incident_reports"
)
