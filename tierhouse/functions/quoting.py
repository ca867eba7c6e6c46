"""Helpers for quoting SQL identifiers and literals, and for making column names unique."""

from collections.abc import Iterable


def quote_name(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def make_unique_names(names: Iterable[str]) -> list[str]:
    """Make names case-insensitively unique by appending underscores to later duplicates."""
    seen: dict[str, str] = {}
    for original_name in names:
        name = original_name or "_"
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())
