"""Column expressions that avoid redundant evaluation."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array that is constant-folded to a literal. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result. Select it as a top-level column only.

    Predicate pushdown inlines a column's expression everywhere a filter references it.
    Spark can't push such a filter below an explode.
    """
    return F.explode(F.array(column))
