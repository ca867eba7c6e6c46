"""Test linked cases and hotspots against connected components found by breadth-first search."""

import math
from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pytest

from tests.support.comparison import query_duckdb, collect_rows
from tests.support.inputs import table
from tierhouse.operators.components import with_components
from tierhouse.plans import linkage
from tierhouse.plans.fragments_sql import NUMBERED_REPORTS, parse_number
from tierhouse.runtime.session import session_settings


def reference_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        yield component


@pytest.mark.parametrize("edges_at_once", [20, 1_000_000])
def test_components_of_long_chains_hubs_and_isolated_nodes(spark, edges_at_once):
    chain = Random(0).sample(range(-500, 500), 1000)
    hub_edges = [(2**63 - 1, node) for node in range(1000, 1500)]
    edges = [
        *pairwise(chain[:600]),
        *pairwise(chain[600:]),
        *hub_edges,
        *hub_edges,
        (-(2**63), -(2**63)),
    ]
    nodes_df = table(
        spark,
        "node bigint",
        *[(node,) for node in {endpoint for edge in edges for endpoint in edge}],
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        labelled_nodes = with_components(
            nodes_df, "node", table(spark, "a bigint, b bigint", *edges), edges_at_once
        ).collect()
    nodes_by_component = defaultdict(list)
    for node, component in sorted(labelled_nodes):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, reference_components(edges))
    )


def test_linked_cases_match_reference_components(spark, any_snapshot):
    edges = query_duckdb(
        f"""SELECT incident_id, victim_id FROM {NUMBERED_REPORTS}
            SEMI JOIN incident_facts USING (incident_id) SEMI JOIN victims USING (victim_id)""",
        any_snapshot,
    )
    expected = []
    for case in reference_components(
        (("incident", incident_id), ("victim", victim_id))
        for incident_id, victim_id in edges
    ):
        incident_ids = [key for node_type, key in case if node_type == "incident"]
        expected += [
            (key, min(incident_ids), len(incident_ids), len(case) - len(incident_ids))
            for key in incident_ids
        ]
    result_df = linkage.linked_incident_cases(spark, any_snapshot)
    assert result_df.columns == [
        "incident_id",
        "case_id",
        "case_incidents",
        "case_victims",
    ]
    assert collect_rows(result_df) == sorted(expected)


def test_hotspots_match_reference_components(spark, any_snapshot):
    coordinates_sql = ", ".join(
        parse_number(name, "DECIMAL(38,18)") for name in ("latitude", "longitude")
    )
    cells = defaultdict(list)
    for key, *point in query_duckdb(
        f"SELECT location_id, {coordinates_sql} FROM locations", any_snapshot
    ):
        if (
            None not in point
            and any(point)
            and abs(point[0]) <= 90
            and abs(point[1]) <= 180
        ):
            cells[tuple(math.floor(value * 50) for value in point)].append(key)
    dense_cells = {cell: keys for cell, keys in cells.items() if len(keys) >= 3}
    offsets = list(product((-1, 0, 1), repeat=2))
    neighbour_pairs = [
        (cell, (cell[0] + row_offset, cell[1] + col_offset))
        for cell in dense_cells
        for row_offset, col_offset in offsets
    ]

    expected = []
    for hotspot in reference_components(
        pair for pair in neighbour_pairs if pair[1] in dense_cells
    ):
        keys = [key for cell in hotspot for key in dense_cells[cell]]
        expected += [
            (*cell, len(dense_cells[cell]), min(keys), len(keys)) for cell in hotspot
        ]
    result_df = linkage.location_hotspots(spark, any_snapshot)
    assert result_df.columns == [
        "cell_row",
        "cell_col",
        "cell_locations",
        "hotspot_id",
        "hotspot_locations",
    ]
    assert collect_rows(result_df) == sorted(expected)
