"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd

from skyledger.catalog import with_shared_views
from tests.comparison import run_sql


def view(folder: str, query: str) -> pd.DataFrame:
    """Run a query against the dataset's tables and the shared SQL views."""
    return run_sql(with_shared_views(query), folder).to_pandas()


def great_circle_km(a: dict, b: dict) -> float:
    """Return the haversine distance in kilometres between two station rows."""
    lat_a = math.radians(a["latitude"])
    lat_b = math.radians(b["latitude"])
    lon_term = math.sin(math.radians(b["longitude"] - a["longitude"]) / 2) ** 2
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * lon_term
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Find connected components using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        components.append(component)
    return components
