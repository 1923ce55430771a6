"""Bulk spatial queries using recursive grid subdivision and bounding-box pruning.

The points for each key are split into a grid of subcells over their own extent. A *probe*, such as
a polygon or a search centre, is tested against each subcell's bounding box instead of its points.
It descends only where that test is inconclusive, and is joined to individual points only in
sparse subcells.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from placewright.frames import with_sql_columns, join_aggregate, project, aggregate_by
from placewright.functions.grid import clamp
from placewright.operators.cells import CELL_CAPACITY
from placewright.storage import materialise

_SPLITS_PER_AXIS = 8
_BBOX_AGGREGATES = {
    "west": "min(lon)",
    "east": "max(lon)",
    "south": "min(lat)",
    "north": "max(lat)",
}


class TraversalLevel(NamedTuple):
    """The output of one level of the traversal.

    ``points`` has the points with their subcell id (``part``), ``reached`` the probe-subcell pairs
    left after pruning, and ``pairs`` the probe-point pairs that still need an exact test.
    """

    points: DataFrame
    reached: DataFrame
    pairs: DataFrame


def nearest_spot(lon: str, lat: str) -> tuple[str, str]:
    """Return SQL for the point in a subcell's bounding box that is nearest to a position."""
    return clamp(lon, "west", "east"), clamp(lat, "south", "north")


def farthest_corner(lon: str, lat: str) -> tuple[str, str]:
    """Return SQL for the corner of a subcell's bounding box that is farthest from a position."""
    return (
        f"IF({lon} - west > east - {lon}, west, east)",
        f"IF({lat} - south > north - {lat}, south, north)",
    )


def _bucket_index(value: str, low: str, high: str) -> str:
    """Return SQL for a value's bucket. Distinct bounds never share one, so every split makes progress."""
    fraction = (
        f"coalesce(try_divide({value} / 2 - {low} / 2, {high} / 2 - {low} / 2), 0)"
    )
    return f"least({_SPLITS_PER_AXIS - 1}, int({_SPLITS_PER_AXIS} * IF({value} = {high}, 1, {fraction})))"


def descend(
    points: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    prune: Callable[[DataFrame], DataFrame],
    capacity: int = CELL_CAPACITY,
    **aggregates: str,
) -> Iterator[TraversalLevel]:
    """Subdivide the points (``lon``, ``lat``) level by level, joining probes to subcells on ``keys``.

    ``prune`` receives probes joined to subcells, which have ``west``, ``east``, ``south``, ``north``
    and the ``aggregates`` of their points. It must drop irrelevant rows and add ``undecided``.
    """
    subcell_keys = [*keys, "part"]
    points = with_sql_columns(points, part="''")
    probes = with_sql_columns(probes, part="''")
    boxes = aggregate_by(points, subcell_keys, **_BBOX_AGGREGATES)
    while not probes.isEmpty():
        child_id = f"concat(part, {_bucket_index('lon', 'west', 'east')}, {_bucket_index('lat', 'south', 'north')})"
        points = materialise(
            with_sql_columns(
                join_aggregate(points, boxes, subcell_keys), part=child_id
            ).drop(*_BBOX_AGGREGATES)
        )
        is_dense = (
            f"count(*) > {capacity} AND (min(lon) < max(lon) OR min(lat) < max(lat))"
        )
        subcells = aggregate_by(
            points, subcell_keys, crowded=is_dense, **_BBOX_AGGREGATES, **aggregates
        )
        subcells = with_sql_columns(subcells, parent="left(part, length(part) - 2)")
        candidates = materialise(
            prune(
                project(probes, "* EXCEPT (part)", parent="part").join(
                    subcells, [*keys, "parent"]
                )
            )
        )

        sparse = candidates.filter("undecided AND NOT crowded").select(*probes.columns)
        yield TraversalLevel(points, candidates, sparse.join(points, subcell_keys))
        dense = candidates.filter("undecided AND crowded")
        probes = dense.select(*probes.columns)
        boxes = dense.select(*subcell_keys, *_BBOX_AGGREGATES).distinct()
