"""An exact nearest-neighbour join within a radius, for any number of origins.

A *probe* pairs an origin's position with a candidate cell to search. The search produces *matches*:
individual targets with an ``id`` and ``distance_m``, or whole cells with only a count (``weight``).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from placewright.frames import (
    with_sql_columns,
    join_aggregate,
    flag_duplicates,
    project,
    aggregate_by,
    union_by_name,
)
from placewright.functions.grid import (
    METRES_PER_DEGREE,
    Grid,
    clamp,
    distance_m,
    lat_buffer_degrees,
)
from placewright.operators import cells, descent
from placewright.operators.ordering import EXTENT_AGGREGATES
from placewright.storage import materialise, temporary_tables

_LEVELS_PER_PASS = 2
_NEAREST = "min(IF(id IS NULL, NULL, struct(distance_m, id)))"


def _distance_from_origin(lon: str, lat: str) -> str:
    return distance_m("origin_lon", "origin_lat", lon, lat)


def _farthest_endpoint(value: str, low: str, high: str) -> str:
    return f"IF({value} - {low} > {high} - {value}, {low}, {high})"


# Distances from an origin to the nearest and farthest points of a cell's bounding box, and to one target in it.
_CELL_DISTANCES = {
    "near": _distance_from_origin(
        clamp("origin_lon", "xmin", "xmax"), clamp("origin_lat", "ymin", "ymax")
    ),
    "far": _distance_from_origin(
        _farthest_endpoint("origin_lon", "xmin", "xmax"),
        _farthest_endpoint("origin_lat", "ymin", "ymax"),
    ),
    "attained": _distance_from_origin("xmin", "western_lat"),
}


def _distance_bound(point_fn: Callable[[str, str], tuple[str, str]], sign: int) -> str:
    """Return SQL for a lower (-1) or upper (1) bound on the distance from a partition's origins to a target.

    ``point_fn`` selects the point of the spatial partition to measure from. Each origin scales
    longitudes by its own latitude, so the bound uses the most extreme scale factor.
    """
    lon, lat = point_fn("target_lon", "target_lat")
    cosine = f"greatest(0D, abs(cos(radians(south))) + {sign} * radians(north - south))"
    distance_degrees = f"hypot(({lon} - target_lon) * {cosine}, {lat} - target_lat)"
    return f"{METRES_PER_DEGREE * (1 + sign * 1e-12)}D * {distance_degrees}"


@dataclass(frozen=True)
class NearestJoin:
    """Finds each origin's nearest target with the same ``keys`` within ``radius_m``.

    With ``counting``, it also counts the distinct target ids within that radius.
    """

    keys: tuple[str, ...]
    radius_m: float
    counting: bool = False
    capacity: int = cells.CELL_CAPACITY

    def run(self, origins: DataFrame, targets: DataFrame) -> DataFrame:
        """Add ``target_id``, ``distance_m`` and, if counting, ``n_targets`` to the origins.

        Both inputs need ``lon``, ``lat`` and the join keys; rows with a null in any of these never
        match. Targets also need an ``id``, and ties are broken by the smallest id.
        """
        not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in self._position)
        origins = with_sql_columns(origins, origin_lon="lon", origin_lat="lat")
        targets = targets.filter(not_null_filter).select(*self._position, "id")
        targets = (
            targets.distinct()
            if self.counting
            else aggregate_by(targets, self._position, id="min(id)")
        )
        matches = self._matches(
            origins.filter(not_null_filter).select(*self._origin).distinct(),
            materialise(targets),
        )

        aggregates = {
            "target_id": f"{_NEAREST}.id",
            "distance_m": f"{_NEAREST}.distance_m",
        }
        if self.counting:
            aggregates["n_targets"] = "sum(weight) + count(DISTINCT unweighted_id)"
        nearest = aggregate_by(union_by_name(matches), self._origin, **aggregates)
        result = join_aggregate(origins, nearest, self._origin, "left").drop(
            "origin_lon", "origin_lat"
        )
        return result.fillna({"n_targets": 0}) if self.counting else result

    @property
    def _position(self) -> list[str]:
        return [*self.keys, "lon", "lat"]

    @property
    def _origin(self) -> list[str]:
        return [*self.keys, "origin_lon", "origin_lat"]

    @property
    def _cell(self) -> list[str]:
        return [*self.keys, *cells.CELL_COLUMNS]

    @property
    def _grid(self) -> Grid:
        return Grid(2 * self.radius_m)

    def _in_cells(self, points: DataFrame) -> DataFrame:
        return cells.with_cell_at_depth(cells.with_fine_cell(points, self._grid), 0)

    def _around(self, df: DataFrame, lon: str, lat: str, cosine: str) -> DataFrame:
        return cells.explode_nearby_cells(
            df, self._grid, self.radius_m, cosine, box=(lon, lon, lat, lat)
        )

    def _matches(self, origins: DataFrame, targets: DataFrame) -> Iterator[DataFrame]:
        probes = self._around(
            origins, "origin_lon", "origin_lat", "abs(cos(radians(origin_lat)))"
        )
        targets = with_sql_columns(self._in_cells(targets), repeated="false")
        dense_cells = aggregate_by(targets, self._cell, crowd="count(*)").filter(
            f"crowd > {self.capacity}"
        )
        if not dense_cells.isEmpty():
            if self.counting:
                targets = flag_duplicates(targets.drop("repeated"), [*self.keys, "id"])
            flagged = materialise(
                join_aggregate(targets, dense_cells, self._cell, "left")
            )
            position_keys = [*self._position, *cells.FINE_CELL_COLUMNS]
            positions = aggregate_by(
                flagged.filter("crowd > 0"),
                position_keys,
                id="min(id)",
                weight="count_if(NOT repeated)",
            )
            with temporary_tables(targets.sparkSession) as persist_result:
                matches = [
                    *self._descend(probes, positions),
                    *self._count_once(origins, flagged.filter("repeated")),
                ]
                nearest_exprs = {
                    name: f"{_NEAREST}.{name}" for name in ("id", "distance_m")
                }
                dense_matches = persist_result(
                    aggregate_by(
                        union_by_name(matches),
                        self._origin,
                        **nearest_exprs,
                        weight="sum(weight)",
                    )
                )
            yield dense_matches
            targets = flagged.filter("crowd IS NULL")
        yield with_sql_columns(
            self._compare(probes, targets),
            unweighted_id="IF(repeated, NULL, id)",
            weight="0L",
        )

    def _count_once(
        self, origins: DataFrame, targets: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield weights for ids with multiple positions, which per-cell totals would double-count.

        These ids traverse the origins' spatial partitions instead. If a partition lies entirely within
        the radius of one position, the id counts once for all its origins and the other positions skip it.
        """
        positions = project(
            targets, *self.keys, "id", target_lon="lon", target_lat="lat"
        )
        cosine = f"abs(cos(radians(target_lat))) - radians({lat_buffer_degrees(self.radius_m)})"
        probes = self._around(positions, "target_lon", "target_lat", cosine)
        points = self._in_cells(
            with_sql_columns(origins, lon="origin_lon", lat="origin_lat")
        )
        partition_keys = [*self._cell, "part"]

        def prune_candidates(candidates: DataFrame) -> DataFrame:
            min_distance = _distance_bound(descent.nearest_spot, -1)
            max_distance = _distance_bound(descent.farthest_corner, 1)
            needs_refinement = f"min({max_distance}) OVER (PARTITION BY {', '.join(partition_keys)}, id) > {self.radius_m}D"
            return with_sql_columns(
                candidates.filter(f"{min_distance} <= {self.radius_m}D"),
                undecided=needs_refinement,
            )

        for level in descent.descend(
            points, probes, self._cell, prune_candidates, self.capacity
        ):
            partition_counts = aggregate_by(
                level.reached.filter("NOT undecided"),
                partition_keys,
                weight="count(DISTINCT id)",
            )
            yield join_aggregate(level.points, partition_counts, partition_keys)
            pairs_in_radius = level.pairs.filter(
                f"{_distance_from_origin('target_lon', 'target_lat')} <= {self.radius_m}D"
            )
            yield aggregate_by(
                pairs_in_radius, self._origin, weight="count(DISTINCT id)"
            )

    def _compare(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        pairs = probes.select(*self._origin, *cells.CELL_COLUMNS).join(
            targets, self._cell
        )
        return with_sql_columns(
            pairs, distance_m=_distance_from_origin("lon", "lat")
        ).filter(f"distance_m <= {self.radius_m}D")

    def _descend(self, probes: DataFrame, positions: DataFrame) -> Iterator[DataFrame]:
        """Search distinct positions, each with an id count (``weight``), in progressively finer cells."""
        for depth in range(0, cells.MAX_DEPTH + 1, _LEVELS_PER_PASS):
            cell_positions = cells.with_cell_at_depth(positions, depth)
            boxes = aggregate_by(
                cell_positions,
                self._cell,
                crowded=(
                    f"count(*) > {self.capacity}"
                    if depth < cells.MAX_DEPTH
                    else "false"
                ),
                weight="sum(weight)",
                western_lat="min_by(lat, lon)",
                **EXTENT_AGGREGATES,
            )
            boxes = materialise(boxes)
            candidates = materialise(self._assess(probes, boxes))
            yield candidates.filter("NOT is_open").select(*self._origin, "weight")
            yield self._compare(
                candidates.filter("is_open AND NOT crowded"), cell_positions
            )

            unresolved = candidates.filter("is_open AND crowded").select(
                *self._origin, *cells.CELL_COLUMNS
            )
            if unresolved.isEmpty():
                return
            probes = cells.subdivide_cells(
                unresolved, cells.CELL_COLUMNS, _LEVELS_PER_PASS
            )
            positions = materialise(
                cell_positions.join(boxes.filter("crowded"), self._cell, "semi")
            )

    def _assess(self, probes: DataFrame, boxes: DataFrame) -> DataFrame:
        """Prune probes by distance and set ``is_open`` on those whose cell needs refinement.

        A cell is open if it may contain the nearest target or, when counting, if it straddles the
        radius. When counting, any other remaining cell is fully inside and contributes its weight.
        """
        distances = with_sql_columns(probes.join(boxes, self._cell), **_CELL_DISTANCES)
        is_open = f"near <= min(attained) OVER (PARTITION BY {', '.join(self._origin)})"
        candidates = project(
            distances.filter(f"near <= {self.radius_m}D"),
            *self._origin,
            *cells.CELL_COLUMNS,
            "weight",
            "crowded",
            is_open=(
                f"{is_open} OR far > {self.radius_m}D" if self.counting else is_open
            ),
        )
        return candidates if self.counting else candidates.filter("is_open")
