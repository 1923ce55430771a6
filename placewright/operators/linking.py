"""Build a sparse edge set with the same connected components as a full radius self-join.

Grid cells are small enough that all points in a cell are within the radius of each other, so each
point links only to its cell's minimum id. A single pair of points within the radius is then enough
to connect two cells, ``a`` and ``b``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from placewright.frames import with_sql_columns, project, aggregate_by, union_by_name
from placewright.functions.grid import EARTH_RADIUS_M, Grid, distance_m
from placewright.functions.text import named_struct
from placewright.operators import cells
from placewright.operators.ordering import EXTENT_AGGREGATES
from placewright.storage import materialise, temporary_tables

_CELL_PAIR_COLUMNS = ["a_x", "a_y", "b_x", "b_y"]


def _distance(a: str, b: str) -> str:
    return distance_m(
        f"{a}.lon", f"{a}.lat", f"{b}.lon", f"{b}.lat", f"({a}.lat + {b}.lat) / 2"
    )


def _min_box_distance() -> str:
    """Return SQL for a lower bound on the distance between points in cells ``a`` and ``b``."""
    mid_lat = "(a.ymin + a.ymax + b.ymin + b.ymax) / 4"
    lat_margin = "(a.ymax - a.ymin + b.ymax - b.ymin) / 4"
    cosine = f"greatest(abs(cos(radians({mid_lat}))) - radians({lat_margin}), 0D)"
    dx, dy = (
        f"greatest(a.{axis}min - b.{axis}max, b.{axis}min - a.{axis}max, 0D)"
        for axis in "xy"
    )
    return f"({EARTH_RADIUS_M * (1 - 1e-12)}D * radians(hypot({dx} * {cosine}, {dy})))"


@dataclass(frozen=True)
class RadiusLinker:
    """Links points with the same ``keys`` within ``radius_m``, measured at their mean latitude."""

    keys: tuple[str, ...]
    radius_m: float
    capacity: int = cells.CELL_CAPACITY

    def run(self, points: DataFrame) -> DataFrame:
        """Return edges (keys, ``source``, ``target``) between points with ``id``, ``lon`` and ``lat``."""
        with temporary_tables(points.sparkSession) as persist_result:
            return persist_result(self._links(points))

    def _links(self, points: DataFrame) -> DataFrame:
        grid = Grid(self.radius_m / 1.5)
        points = cells.with_fine_cell(points, grid)
        summaries = self._summaries(points, 0)
        colocated_points = cells.with_cell_at_depth(points, 0).join(
            summaries.filter("content.n > 1"), self._cell
        )
        intra_cell_edges = project(
            colocated_points, *self.keys, source="id", target="content.first.id"
        )

        positions = aggregate_by(
            points, [*self.keys, "lon", "lat", *cells.FINE_CELL_COLUMNS], id="min(id)"
        )
        inter_cell_edges = self._links_between(
            self._neighbours(summaries, grid), positions
        )
        return union_by_name([intra_cell_edges, *inter_cell_edges]).filter(
            "source != target"
        )

    @property
    def _cell(self) -> list[str]:
        return [*self.keys, *cells.CELL_COLUMNS]

    def _summaries(self, points: DataFrame, depth: int) -> DataFrame:
        """Summarise each cell as ``content``: its point count, minimum-id point and bounding box."""
        content = named_struct(
            n="count(*)", first="min(struct(id, lon, lat))", **EXTENT_AGGREGATES
        )
        return materialise(
            aggregate_by(
                cells.with_cell_at_depth(points, depth), self._cell, content=content
            )
        )

    def _neighbours(self, summaries: DataFrame, grid: Grid) -> DataFrame:
        """Return each pair of nearby cells once, with its candidate edge."""
        probes = cells.explode_nearby_cells(
            project(summaries, *self.keys, a="content", a_x="cell_x", a_y="cell_y"),
            grid,
            self.radius_m,
            cosine=grid.cosine("a_y", -1.5),
            box=[f"a.{side}" for side in EXTENT_AGGREGATES],
        )
        forward_probes = probes.filter(
            "cell_y > a_y OR (cell_y = a_y AND cell_x > a_x)"
        )
        return with_sql_columns(
            forward_probes.join(summaries, self._cell),
            b="content",
            b_x="cell_x",
            b_y="cell_y",
            source="a.first.id",
            target="content.first.id",
        )

    def _with_contents(self, pairs: DataFrame, contents: DataFrame) -> DataFrame:
        for side in "ab":
            cell_aliases = {f"{side}_x": "cell_x", f"{side}_y": "cell_y"}
            pairs = pairs.join(
                project(contents, *self.keys, **cell_aliases, **{side: "content"}),
                [*self.keys, *cell_aliases],
            )
        return pairs

    def _links_between(
        self, pairs: DataFrame, positions: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield edges for cell pairs that have at least one pair of positions within the radius.

        Most pairs are resolved by their bounding boxes or minimum-id points. Of the rest, small pairs
        are compared point by point, and large pairs are subdivided into pairs of quadrants.
        """
        edge_columns = [*self.keys, "source", "target"]
        radius = f"{self.radius_m}D"
        for depth in range(cells.MAX_DEPTH + 1):
            pairs = project(
                pairs.filter(f"{_min_box_distance()} <= {radius}"),
                *edge_columns,
                *_CELL_PAIR_COLUMNS,
                linked=f"{_distance('a.first', 'b.first')} <= {radius}",
                small=(
                    f"double(a.n) * b.n <= {self.capacity**2}"
                    if depth < cells.MAX_DEPTH
                    else "true"
                ),
            )
            pairs = materialise(pairs)
            linked = pairs.filter("linked").select(*edge_columns)
            yield linked

            # After subdivision, many cell pairs map to the same edge, and one match confirms it.
            unresolved = (
                pairs.join(linked.distinct(), edge_columns, "anti")
                if depth
                else pairs.filter("NOT linked")
            )
            cell_positions = cells.with_cell_at_depth(positions, depth)
            point_pairs = self._with_contents(
                unresolved.filter("small"),
                with_sql_columns(cell_positions, content="struct(lon, lat)"),
            )
            yield point_pairs.filter(f"{_distance('a', 'b')} <= {radius}").select(
                *edge_columns
            ).distinct()

            large_pairs = unresolved.filter("NOT small").select(
                *edge_columns, *_CELL_PAIR_COLUMNS
            )
            if large_pairs.isEmpty():
                return
            active_cells = union_by_name(
                project(large_pairs, *self.keys, cell_x=f"{s}_x", cell_y=f"{s}_y")
                for s in "ab"
            )
            positions = materialise(
                cell_positions.join(active_cells, self._cell, "semi")
            )
            child_pairs = cells.subdivide_cells(large_pairs, _CELL_PAIR_COLUMNS, 1)
            pairs = self._with_contents(
                child_pairs, self._summaries(positions, depth + 1)
            )
