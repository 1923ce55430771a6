"""Hierarchical grid cells that keep distance joins near-linear on spatially skewed data.

Candidate pairs come from an equi-join on cells. That join is quadratic within a dense cell, so dense
cells are summarised by their bounding box. The box is usually enough to evaluate the distance
predicate; otherwise the cell is subdivided and the check is repeated on its child cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from placewright.frames import with_sql_columns
from placewright.functions.grid import Grid, lat_buffer_degrees, lon_buffer_degrees

CELL_COLUMNS = ["cell_x", "cell_y"]
FINE_CELL_COLUMNS = ["fine_x", "fine_y"]

# Maximum number of points in a cell for pairwise comparison.
CELL_CAPACITY = 64

# Maximum subdivision depth. Each level halves both axes, down to a billionth of the side length.
MAX_DEPTH = 30


def with_fine_cell(points: DataFrame, grid: Grid) -> DataFrame:
    """Add ``FINE_CELL_COLUMNS``: each point's cell at ``MAX_DEPTH``."""
    fine_x = grid.cell_x("lon", grid.cell_y("lat"), MAX_DEPTH)
    return with_sql_columns(points, fine_x=fine_x, fine_y=grid.cell_y("lat", MAX_DEPTH))


def with_cell_at_depth(points: DataFrame, depth: int) -> DataFrame:
    """Set ``CELL_COLUMNS`` to each point's cell at ``depth``. Requires ``FINE_CELL_COLUMNS``."""
    shift = MAX_DEPTH - depth
    return with_sql_columns(
        points,
        cell_x=f"shiftright(fine_x, {shift})",
        cell_y=f"shiftright(fine_y, {shift})",
    )


def explode_nearby_cells(
    df: DataFrame, grid: Grid, radius_m: float, cosine: str, box: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per cell within ``radius_m`` of its ``box`` (xmin, xmax, ymin, ymax).

    ``cosine`` is a lower bound on the longitude scale factor used in the distance calculation.
    """
    xmin, xmax, ymin, ymax = box
    dx = lon_buffer_degrees(radius_m, cosine)
    dy = lat_buffer_degrees(radius_m)
    south = grid.cell_y(f"{ymin} - {dy}")
    north = grid.cell_y(f"{ymax} + {dy}")
    west = grid.cell_x(f"{xmin} - {dx}", "cell_y")
    east = grid.cell_x(f"{xmax} + {dx}", "cell_y")
    lat_bands = with_sql_columns(df, cell_y=f"explode(sequence({south}, {north}))")
    return with_sql_columns(lat_bands, cell_x=f"explode(sequence({west}, {east}))")


def subdivide_cells(
    df: DataFrame, cell_columns: Sequence[str], levels: int
) -> DataFrame:
    """Explode each row into one row per descendant cell ``levels`` deeper."""
    for name in cell_columns:
        first_child = f"shiftleft({name}, {levels})"
        df = with_sql_columns(
            df,
            **{
                name: f"explode(sequence({first_child}, {first_child} + {2**levels - 1}))"
            },
        )
    return df
