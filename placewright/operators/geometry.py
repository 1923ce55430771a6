"""Validation, repair and measurement of the geometries in a feature table."""

from pyspark.sql import DataFrame

from placewright.frames import (
    with_sql_columns,
    add_optimiser_barrier,
    project,
    expand_struct,
)
from placewright.functions import shapes, topology
from placewright.functions.text import case_when, named_struct


def with_geometry_status(features: DataFrame) -> DataFrame:
    """Add ``geometry_status``: missing, malformed, invalid or valid.

    Structure is checked in the JVM. Only the coordinates of well-formed areas are passed to the
    Arrow UDF that checks for self-intersections and ring nesting.
    """
    structure_checked = expand_struct(
        features, named_struct(well_formed=shapes.IS_WELL_FORMED)
    )
    has_valid_topology = topology.is_valid(
        "IF(is_area AND well_formed, coordinates, array())"
    )
    status = case_when(
        ("NOT has_geometry", "'missing'"),
        ("NOT well_formed", "'malformed'"),
        ("NOT sound", "'invalid'"),
        otherwise="'valid'",
    )
    topology_checked = structure_checked.withColumn("sound", has_valid_topology)
    return expand_struct(
        topology_checked,
        named_struct(geometry_status=status),
        replacing=["well_formed", "sound"],
    )


def with_repaired_footprints(features: DataFrame) -> DataFrame:
    """Repair invalid areas by replacing their coordinates with their interior under the even-odd rule.

    Requires ``geometry_status``. Adds ``repaired``, true where that interior has non-zero area.
    """
    needs_repair = (
        f"is_area AND geometry_status != 'valid' AND {shapes.HAS_FINITE_POSITIONS}"
    )
    flagged = expand_struct(features, named_struct(broken=needs_repair))
    repaired = flagged.withColumn(
        "mended", topology.repaired("IF(broken, coordinates, array())")
    )
    return project(
        add_optimiser_barrier(repaired, "mended"),
        "* EXCEPT (coordinates, broken, mended)",
        repaired="size(mended) > 0",
        coordinates="IF(size(mended) > 0, mended, coordinates)",
    )


def with_point_and_area(features: DataFrame) -> DataFrame:
    """Add each valid geometry's representative point (``lon``, ``lat``), and ``area_m2`` for areas."""
    with_area = with_sql_columns(
        features, area_m2=f"IF(is_area, {shapes.ROUNDED_AREA_M2}, NULL)"
    )
    return expand_struct(with_area, shapes.REPRESENTATIVE_POINT)
