"""Partition an oversized extract into longitude zones whose outputs are merged later."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from placewright.extract import Extract
from placewright.frames import with_sql_columns, project, aggregate_by, union_by_name
from placewright.functions.text import quote_all
from placewright.operators.assembly import (
    IS_AREA_RELATION,
    IS_LOCATED,
    MEMBER_WAYS,
    join_nodes,
    node_positions,
)
from placewright.operators.relations import IS_SITE
from placewright.storage import materialise


@dataclass(frozen=True)
class Zones:
    """Named longitude ranges, west to east. Western bounds are inclusive; the outer zones are open-ended."""

    names: tuple[str, ...] = ("west", "central", "east")
    cuts: tuple[float, ...] = (-100.0, -85.0)

    def __post_init__(self):
        if len(self.names) != len(self.cuts) + 1 or list(self.cuts) != sorted(
            self.cuts
        ):
            raise ValueError("zones need ascending cuts and one more name than cuts")

    def number(self, lon: str = "lon") -> str:
        """Return a SQL expression for the index of the zone containing ``lon``."""
        return " + ".join(
            ["0", *(f"int({lon} >= {boundary}D)" for boundary in self.cuts)]
        )

    def name(self, index: str) -> str:
        """Return a SQL expression for the name of the zone at ``index``."""
        return f"array({quote_all(self.names)})[{index}]"

    def owner(self, lon: str = "lon") -> str:
        """Return a SQL expression for the name of the zone containing ``lon``."""
        return self.name(self.number(lon))


def split_into_zones(extract: Extract, zones: Zones) -> Extract:
    """Add ``zone`` to the extract's scope, replicating elements so each zone compiles independently.

    A geometry's representative point can fall anywhere in its longitude range, so the whole geometry
    is copied to every zone in that range. Site relations are copied to the zones of their members.
    """
    scope = extract.scope
    node_keys, way_keys, relation_keys = (
        [*scope, f"{osm_type}_id"] for osm_type in extract.tables()
    )
    span_aggs = {"west": "min(west)", "east": "max(east)"}

    def explode_zones(spans: DataFrame) -> DataFrame:
        return spans.selectExpr(
            "* EXCEPT (west, east)", "explode(sequence(west, east)) AS zone"
        )

    # Treat site member nodes as single-vertex ways so that one join locates both.
    members = extract.relations.filter(IS_SITE).selectExpr(
        *relation_keys, "inline(members)"
    )
    vertices = [
        project(
            extract.ways, *scope, type="'way'", ref="way_id", node_id="explode(refs)"
        ),
        project(members.filter("type = 'node'"), *scope, "type", "ref", node_id="ref"),
    ]
    vertex_zones = join_nodes(
        union_by_name(vertices),
        project(node_positions(extract), *node_keys, zone=zones.number()),
        scope,
    )
    spans = materialise(
        aggregate_by(
            vertex_zones, [*scope, "type", "ref"], west="min(zone)", east="max(zone)"
        )
    )
    way_spans = project(
        spans.filter("type = 'way'"), *scope, "west", "east", way_id="ref"
    )

    areas = extract.relations.filter(IS_AREA_RELATION)
    area_ways = areas.selectExpr(*relation_keys, f"explode({MEMBER_WAYS}) AS way_id")
    area_zones = explode_zones(
        aggregate_by(area_ways.join(way_spans, way_keys), relation_keys, **span_aggs)
    )
    area_way_zones = area_ways.join(area_zones, relation_keys).drop("relation_id")
    way_zones = aggregate_by(
        union_by_name([explode_zones(way_spans), area_way_zones]),
        way_keys,
        zones="collect_set(zone)",
    )
    ways = extract.ways.join(materialise(way_zones), way_keys)

    # Only the few multi-zone ways need their nodes replicated to other zones.
    cross_zone_nodes = ways.filter("size(zones) > 1").selectExpr(
        *scope, "explode(refs) AS node_id", "explode(zones) AS zone"
    )
    replica_zones = materialise(
        aggregate_by(cross_zone_nodes, node_keys, zones="collect_set(zone)")
    )
    node_zone_expr = (
        f"explode(array_union(array({zones.number()}), coalesce(zones, array())))"
    )
    nodes = with_sql_columns(
        extract.nodes.filter(IS_LOCATED).join(replica_zones, node_keys, "left"),
        zone=node_zone_expr,
    ).drop("zones")
    ways = with_sql_columns(ways, zone="explode(zones)").drop("zones")

    element_zones = union_by_name(
        [
            explode_zones(spans),
            project(area_zones, *scope, "zone", type="'relation'", ref="relation_id"),
        ]
    )
    site_zones = members.join(element_zones, [*scope, "type", "ref"]).select(
        *relation_keys, "zone"
    )
    relations = extract.relations.join(
        union_by_name([area_zones, site_zones]).distinct(), relation_keys
    )

    zoned_extract = Extract(nodes, ways, relations, (*scope, "zone"))
    return zoned_extract.transform(
        lambda df: with_sql_columns(df, zone=zones.name("zone"))
    )
