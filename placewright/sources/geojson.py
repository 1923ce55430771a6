"""Parse features from newline-delimited GeoJSON.

Every feature table has these columns, regardless of its source:

- ``id`` (``osm:node/1``), ``osm_type``, ``version`` and ``edited`` (epoch seconds), all nullable;
- ``tags``, a non-null map with no null values;
- ``has_geometry``, ``geometry_type``, ``is_area`` and ``coordinates``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from placewright import schemas
from placewright.frames import project, expand_struct
from placewright.functions.shapes import AREA_TYPES
from placewright.functions.tags import tags_from_properties
from placewright.functions.text import (
    bind,
    case_when,
    coalesce,
    is_in,
    quote,
    named_struct,
    try_parse_integer,
)

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_SENTINEL_KEY = f"key_{uuid.uuid4().hex}"
_GEOMETRY_TYPES_BY_DEPTH = {
    1: ["Point"],
    2: ["LineString"],
    3: ["MultiLineString", "Polygon"],
    4: ["MultiPolygon"],
}

# Fast path for the prefix exporters write for points. Most lines match and skip a second JSON parse.
_SIMPLE_POINT_PATTERN = r'\A\{"type":"Feature","geometry":\{"type":"Point","coordinates":\[([-\d.]+,[-\d.]+)\]\z'

# Resumes at the previous match and skips strings and punctuation to find the next number after a colon.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*[-\d]))*+:\s*)([-+.\deE]+)'
)


def read_text_lines(spark: SparkSession, path: str, region: str) -> DataFrame:
    """Read one region's export from text files into ``line_id``, ``region`` and ``line`` columns."""
    return project(
        spark.read.text(path),
        line_id="monotonically_increasing_id()",
        region=quote(region),
        line="value",
    )


def repartition_lines(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition lines by ``line_id``, or keep the input partitioning if ``num_partitions`` is 0.

    Parsing costs far more than reading, so the shuffle is worthwhile for non-splittable input.
    """
    return lines.repartition(num_partitions, "line_id") if num_partitions else lines


def _parse_with_envelope(fields_ddl: str) -> str:
    """Build SQL to parse ``text`` inside a JSON envelope, since Spark ignores trailing content.

    The envelope holds an array of the text followed by a random sentinel that the input cannot forge.
    """
    envelope = (
        f"""concat('{{"{_SENTINEL_KEY}":[', text, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
    )
    schema = f"{_SENTINEL_KEY} array<struct<{fields_ddl}, {_SENTINEL_KEY}:boolean>>, fault string"
    return f"from_json({envelope}, '{schema}', map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'fault'))"


def _envelope_item(parsed: str, index: int = 0) -> str:
    return f"get({parsed}.{_SENTINEL_KEY}, {index})"


def _is_single_object(parsed: str) -> str:
    return f"({parsed}.fault IS NULL AND {_envelope_item(parsed, 1)}.{_SENTINEL_KEY} AND {_envelope_item(parsed)} IS NOT NULL)"


def _preserve_number_literals(properties: str) -> str:
    """Build SQL to reparse a line with numbers quoted when Spark would reformat them (12.50, -0, 1e400)."""
    maybe_reformatted = (
        "v < ':' AND (contains(v, '.') OR v = '0' OR contains(v, 'Infinity'))"
    )
    has_affected_literal = r"""text RLIKE r'"\s*:\s*(-0|-?\d+[.eE])'"""
    needs_reparse = f"exists(map_values({properties}), v -> {maybe_reformatted}) AND {has_affected_literal}"
    quoted_json = f"""regexp_replace(text, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    reparsed = f"from_json({quoted_json}, 'properties {schemas.TAGS}').properties"
    merged = f"map_zip_with({properties}, {reparsed}, (k, a, b) -> IF(left(a, 1) IN ('[', '{{'), a, b))"
    return f"IF({needs_reparse}, {merged}, {properties})"


def _parsed_line_expr() -> str:
    """Build SQL for a struct of the first-pass fields of ``text``: everything except the coordinates."""
    fields = named_struct(
        status=case_when(
            ("feature IS NOT NULL", "'feature'"),
            (r"text RLIKE r'(?U)\A\s*\z'", "'blank'"),
            otherwise="'malformed'",
        ),
        tags=tags_from_properties("given"),
        geometry_type="feature.geometry.type",
        has_geometry=f"feature.geometry IS NOT NULL OR {_envelope_item('untyped')}.geometry IS NOT NULL",
        **{
            f"osm_{key}": f"given['@{key}']"
            for key in ("type", "id", "version", "timestamp")
        },
    )
    is_feature = f"{_is_single_object('typed')} OR {_is_single_object('untyped')}"
    return bind(
        fields,
        typed=_parse_with_envelope(
            f"geometry:struct<type:string>, properties:{schemas.TAGS}"
        ),
        # Reparse with a string schema to distinguish a field type mismatch from malformed JSON.
        untyped=f"IF(typed.fault IS NOT NULL, {_parse_with_envelope('geometry:string')}, NULL)",
        feature=f"IF({is_feature}, {_envelope_item('typed')}, NULL)",
        given=_preserve_number_literals("feature.properties"),
    )


def _coordinates_expr() -> str:
    """Build SQL for coordinates, parsed only if used. Null if their nesting does not match the geometry type."""
    position = f"split(regexp_extract(substring_index(text, '}}', 1), r'{_SIMPLE_POINT_PATTERN}'), ',')"
    simple_point = bind(
        "IF(size(xy) = 2, array(array(array(CAST(xy AS array<double>)))), NULL)",
        xy=position,
    )
    branches = []
    for depth, geometry_types in _GEOMETRY_TYPES_BY_DEPTH.items():
        schema = f"geometry struct<coordinates:{'array<' * depth}double{'>' * depth}>"
        parsed = f"from_json(text, '{schema}', map({_STRICT_JSON_OPTIONS})).geometry.coordinates"
        nested = "array(" * (4 - depth) + parsed + ")" * (4 - depth)
        if "Point" in geometry_types:
            nested = coalesce(simple_point, nested)
        branches.append((is_in("geometry_type", geometry_types), nested))
    return case_when(*branches)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the feature columns and a ``status``: feature, blank or malformed.

    A line is a feature if it is exactly one JSON object after record separators are removed.
    Other lines have no tags or geometry type. All other columns are passed through.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    text_df = project(
        lines,
        *passthrough_cols,
        text="IF(contains(line, char(30)), replace(line, char(30), ''), line)",
    )
    return project(
        expand_struct(text_df, _parsed_line_expr()),
        *passthrough_cols,
        "status",
        "osm_type",
        "tags",
        "has_geometry",
        "geometry_type",
        id="concat('osm:', osm_type, '/', osm_id)",
        version=try_parse_integer("osm_version", "int"),
        edited=try_parse_integer("osm_timestamp", "bigint"),
        is_area=is_in("geometry_type", AREA_TYPES),
        coordinates=_coordinates_expr(),
    )


def parse_features(lines: DataFrame) -> DataFrame:
    """Parse lines into a feature table, dropping blank and malformed lines."""
    return parse_lines(lines).filter("status = 'feature'").drop("status")
