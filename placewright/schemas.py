"""Fixed schemas of the inputs and of the published place table, as Spark DDL."""

TAGS = "map<string,string>"
MEMBERS = "array<struct<type:string,ref:bigint,role:string>>"

# All geometries use GeoJSON MultiPolygon nesting: parts, rings, positions, coordinate values.
# Line geometries store their lines as the "rings" of one part; a point is a ring with one position.
COORDINATES = "array<array<array<array<double>>>>"

NAME_RULES = (
    "array<struct<variant:string,language:string,"
    "perspectives:struct<mode:string,countries:array<string>>,"
    "value:string,between:array<double>,side:string>>"
)
NAMES = f"struct<primary:string,common:{TAGS},rules:{NAME_RULES}>"
ADDRESSES = "array<struct<freeform:string,locality:string,postcode:string,region:string,country:string>>"
SOURCES = (
    "array<struct<property:string,dataset:string,license:string,record_id:string,"
    "update_time:string,confidence:double>>"
)

# Columns defined by the Overture Places schema, in schema order.
CORE_PLACE_TYPES = {
    "id": "string",
    "geometry": "binary",
    "categories": "struct<primary:string,alternate:array<string>>",
    "confidence": "double",
    "websites": "array<string>",
    "emails": "array<string>",
    "socials": "array<string>",
    "phones": "array<string>",
    "brand": f"struct<wikidata:string,names:{NAMES}>",
    "addresses": ADDRESSES,
    "names": NAMES,
    "sources": SOURCES,
    "operating_status": "string",
    "basic_category": "string",
    "taxonomy": "struct<primary:string,hierarchy:array<string>,alternates:array<string>>",
    "version": "int",
    "bbox": "struct<xmin:double,xmax:double,ymin:double,ymax:double>",
}

# The 39 published columns: the core schema, its partition constants, and the OpenStreetMap extensions.
PLACE_TYPES = {
    **CORE_PLACE_TYPES,
    "filename": "string",
    "theme": "string",
    "type": "string",
    "ref": "string",
    "opening_hours": "string",
    "cuisine": "string",
    "wheelchair": "string",
    "payment_methods": "array<string>",
    "level": "string",
    "ele": "string",
    "operator": "string",
    "delivery": "string",
    "takeaway": "string",
    "area_m2": "bigint",
    "lifecycle_state": "string",
    "navigation_relevant": "boolean",
    "tags": TAGS,
    "parent_osm_id": "string",
    "parent_feature_kind": "string",
    "relation_id": "string",
    "member_role": "string",
    "access_type": "string",
}

LANDMARK_TYPES = {
    "continent": "string",
    "country_code": "string",
    "osm_id": "bigint",
    "osm_type": "string",
    "feature_class": "string",
    "geom": "binary",
    "footprint": "binary",
    "tags": "string",
}

# Unified schema for nodes, ways and relations. Columns that do not apply to a type are null.
ELEMENT_TYPES = {
    "element_type": "string",
    "element_id": "bigint",
    "version": "int",
    "edited_at": "timestamp_ntz",
    "tags": TAGS,
    "lon": "double",
    "lat": "double",
    "refs": "array<bigint>",
    "members": MEMBERS,
}

TEXT_LINES = "line_id bigint, region string, line string"
CATEGORY_RULES = "category string, tag_expr string"
CATEGORY_PATHS = "category string, path string"
REGIONS = "region string, country_code string, continent string, border string"


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
