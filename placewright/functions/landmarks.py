"""SQL expressions over ``tags`` that identify the major landmarks a geocoder should rank first."""

from placewright import vocabulary
from placewright.functions.tags import (
    has_any_tag,
    lacks_tags,
    prefixed,
    tag,
    tag_is,
    matches_any_tag,
)
from placewright.functions.text import (
    all_of,
    any_of,
    case_when,
    coalesce,
    quote,
    quote_all,
)

# The landmark classes in order of precedence, each with its defining tag.
CLASS_TAGS = {
    "airport": ("aeroway", "aerodrome"),
    "station": ("railway", "station"),
    "hospital": ("amenity", "hospital"),
    "university": ("amenity", "university"),
    "museum": ("tourism", "museum"),
    "zoo": ("tourism", "zoo"),
    "aquarium": ("tourism", "aquarium"),
    "theme_park": ("tourism", "theme_park"),
    "stadium": ("leisure", "stadium"),
    "castle": ("historic", "castle"),
    "monument": ("historic", "monument"),
    "mall": ("shop", "mall"),
    "theatre": ("amenity", "theatre"),
}

# Per-class exclusion rules for features such as airstrips, metro stops, hospital wards and dormitories.
_EXCLUSIONS = {
    "airport": any_of(
        lacks_tags("iata", "icao"), tag_is("aerodrome:type", "glider", "ultralight")
    ),
    "station": any_of(
        tag_is("station", "subway", "light_rail"),
        tag_is("service", "yard", "siding", "spur", "crossover"),
        tag_is("usage", "freight"),
    ),
    "hospital": any_of(
        has_any_tag("hospital:unit"), tag_is("building", "chapel", "garage", "parking")
    ),
    "university": tag_is("building", "dormitory", "residential"),
}

_DEFUNCT_PHASES = ("disused", "abandoned", "demolished", "razed", "removed")
_FUTURE_PHASES = ("construction", "proposed", "planned")
_NAME_KEYS = ("name", "official_name", "short_name", "int_name", "brand")

FEATURE_CLASS = case_when(
    *(
        (
            all_of(tag_is(*class_tag), f"NOT {_EXCLUSIONS.get(name, 'false')}"),
            quote(name),
        )
        for name, class_tag in CLASS_TAGS.items()
    )
)

IS_INACTIVE = any_of(
    has_any_tag(*_DEFUNCT_PHASES, "end_date"),
    tag_is("operational_status", "closed", "out_of_service"),
    has_any_tag(
        *prefixed(
            _DEFUNCT_PHASES + _FUTURE_PHASES,
            (*vocabulary.LANDMARK_TYPE_KEYS, "building"),
        )
    ),
)
IS_NAMELESS = (
    "(NOT exists(map_keys(tags),"
    f" k -> (k IN ({quote_all(_NAME_KEYS)}) OR startswith(k, 'name:')) AND tags[k] != ''))"
)
# The first non-empty name in _NAME_KEYS order, falling back to the ``name:*`` tag whose key sorts first.
ANY_NAME = coalesce(
    *(f"nullif({tag(key)}, '')" for key in _NAME_KEYS),
    "array_min(map_entries(map_filter(tags, (k, v) -> startswith(k, 'name:') AND v != ''))).value",
)
IS_SUBUNIT = matches_any_tag(
    dict.fromkeys(vocabulary.LANDMARK_TYPE_KEYS, vocabulary.LANDMARK_SUBUNITS)
)
PASSES_FILTERS = f"(NOT {any_of(IS_INACTIVE, IS_NAMELESS, IS_SUBUNIT)})"
IS_LANDMARK = all_of(f"{FEATURE_CLASS} IS NOT NULL", PASSES_FILTERS)

# The tags that a geocoder needs, sorted by key.
GEOCODER_TAGS = (
    "map_from_entries(sort_array(map_entries(map_filter(tags,"
    f" (k, v) -> k IN ({quote_all(vocabulary.GEOCODER_KEYS)}) OR startswith(k, 'name:')))))"
)
