"""Tag-based predicates that determine which map features qualify as places.

The predicates read the feature columns ``facts``, ``osm_type`` and ``is_area`` and are never null.
Those with an ``is_area`` parameter can also evaluate a feature as if it had another geometry type.
"""

from placewright import vocabulary
from placewright.functions.facts import register_fact
from placewright.functions.tags import (
    LIFECYCLE_KEYS,
    has_any_tag,
    prefixed,
    matches_any_tag,
)
from placewright.functions.text import all_of, any_of, case_when, is_in

_CORROBORATING_KEYS = (
    "wikidata",
    *vocabulary.CONTACTS,
    *prefixed(["contact"], vocabulary.CONTACTS),
)
_DESTINATION_KEYS = (*LIFECYCLE_KEYS, "shop", "office", "craft", "healthcare")
_LIFECYCLE_PHASE_KEYS = prefixed(("disused", "construction"), LIFECYCLE_KEYS)
_CANDIDATE_KEYS = (
    *_DESTINATION_KEYS,
    *_CORROBORATING_KEYS,
    *_LIFECYCLE_PHASE_KEYS,
    "historic",
    "company",
    "man_made",
    "natural",
    "building",
    "landuse",
)

# Cheap prefilter on ``tags`` that every candidate passes, regardless of geometry. It skips geometry
# assembly for roads and unnamed buildings, which make up most of the map.
MAY_BE_CANDIDATE = any_of(
    all_of(has_any_tag("name", "brand", "operator"), has_any_tag(*_CANDIDATE_KEYS)),
    matches_any_tag(vocabulary.UTILITIES),
)

_HAS_TAG = {
    key: register_fact(key)
    for key in (*LIFECYCLE_KEYS, "name", "brand", "operator", "building", "man_made")
}
_HAS_NAME_TEXT = register_fact(with_text=["name"])
_HAS_FUNCTIONAL_BUILDING_TAG = register_fact(
    values={"building": vocabulary.FUNCTIONAL_BUILDINGS}
)
_IS_NOT_ATTRACTION = any_of(
    f"NOT {_HAS_TAG['tourism']}", register_fact(values={"tourism": ["information"]})
)

IS_STREET_FURNITURE = register_fact(values={"amenity": vocabulary.FURNITURE})
IS_SIGN = all_of(
    register_fact(values={"information": vocabulary.SIGNS}), _IS_NOT_ATTRACTION
)
IS_TECHNICAL = register_fact(values={"man_made": vocabulary.TECHNICAL_OBJECTS})
IS_UTILITY = register_fact(values=vocabulary.UTILITIES)
IS_NAMED_NATURAL = all_of(
    register_fact(values={"natural": vocabulary.NATURAL_FEATURES}), _HAS_TAG["name"]
)
IS_CORROBORATED = all_of(_HAS_NAME_TEXT, register_fact(with_text=_CORROBORATING_KEYS))


def _matches_lifecycle_tag(key: str, values: tuple[str, ...]) -> str:
    """Match ``values`` against the first tag present: ``<key>``, ``disused:<key>`` or ``construction:<key>``."""
    active, disused, construction = (
        register_fact(values={f"{prefix}{key}": values})
        for prefix in ("", "disused:", "construction:")
    )
    return case_when(
        (_HAS_TAG[key], active),
        (register_fact(f"disused:{key}"), disused),
        otherwise=construction,
    )


_IS_TEMPORARILY_CLOSED = register_fact(
    *_LIFECYCLE_PHASE_KEYS,
    *("renovation", "temporary:closure", "reopening_date"),
    switched_on=("disused", "construction"),
    values={"opening_hours:covid19": ["open"]},
)
_IS_MAJOR_FACILITY = any_of(
    *(_matches_lifecycle_tag(*entry) for entry in vocabulary.MAJOR_FACILITIES.items())
)
_HAS_IDENTIFYING_TAG = register_fact(
    "wikidata",
    "wikipedia",
    "operator",
    "brand",
    "addr:street",
    "addr:postcode",
    "addr:city",
)
_IS_PERMANENTLY_CLOSED = register_fact(
    "end_date",
    "ruins",
    "demolished:",
    "razed:",
    "removed:",
    "abandoned:",
    "was:",
    values={"abandoned": ["yes"]},
)
_HAS_SEARCH_AREA_TAG = all_of(
    register_fact(values=vocabulary.SEARCHABLE_AREA_TAGS),
    f"NOT {register_fact(values={'landuse': vocabulary.GENERIC_LANDUSE})}",
)
_HAS_EMPTY_NAME = register_fact(values={"name": [""]})
_IS_DESTINATION = register_fact(*_DESTINATION_KEYS)
_IS_INDUSTRIAL_OR_HISTORIC = register_fact("historic", "company", "man_made")
_IS_INFRASTRUCTURE = register_fact("barrier", "power", "highway")
_IS_BUSINESS = register_fact(
    "shop", "historic", "office", "company", "craft", "healthcare"
)


def _has_extent(is_area: str) -> str:
    return any_of(is_area, is_in("osm_type", ("way", "relation")), _HAS_TAG["building"])


def is_closed_landmark(is_area: str = "is_area") -> str:
    """Return a predicate for major, identifiable facilities that are closed temporarily, not permanently."""
    return all_of(
        _IS_TEMPORARILY_CLOSED,
        _has_extent(is_area),
        _HAS_TAG["name"],
        _IS_MAJOR_FACILITY,
        _HAS_IDENTIFYING_TAG,
        f"NOT {_IS_PERMANENTLY_CLOSED}",
    )


def is_search_area(is_area: str = "is_area") -> str:
    """Return a predicate for named parks, campuses, cemeteries and similar areas."""
    return all_of(_HAS_SEARCH_AREA_TAG, _has_extent(is_area), _HAS_NAME_TEXT)


def is_functional_building(is_area: str = "is_area") -> str:
    """Return a predicate for named polygons whose building type indicates their function."""
    return all_of(
        is_area,
        _HAS_FUNCTIONAL_BUILDING_TAG,
        _HAS_TAG["name"],
        f"NOT {_HAS_EMPTY_NAME}",
    )


def is_candidate(is_area: str = "is_area") -> str:
    """Return the admission predicate: identifiable destinations excluding minor objects, plus special cases."""
    is_named = any_of(_HAS_TAG["name"], _HAS_TAG["brand"])
    is_identifiable = any_of(
        is_named, all_of(_HAS_TAG["operator"], f"NOT {_HAS_TAG['man_made']}")
    )
    is_destination = any_of(
        _IS_DESTINATION,
        IS_NAMED_NATURAL,
        all_of(_IS_INDUSTRIAL_OR_HISTORIC, is_named),
        all_of(
            IS_CORROBORATED,
            f"NOT {_IS_INFRASTRUCTURE}",
            any_of(is_area, f"NOT {_HAS_TAG['building']}"),
        ),
    )
    is_furniture_only = all_of(IS_STREET_FURNITURE, _IS_NOT_ATTRACTION)
    is_sign_only = all_of(
        IS_SIGN,
        f"NOT {_HAS_TAG['leisure']}",
        any_of(f"NOT {_HAS_TAG['amenity']}", IS_STREET_FURNITURE),
    )
    is_minor = any_of(
        IS_TECHNICAL,
        all_of(any_of(is_furniture_only, is_sign_only), f"NOT {_IS_BUSINESS}"),
    )
    return any_of(
        all_of(
            any_of(all_of(is_identifiable, is_destination), IS_UTILITY),
            f"NOT {is_minor}",
        ),
        is_functional_building(is_area),
        is_search_area(is_area),
        is_closed_landmark(is_area),
    )


# Area geometry never disqualifies a feature, but one that qualifies only as an area must be a functional building.
IS_ADMITTED = is_candidate(all_of("is_area", _HAS_FUNCTIONAL_BUILDING_TAG))

# Tag-based rejection reason, or null if the feature is admitted.
TAG_REJECTION_REASON = case_when(
    (IS_ADMITTED, "NULL"),
    (is_candidate(), "'early_reject'"),
    otherwise="'not_candidate'",
)
