"""SQL expressions over the published place schema."""

from placewright.functions.text import case_when, is_finite, quote

NAME = "names.primary"
CATEGORY = "categories.primary"
COUNTRY = "get(addresses.country, 0)"

# A place has a point only if both coordinates are finite; otherwise both are treated as null.
HAS_POINT = f"({is_finite('bbox.xmin')} AND {is_finite('bbox.ymin')})"
POINT = {
    "lon": f"IF({HAS_POINT}, bbox.xmin, NULL)",
    "lat": f"IF({HAS_POINT}, bbox.ymin, NULL)",
}

# Convert NaN confidence to null so that it never satisfies a comparison.
CONFIDENCE = "nanvl(confidence, NULL)"

# Minimum confidence for each quality tier. Anything below the lowest threshold is "low".
TIER_THRESHOLDS = {"top": 0.85, "high": 0.70, "standard": 0.55, "basic": 0.40}
TIER = case_when(
    (f"{CONFIDENCE} IS NULL", "'unknown'"),
    *(
        (f"confidence >= {threshold}D", quote(tier))
        for tier, threshold in TIER_THRESHOLDS.items()
    ),
    otherwise="'low'",
)


def has_entries(*collections: str) -> str:
    """Check whether any of the arrays or maps is non-empty. Nulls count as empty."""
    return (
        f"coalesce({' OR '.join(f'size({name}) > 0' for name in collections)}, false)"
    )


def first_source_field(field: str) -> str:
    """Return SQL for a field of the first source, or null if there are no sources."""
    return f"get(sources.{field}, 0)"


# Predicates for the operational details that a search can filter on.
DETAIL_CONDITIONS = {
    "hours": "opening_hours IS NOT NULL",
    "wheelchair": "wheelchair IS NOT NULL",
    "cuisine": "cuisine IS NOT NULL",
    "brand": "brand.names.primary IS NOT NULL",
    "contact": has_entries("websites", "phones", "emails"),
}
