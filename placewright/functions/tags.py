"""SQL expressions over a feature's ``tags`` column, a non-null string map with no null values.

A tag with an empty value counts as present. These predicates never evaluate to null.
"""

from collections.abc import Iterable, Mapping

from placewright.functions.text import (
    any_of,
    coalesce,
    non_blank,
    is_in,
    quote,
    quote_all,
)

# Keys that keep their meaning under a "disused:" or "construction:" prefix.
LIFECYCLE_KEYS = ("amenity", "tourism", "leisure", "aeroway", "railway")


def tag(key: str) -> str:
    """Get the value of a tag, or null if it is absent."""
    return f"tags[{quote(key)}]"


def first_tag(*keys: str) -> str:
    """Get the value of the first tag that is present."""
    return coalesce(*map(tag, keys))


def lifecycle_tag(key: str) -> str:
    """Get the value of a tag, falling back to its ``disused:`` and ``construction:`` variants."""
    return first_tag(key, f"disused:{key}", f"construction:{key}")


def has_any_tag(*keys: str) -> str:
    """Check whether any of the tags is present."""
    if len(keys) > 3:
        return f"arrays_overlap(map_keys(tags), array({quote_all(keys)}))"
    return any_of(*(f"{tag(key)} IS NOT NULL" for key in keys))


def lacks_tags(*keys: str) -> str:
    """Check whether all of the tags are absent."""
    return f"(NOT {has_any_tag(*keys)})"


def has_text(*keys: str) -> str:
    """Check whether any of the tags is non-blank."""
    return any_of(*(non_blank(tag(key)) for key in keys))


def tag_is(key: str, *values: str) -> str:
    """Check whether the tag exactly matches one of the values."""
    return is_in(tag(key), values)


def matches_any_tag(values_by_key: Mapping[str, Iterable[str]]) -> str:
    """Check whether any key has one of the values listed for it."""
    return any_of(*(tag_is(key, *values) for key, values in values_by_key.items()))


def is_set(*keys: str) -> str:
    """Check whether any of the tags is present and neither '' nor 'no'."""
    return any_of(*(f"coalesce({tag(key)} NOT IN ('', 'no'), false)" for key in keys))


def prefixed(namespaces: Iterable[str], keys: Iterable[str]) -> list[str]:
    """Return every ``namespace:key`` combination, such as ``disused:amenity``."""
    return [f"{namespace}:{key}" for namespace in namespaces for key in keys]


def tags_from_properties(properties: str) -> str:
    """Build the ``tags`` column from raw properties, dropping null values and ``@`` metadata keys."""
    filtered_tags = (
        f"map_filter({properties}, (k, v) -> v IS NOT NULL AND NOT startswith(k, '@'))"
    )
    return f"coalesce({filtered_tags}, CAST(map() AS map<string,string>))"
