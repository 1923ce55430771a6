"""SQL expressions that extract place attributes from a feature's ``tags``."""

import re

from placewright import schemas, vocabulary
from placewright.functions.admission import is_closed_landmark
from placewright.functions.tags import (
    first_tag,
    has_any_tag,
    is_set,
    lifecycle_tag,
    prefixed,
    tag,
    tag_is,
)
from placewright.functions.text import (
    all_of,
    any_of,
    array_of,
    bind,
    case_when,
    distinct_strings,
    is_in,
    quote,
    quote_all,
    named_struct,
    trimmed,
)

# Tags that are published under their own name, unchanged.
COPIED_TAGS = (
    "ref",
    "opening_hours",
    "cuisine",
    "wheelchair",
    "ele",
    "operator",
    "delivery",
    "takeaway",
)


def _is_subkey(namespace: str) -> str:
    """Return a predicate checking that key ``k`` is ``<namespace>:X`` with no further colon."""
    suffix = f"substr(k, {len(namespace) + 2})"
    return f"(startswith(k, '{namespace}:') AND NOT contains({suffix}, ':'))"


def _tags_by_suffix(condition: str) -> str:
    """Filter tags by a condition on ``k`` and ``v``, and key them by the suffix after the last colon."""
    filtered_tags = f"map_filter(tags, (k, v) -> {condition})"
    return f"transform_keys({filtered_tags}, (k, v) -> substring_index(k, ':', -1))"


def _common_names() -> str:
    standalone_keys = ("alt_name", "int_name")
    is_translation = all_of(
        _is_subkey("name"),
        f"k NOT IN ({quote_all(prefixed(['name'], vocabulary.NAME_QUALIFIERS))})",
        *(
            f"(k != 'name:{key}' OR coalesce({tag(key)}, '') = '')"
            for key in standalone_keys
        ),
    )
    return _tags_by_suffix(
        f"({is_translation} OR k IN ({quote_all(standalone_keys)})) AND v != ''"
    )


def _name_rules() -> str:
    variants = vocabulary.NAME_VARIANTS
    # In keys with a language suffix, the underscore is treated as a single-character wildcard.
    prefix_pattern = "|".join(
        key.replace("_", ".") for key in variants if key != "int_name"
    )
    is_localised = (
        rf"(instr(k, 'name:') > 1 AND k RLIKE r'(?s)\A(?:{prefix_pattern}):[^:]*\z')"
    )
    is_variant = f"contains(k, 'name') AND (k IN ({quote_all(variants)}) OR {is_localised}) AND v != ''"
    rule = named_struct(
        variant=case_when(
            *(
                (f"e.key LIKE '{key}%'", quote(variant))
                for key, variant in variants.items()
            )
        ),
        language="IF(contains(e.key, ':'), substring_index(e.key, ':', -1), NULL)",
        perspectives="CAST(NULL AS struct<mode:string,countries:array<string>>)",
        value="e.value",
        between="CAST(NULL AS array<double>)",
        side="CAST(NULL AS string)",
    )
    entries = f"map_entries(map_filter(tags, (k, v) -> {is_variant}))"
    rules = f"IF(size(found) > 0, transform(sort_array(found), e -> {rule}), NULL)"
    return bind(rules, found=entries)


NAME = first_tag("name", "brand")
COMMON_NAMES = _common_names()
NAME_RULES = _name_rules()
NAMES = named_struct(primary=NAME, common=COMMON_NAMES, rules=NAME_RULES)

BRAND_NAMES = _tags_by_suffix(
    f"{_is_subkey('brand')} AND k NOT IN ('brand:wikidata', 'brand:wikipedia') AND v != ''"
)
BRAND = named_struct(
    wikidata=tag("brand:wikidata"),
    names=named_struct(
        primary=tag("brand"),
        common=BRAND_NAMES,
        rules=f"CAST(NULL AS {schemas.NAME_RULES})",
    ),
)

_ACCEPTED_PAYMENTS = _tags_by_suffix(
    f"{_is_subkey('payment')} AND v IN ('yes', 'only')"
)
PAYMENT_METHODS = f"sort_array(map_keys({_ACCEPTED_PAYMENTS}))"
LEVEL = first_tag("level", "layer")


def addresses(country: str) -> str:
    """Build an array of at most one postal address. A house number alone yields an empty array."""
    street = tag("addr:street")
    address = named_struct(
        freeform=f"coalesce(concat({street}, ' ', {tag('addr:housenumber')}), {street})",
        locality=tag("addr:city"),
        postcode=tag("addr:postcode"),
        region="CAST(NULL AS string)",
        country=country,
    )
    return f"IF({has_any_tag('addr:street', 'addr:postcode', 'addr:city')}, array({address}), array())"


def contact(contact_type: str) -> str:
    """Extract the website, phone or email tag, falling back to its ``contact:`` form."""
    return first_tag(contact_type, f"contact:{contact_type}")


def contact_list(contact_type: str) -> str:
    """Wrap the contact value in an array, which is empty if the value is null."""
    return (
        f"IF({contact(contact_type)} IS NULL, array(), array({contact(contact_type)}))"
    )


def _social_keys(platform: str) -> list[str]:
    aliases = ["contact:x"] if platform == "twitter" else []
    return [f"contact:{platform}", *aliases, platform]


def _social_link(platform: str) -> str:
    hosts = "|".join(map(re.escape, vocabulary.SOCIAL_HOSTS))
    prefix_by_pattern = {r"\Ahttps?://": "", rf"\Awww\.|(?:{hosts})/": "https://"}
    if platform == "linkedin":
        prefix_by_pattern[r"\A(?:in|company)/"] = "https://www.linkedin.com/"
    handle = r"regexp_replace(given, r'\A@?/*', '')"
    url = case_when(
        ("given IS NULL OR given = ''", "NULL"),
        *(
            (f"given RLIKE r'(?i){pattern}'", f"concat({quote(prefix)}, given)")
            for pattern, prefix in prefix_by_pattern.items()
        ),
        otherwise=f"concat({quote(vocabulary.SOCIAL_PROFILES[platform])}, {handle})",
    )
    return bind(url, given=trimmed(first_tag(*_social_keys(platform))))


def _socials() -> str:
    platforms = vocabulary.SOCIAL_PROFILES
    keys = [key for platform in platforms for key in _social_keys(platform)]
    urls = distinct_strings(array_of(map(_social_link, platforms)))
    return f"IF({has_any_tag(*keys)}, {urls}, array())"


SOCIALS = _socials()


def _in_lifecycle_phase(phase: str) -> str:
    keys = prefixed([phase], ("amenity", "tourism", "leisure", "railway"))
    return any_of(has_any_tag(*keys), is_set(phase))


LIFECYCLE_STATE = case_when(
    (has_any_tag("renovation"), "'renovation'"),
    (_in_lifecycle_phase("construction"), "'reconstruction'"),
    (has_any_tag("temporary:closure", "reopening_date"), "'temporary_closure'"),
    (_in_lifecycle_phase("disused"), "'renovation'"),
)
OPERATING_STATUS = f"IF({is_closed_landmark()}, 'temporarily_unavailable', 'active')"
NAVIGATION_RELEVANT = f"IF({is_closed_landmark()}, true, NULL)"

# Access type derived from the place's own tags, or null.
ACCESS_TYPE_FROM_TAGS = case_when(
    (f"{lifecycle_tag('amenity')} = 'parking_entrance'", "'parking'"),
    (f"{lifecycle_tag('railway')} = 'subway_entrance'", "'transit'"),
    (tag_is("entrance", "service", "delivery"), "'delivery'"),
    (tag_is("entrance", "emergency", "exit"), "'emergency'"),
    (has_any_tag("entrance"), "'pedestrian'"),
)

# Access type derived from ``member_role`` and ``parent_feature_kind``, or null.
ACCESS_TYPE_FROM_ROLE = case_when(
    (f"NOT {is_in('member_role', vocabulary.ACCESS_ROLES)}", "NULL"),
    ("parent_feature_kind = 'parking'", "'parking'"),
    otherwise="'access'",
)
