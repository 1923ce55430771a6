"""Categorisation of features by rule lookups and fallbacks."""

import json
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame

from placewright import vocabulary
from placewright.frames import with_sql_columns, project, aggregate_by
from placewright.functions.admission import IS_CORROBORATED
from placewright.functions.attributes import NAME
from placewright.functions.tags import (
    LIFECYCLE_KEYS,
    has_any_tag,
    lacks_tags,
    lifecycle_tag,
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
    coalesce,
    quote,
    quote_all,
    named_struct,
    trimmed,
)
from placewright.operators.evidence import with_facts
from placewright.operators.taxonomy import SPORTS_GROUNDS, build_category_lookups

# Lookups are inlined in the query plan, which is sent to every task. The limit is 100 full taxonomies.
MAX_ENTRIES = 200_000
_ENTRIES_PER_MAP = 16

# Tag keys used for rule lookups, in order of precedence.
_LOW_PRIORITY_KEYS = (
    "craft",
    "healthcare",
    "historic",
    "natural",
    "railway",
    "aeroway",
    "highway",
    "man_made",
    "emergency",
    "landuse",
)
RULE_KEYS = (
    "amenity",
    "shop",
    "tourism",
    "leisure",
    "office",
    "company",
    *_LOW_PRIORITY_KEYS,
)

# Tag keys whose value and mapped category are also listed as alternate categories.
_ROLE_KEYS = (
    "amenity",
    "shop",
    "tourism",
    "leisure",
    "office",
    "craft",
    "healthcare",
    "historic",
    "natural",
    "highway",
    "landuse",
)

# A feature with a corroborated name is assumed to be a company unless it has one of these keys.
_KIND_KEYS = (
    "amenity",
    "shop",
    "tourism",
    "leisure",
    "craft",
    "healthcare",
    "historic",
    "natural",
    "railway",
    "aeroway",
    "man_made",
)

FIRST_FALLBACK_STEP = 7
_OFFICE_CATEGORY = "'corporate_or_business_office'"
_IS_IT_COMPANY = tag_is("company", *vocabulary.IT_COMPANIES)
_COMPANY_CATEGORY = case_when(
    (_IS_IT_COMPANY, "'information_technology_company'"),
    (has_any_tag("company"), _OFFICE_CATEGORY),
)
_BUILDING_CATEGORY = f"CASE {tag('building')} WHEN 'office' THEN {_OFFICE_CATEGORY} WHEN 'school' THEN 'school' END"


@dataclass(frozen=True)
class RuleBook:
    """A mapping from lookup keys (``<lookup>=<entry>``) to categories.

    A feature may need any of 26 lookups but typically needs one or two. To avoid 26 joins, a
    size-limited table is ``inlined`` in the query plan, as a list of small maps bucketed by hash.
    """

    inlined: list[dict[str, str]]

    @classmethod
    def from_rules(cls, rules: DataFrame, max_entries: int = MAX_ENTRIES) -> "RuleBook":
        """Compile the rule CSV rows. Raise ``ValueError`` if they yield more than ``max_entries`` entries."""
        entries = project(
            build_category_lookups(rules),
            "category",
            probe="concat(lookup, '=', entry)",
        )
        rows = entries.limit(max_entries + 1).collect()
        if len(rows) > max_entries:
            raise ValueError(
                f"the category rules give more than {max_entries} lookup entries"
            )
        buckets = [{} for _ in range(len(rows) // _ENTRIES_PER_MAP + 1)]
        for category, lookup_key in sorted(rows):
            buckets[zlib.crc32(lookup_key.encode()) % len(buckets)][
                lookup_key
            ] = category
        return cls(buckets)

    def look_up(self, df: DataFrame, lookups: dict[str, tuple[str, str]]) -> DataFrame:
        """Add category columns. ``lookups`` maps each column name to (lookup name, SQL key expression)."""
        lookup_names, key_exprs = zip(*lookups.values())
        maps = (
            f"from_json({quote(json.dumps(self.inlined))}, 'array<map<string,string>>')"
        )
        lookup_expr = bind(
            f"{maps}[int(crc32(binary(probe)) % {len(self.inlined)})][probe]",
            probe=f"concat(array({quote_all(lookup_names)})[n], '=', entry)",
        )
        results = with_sql_columns(
            df,
            found=f"transform({array_of(key_exprs)}, (entry, n) -> nvl2(entry, {lookup_expr}, NULL))",
        )
        return project(
            results,
            "* EXCEPT (found)",
            **{name: f"found[{n}]" for n, name in enumerate(lookups)},
        )


def _effective_tag_exprs() -> dict[str, str]:
    is_implied_company = all_of(IS_CORROBORATED, lacks_tags(*_KIND_KEYS))
    inferred_office = case_when(
        (_IS_IT_COMPANY, "'it'"),
        (any_of(has_any_tag("company"), is_implied_company), "'company'"),
    )
    values = {
        key: lifecycle_tag(key) if key in LIFECYCLE_KEYS else tag(key)
        for key in RULE_KEYS
    }
    return values | {"office": coalesce(tag("office"), inferred_office)}


# The tag value used to categorise each rule key. Disused and planned facilities use their former or
# planned value, and companies get an inferred office tag.
EFFECTIVE_TAGS = _effective_tag_exprs()


def _refinement_key_exprs() -> dict[str, str]:
    """Return the SQL key expression for each refinement lookup, in order of precedence."""

    def first_value(key: str) -> str:
        return f"substring_index({tag(key)}, ';', 1)"

    def null_unless(condition: str, expr: str) -> str:
        return f"IF({condition}, {expr}, NULL)"

    is_place_of_worship = "amenity = 'place_of_worship'"
    religion_denomination = (
        f"concat({first_value('religion')}, '=', {first_value('denomination')})"
    )
    return {
        "cuisine": null_unless("amenity = 'restaurant'", first_value("cuisine")),
        "station": null_unless("railway = 'station'", tag("station")),
        **{
            venue: null_unless(f"leisure = '{venue}'", first_value("sport"))
            for venue in SPORTS_GROUNDS
        },
        "religion_denomination": null_unless(
            is_place_of_worship, religion_denomination
        ),
        "denomination": null_unless(is_place_of_worship, first_value("denomination")),
        "religion": null_unless(is_place_of_worship, first_value("religion")),
    }


_INFORMATION_CATEGORY = case_when(
    (f"{lifecycle_tag('tourism')} IS DISTINCT FROM 'information'", "NULL"),
    (tag_is("information", *vocabulary.TOURIST_OFFICES), "'visitor_center'"),
    (has_any_tag("information"), tag("information")),
    (
        f"lower({NAME}) LIKE ANY ({quote_all(vocabulary.TOURIST_OFFICE_NAMES)})",
        "'visitor_center'",
    ),
)

# Categorisation steps evaluated after the refinements. The first non-null category is used.
_LATER_STEPS = (
    coalesce("amenity_rule", "shop_rule"),
    coalesce("information_category", "tourism_rule"),
    coalesce("leisure_rule", "office_rule", "company_rule"),
    "by_company",
    coalesce(*(f"{key}_rule" for key in _LOW_PRIORITY_KEYS)),
    f"IF({IS_CORROBORATED}, {_OFFICE_CATEGORY}, by_building)",
    coalesce(
        "amenity",
        "shop",
        "nullif(tourism, 'information')",
        "leisure",
        "highway",
        "man_made",
        "emergency",
        "landuse",
        "`natural`",
    ),
    "'point_of_interest'",
)


def _split_tag_values(key: str) -> str:
    return f"coalesce(transform(split({tag(key)}, ';'), piece -> {trimmed('piece')}), array())"


def _alternates_expr() -> str:
    scalar_columns = [
        f"`{name}`" for key in _ROLE_KEYS for name in (key, f"{key}_rule")
    ]
    scalar_columns += [
        "company_rule",
        "cuisine_0_rule",
        "cuisine_1_rule",
        "by_company",
        "by_building",
    ]
    return f"array_remove({distinct_strings(f'concat({array_of(scalar_columns)}, cuisines, sports)')}, category)"


def categorise(features: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Add exactly one ``category``, the ``step`` that assigned it, and the ``alternates``.

    Intermediate columns are retained: one for each of the ``EFFECTIVE_TAGS`` and one for its rule
    (``<key>_rule``), plus ``subtag_category`` and ``information_category``.
    """
    parsed = with_sql_columns(
        with_facts(features),
        **EFFECTIVE_TAGS,
        cuisines=_split_tag_values("cuisine"),
        sports=_split_tag_values("sport"),
        by_company=_COMPANY_CATEGORY,
        by_building=_BUILDING_CATEGORY,
        information_category=_INFORMATION_CATEGORY,
    )
    refinements = {
        f"{name}_refinement": (name, key_expr)
        for name, key_expr in _refinement_key_exprs().items()
    }
    lookups = {
        **refinements,
        **{f"{key}_rule": (f"primary={key}", f"`{key}`") for key in RULE_KEYS},
        **{f"cuisine_{n}_rule": ("cuisine", f"get(cuisines, {n})") for n in (0, 1)},
    }
    steps = (coalesce(*refinements), *_LATER_STEPS)
    categorised = project(
        rule_book.look_up(parsed, lookups),
        f"* EXCEPT ({', '.join(refinements)})",
        subtag_category=steps[0],
        category=coalesce(*steps),
        step=case_when(
            *((f"{step} IS NOT NULL", n) for n, step in enumerate(steps, 1))
        ),
    )
    return with_sql_columns(categorised, alternates=_alternates_expr())


def find_unmapped_values(categorised: DataFrame) -> DataFrame:
    """Return tags that match no rule, with counts of places, regions and fallback categorisations."""
    values = {key: f"`{key}`" for key in RULE_KEYS} | {
        "tourism": "nullif(tourism, 'information')"
    }
    unmapped = array_of(
        named_struct(
            tag_key=quote(key), tag_value=f"IF({key}_rule IS NULL, {value}, NULL)"
        )
        for key, value in values.items()
    )
    tags = categorised.selectExpr("region", "step", f"inline({unmapped})")
    return aggregate_by(
        tags.filter("tag_value IS NOT NULL"),
        ("tag_key", "tag_value"),
        n_places="count(*)",
        n_regions="count(DISTINCT region)",
        n_fallback=f"count_if(step >= {FIRST_FALLBACK_STEP})",
    )
