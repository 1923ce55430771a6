"""Category mappings: tag-to-category rules and the category hierarchy."""

import logging

from pyspark.sql import DataFrame

from placewright.frames import (
    with_sql_columns,
    join_aggregate,
    project,
    aggregate_by,
    union_by_name,
)
from placewright.functions.text import array_of, non_blank, quote, named_struct, trimmed

log = logging.getLogger(__name__)

SPORTS_GROUNDS = ("pitch", "sports_centre", "track")


def _clean_mapping_rows(mapping: DataFrame, value_column: str) -> DataFrame:
    """Trim values and drop incomplete rows. Mappings are small, so coalesce to one partition to avoid a shuffle."""
    cleaned = project(
        mapping.coalesce(1),
        **{name: trimmed(name) for name in ("category", value_column)},
    )
    return cleaned.filter(f"category != '' AND {value_column} != ''")


def build_category_lookups(rules: DataFrame) -> DataFrame:
    """Resolve conflicting rules into one ``category`` per ``lookup`` and ``entry``.

    The ``primary`` lookup is keyed on a rule's first clause and prefers the least specific rule. The
    other eight refine restaurants, stations, sports grounds and places of worship. Remaining ties
    go to the category that sorts first, so the result is independent of rule order.
    """
    clause_columns = {}
    for n in (1, 2, 3):
        clause = f"split_part(tag_expr, ',', {n})"
        clause_columns |= {f"key{n}": f"split_part({clause}, '=', 1)"}
        clause_columns |= {f"value{n}": f"split_part({clause}, '=', 2)"}
    clauses = project(_clean_mapping_rows(rules, "tag_expr"), "*", **clause_columns)

    def build_entry(lookup: str, condition: str, entry: str, rank: str = "0") -> str:
        return named_struct(
            lookup=quote(lookup), entry=f"IF({condition}, {entry}, NULL)", rank=rank
        )

    primary_tag = "concat(key1, '=', value1)"
    is_place_of_worship = f"{primary_tag} = 'amenity=place_of_worship'"
    has_religion = f"{is_place_of_worship} AND key2 = 'religion'"
    specificity = "length(split_part(tag_expr, ',', 2))"
    candidates = [
        build_entry(
            "primary",
            f"{primary_tag} != 'tourism=information'",
            primary_tag,
            specificity,
        ),
        build_entry(
            "cuisine",
            f"{primary_tag} = 'amenity=restaurant' AND key2 = 'cuisine'",
            "value2",
        ),
        build_entry(
            "station",
            f"{primary_tag} = 'railway=station' AND key2 = 'station'",
            "value2",
        ),
        *(
            build_entry(
                ground,
                f"{primary_tag} = 'leisure={ground}' AND key2 = 'sport'",
                "value2",
            )
            for ground in SPORTS_GROUNDS
        ),
        build_entry("religion", f"{has_religion} AND key3 = ''", "value2"),
        *(
            build_entry(
                "denomination",
                f"{is_place_of_worship} AND key{n} = 'denomination'",
                f"value{n}",
            )
            for n in (2, 3)
        ),
        build_entry(
            "religion_denomination",
            f"{has_religion} AND key3 = 'denomination'",
            "concat(value2, '=', value3)",
        ),
    ]
    entries = clauses.selectExpr("category", f"inline({array_of(candidates)})")
    return aggregate_by(
        entries.filter("entry IS NOT NULL"),
        ("lookup", "entry"),
        category="min(struct(rank, category)).category",
    )


def with_hierarchy(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add the ``hierarchy`` and ``in_taxonomy`` columns for each row's ``category``.

    Categories missing from the taxonomy default to ``[category]``. Duplicates use the path that sorts first.
    """
    hierarchies = aggregate_by(
        _clean_mapping_rows(taxonomy, "path"),
        ["category"],
        hierarchy="split(translate(min(path), '[]', ''), ',')",
    )
    return with_sql_columns(
        join_aggregate(df, hierarchies, ["category"], "left"),
        in_taxonomy="hierarchy IS NOT NULL",
        hierarchy="coalesce(hierarchy, array(category))",
    )


def lint_mappings(rules: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return one row per problem found in the mappings, with its occurrence count.

    ``problem`` is one of orphan_category, blank_taxonomy_row, duplicate_rule or duplicate_category.
    """

    def label_problem(
        df: DataFrame, problem: str, detail: str = "CAST(NULL AS string)"
    ) -> DataFrame:
        return project(df, "category", problem=quote(problem), detail=detail)

    used, defined = (
        project(df, category=trimmed("category")) for df in (rules, taxonomy)
    )
    incomplete = taxonomy.filter(
        f"NOT ({non_blank('category')} AND {non_blank('path')})"
    )
    candidates = union_by_name(
        [
            label_problem(
                used.filter("category != ''").join(defined, "category", "anti"),
                "orphan_category",
            ),
            label_problem(incomplete, "blank_taxonomy_row", "path"),
            label_problem(rules, "duplicate_rule", "tag_expr"),
            label_problem(taxonomy, "duplicate_category"),
        ]
    )
    counts = aggregate_by(
        candidates, ("problem", "category", "detail"), occurrences="count(*)"
    )
    return counts.filter("occurrences > 1 OR NOT startswith(problem, 'duplicate')")


def log_lint_summary(rules: DataFrame, taxonomy: DataFrame) -> None:
    """Log a count and an example for each type of problem in the mappings."""
    findings = aggregate_by(
        lint_mappings(rules, taxonomy),
        ["problem"],
        n="count(*)",
        example="min(category)",
    )
    for problem, count, example in sorted(findings.collect()):
        log.warning("category mappings: %d x %s, such as %r", count, problem, example)
