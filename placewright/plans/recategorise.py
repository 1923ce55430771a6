"""Recategorise published places from their stored tags without recompiling the extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from placewright import storage
from placewright.frames import with_sql_columns, add_optimiser_barrier, project
from placewright.functions.places import CATEGORY
from placewright.functions.text import case_when
from placewright.operators.categories import categorise
from placewright.operators.compiler import PLACE_VALUES, Mappings
from placewright.operators.taxonomy import log_lint_summary, with_hierarchy
from placewright.plans.publish import publish_places

_CATEGORY_COLUMNS = ("categories", "basic_category", "taxonomy")
_CHANGE_TYPE = case_when(
    ("size(tags) = 0", "'untagged'"),
    (f"category IS DISTINCT FROM {CATEGORY}", "'category'"),
    *(
        (f"{field} IS DISTINCT FROM taxonomy.{field}", f"'{field}'")
        for field in ("hierarchy", "alternates")
    ),
    otherwise="'none'",
)


def recategorise(places: DataFrame, mappings: Mappings) -> DataFrame:
    """Recompute the three category columns and add ``old_category`` and ``change``.

    ``change`` is the first that applies of untagged, category, hierarchy, alternates or none. Untagged
    places are unchanged, and the admission rules are not reapplied, so no rows are dropped.
    """
    non_null_tags = "coalesce(map_filter(tags, (k, v) -> v IS NOT NULL), map())"
    cleaned = add_optimiser_barrier(
        with_sql_columns(places, stored_tags="tags", tags=non_null_tags), "tags"
    )
    return project(
        with_hierarchy(categorise(cleaned, mappings.rule_book), mappings.taxonomy),
        **{name: name for name in places.columns}
        | {
            name: f"IF(size(tags) = 0, {name}, {PLACE_VALUES[name]})"
            for name in _CATEGORY_COLUMNS
        }
        | {"tags": "stored_tags", "old_category": CATEGORY, "change": _CHANGE_TYPE},
    )


def recategorise_release(
    places: DataFrame,
    output: str,
    partition_by: Sequence[str],
    mappings: Mappings,
    ties: Sequence[str] = (),
    **footer: str,
) -> DataFrame:
    """Publish the recategorised places as one new dataset per partition, and return them with their changes."""
    log_lint_summary(mappings.rules, mappings.taxonomy)
    staged = storage.materialise(recategorise(places, mappings))
    publish_places(staged, output, partition_by, ties=ties, **footer)
    return staged
