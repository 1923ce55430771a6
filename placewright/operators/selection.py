"""Select the features that qualify as places."""

from pyspark.sql import DataFrame

from placewright.frames import with_sql_columns, add_optimiser_barrier, expand_struct
from placewright.functions import admission, shapes
from placewright.functions.tags import lacks_tags
from placewright.functions.text import case_when, named_struct
from placewright.operators.evidence import with_facts
from placewright.operators.geometry import with_geometry_status

_GEOMETRY_OUTCOME = case_when(
    ("geometry_status != 'valid'", "'bad_geometry'"),
    (shapes.IS_CLOSED_LINE, "'closed_line'"),
    (f"{shapes.IS_LINE} AND {lacks_tags('name', 'brand')}", "'unnamed_line'"),
    otherwise="'kept'",
)


def _with_tag_rejection(features: DataFrame) -> DataFrame:
    return expand_struct(
        with_facts(features), named_struct(rejection=admission.TAG_REJECTION_REASON)
    )


def _with_admission_outcome(tag_checked_features: DataFrame) -> DataFrame:
    verdict = named_struct(verdict=f"coalesce(rejection, {_GEOMETRY_OUTCOME})")
    return expand_struct(
        with_geometry_status(tag_checked_features), verdict, replacing=["rejection"]
    )


def with_verdict(features: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: kept, or the feature's first rejection reason.

    The reasons are not_candidate, early_reject, bad_geometry, closed_line and unnamed_line.
    Features rejected by their tags have their coordinates set to null to skip geometry parsing.
    """
    return _with_admission_outcome(
        with_sql_columns(
            _with_tag_rejection(features),
            coordinates="IF(rejection IS NULL, coordinates, NULL)",
        )
    )


def with_outcome(parsed_lines: DataFrame) -> DataFrame:
    """Add an ``outcome`` column to parsed lines: blank, malformed, or the feature's verdict."""
    return with_sql_columns(
        with_verdict(parsed_lines), outcome="IF(status = 'feature', verdict, status)"
    )


def select_places(features: DataFrame) -> DataFrame:
    """Return the features whose verdict is kept, filtering on tags before parsing any geometry."""
    candidates = add_optimiser_barrier(
        with_facts(features).filter(admission.IS_ADMITTED), "facts"
    )
    return with_geometry_status(candidates).filter(f"{_GEOMETRY_OUTCOME} = 'kept'")
