"""Single-pass extraction of the tag facts shared by admission, categorisation and confidence scoring."""

from pyspark.sql import DataFrame

from placewright.frames import expand_struct
from placewright.functions import attributes, confidence
from placewright.functions.facts import all_facts
from placewright.functions.text import named_struct


def with_facts(features: DataFrame) -> DataFrame:
    """Add ``facts`` derived from each feature's ``tags``, unless the column already exists."""
    return (
        features
        if "facts" in features.columns
        else expand_struct(features, named_struct(facts=all_facts()))
    )


def with_scores(features: DataFrame, year: int = confidence.DEFAULT_YEAR) -> DataFrame:
    """Add ``confidence``, and the ``navigation_relevant`` flag for temporarily closed landmarks."""
    scores = named_struct(
        confidence=confidence.score(year),
        navigation_relevant=attributes.NAVIGATION_RELEVANT,
    )
    return expand_struct(with_facts(features), scores)
