"""Readers for the curated category mappings, stored as headerless two-column CSV files."""

from pyspark.sql import DataFrame, SparkSession

from placewright import schemas

# Use RFC 4180 quoting. Preserve leading and trailing whitespace so the linter can detect it.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _read_csv(spark: SparkSession, path: str, schema: str, separator: str) -> DataFrame:
    # Use a null marker that no field can match, so only unquoted empty fields are read as null.
    return spark.read.csv(
        path,
        schema,
        sep=separator,
        multiLine=True,
        nullValue="\0",
        mode="PERMISSIVE",
        **CSV_OPTIONS
    )


def read_rules(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read rules as ``category`` and ``tag_expr``, which holds one to three ``key=value`` clauses."""
    return _read_csv(spark, path, schemas.CATEGORY_RULES, separator)


def read_taxonomy(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read the taxonomy as ``category`` and ``path``, such as ``[food,restaurant,pizza_eatery]``."""
    return _read_csv(spark, path, schemas.CATEGORY_PATHS, separator)
