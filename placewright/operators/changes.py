"""Change detection between two builds of the same datasets. The ``by`` columns identify a dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, StructType

from placewright import schemas
from placewright.frames import with_sql_columns, project, aggregate_by, union_by_name
from placewright.functions.places import CATEGORY
from placewright.functions.text import case_when, named_struct


def _canonicalise(expr: str, data_type: DataType) -> str:
    """Return SQL that recursively sorts map entries and normalises negative zeros in ``expr``."""
    if isinstance(data_type, MapType):
        return f"sort_array(map_entries({expr}))"
    if isinstance(data_type, DoubleType):
        return f"({expr} + 0D)"
    if not any(name in data_type.simpleString() for name in ("map<", "double")):
        return expr
    if isinstance(data_type, ArrayType):
        return (
            f"transform({expr}, item -> {_canonicalise('item', data_type.elementType)})"
        )
    fields = {
        field.name: _canonicalise(f"{expr}.`{field.name}`", field.dataType)
        for field in data_type
    }
    return f"IF({expr} IS NULL, NULL, {named_struct(**fields)})"


def _row_digest(schema: StructType) -> str:
    row = named_struct(
        **{
            name: _canonicalise(name, schema[name].dataType)
            for name in schemas.PLACE_TYPES
        }
    )
    return f"unhex(sha2(to_json({row}), 256))"


def _union_builds(
    old: DataFrame, new: DataFrame, *kept: str, **columns: str
) -> DataFrame:
    return union_by_name(
        project(df, *kept, is_new=is_new, **columns)
        for df, is_new in ((old, "false"), (new, "true"))
    )


def diff_places(old: DataFrame, new: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ids whose rows differ between builds, compared as multisets over all place columns.

    ``change`` is added, removed or changed. Only a SHA-256 digest of each row is shuffled.
    """
    digests = _union_builds(old, new, *by, "id", digest=_row_digest(old.schema))
    counts = aggregate_by(
        digests,
        [*by, "id", "digest"],
        old="count_if(NOT is_new)",
        new="count_if(is_new)",
    )
    return aggregate_by(
        counts,
        [*by, "id"],
        only_old="sum(greatest(old - new, 0))",
        only_new="sum(greatest(new - old, 0))",
        change=case_when(
            ("sum(old) = 0", "'added'"),
            ("sum(new) = 0", "'removed'"),
            otherwise="'changed'",
        ),
    ).filter("only_old + only_new > 0")


def compare_fingerprints(
    old: DataFrame, new: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return both builds' digests of ids, categories and geometries per dataset, and whether they match.

    A digest sums two 64-bit hashes per row. Sums are order-independent and, unlike XOR, do not
    cancel out duplicate rows.
    """
    hash_inputs = f"id, coalesce({CATEGORY}, ''), geometry IS NULL, geometry"
    hashes = {
        f"hash{n}": f"CAST(xxhash64({n}, {hash_inputs}) AS decimal(28, 0))"
        for n in (1, 2)
    }
    counts, digests = {}, {}
    for build, condition in {"old": "NOT is_new", "new": "is_new"}.items():
        hash1_sum, hash2_sum = (
            f"sum({name}) FILTER (WHERE {condition})" for name in hashes
        )
        counts[f"{build}_rows"] = f"count_if({condition})"
        digests[f"{build}_digest"] = f"md5(concat({hash1_sum}, ' ', {hash2_sum}))"
    fingerprints = aggregate_by(
        _union_builds(old, new, *by, **hashes), by, **counts, **digests
    )
    return with_sql_columns(
        fingerprints, same="coalesce(old_digest = new_digest, false)"
    )


def count_id_changes(old: DataFrame, new: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the distinct ids inserted, replaced and deleted for each dataset in the new build."""
    ids = aggregate_by(
        _union_builds(old, new, *by, "id"),
        [*by, "id"],
        was="NOT min(is_new)",
        stays="max(is_new)",
    )
    return aggregate_by(
        ids,
        by,
        inserted="count_if(NOT was)",
        replaced="count_if(was AND stays)",
        deleted="count_if(NOT stays)",
    ).filter("inserted + replaced > 0")
