"""Helpers for the Hive-style ``key=value`` directory layout of partitioned tables."""

import re
from collections.abc import Iterable, Mapping
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from placewright import schemas

# Spark's placeholder for an empty partition value, and the characters it escapes in other values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\\[\]^{}]""")


def partition_path(partition_values: Mapping[str, object]) -> str:
    """Return a partition's relative path, escaping values to prevent path traversal."""
    segments = []
    for key, value in partition_values.items():
        text = _HIVE_DEFAULT_PARTITION if value in (None, "") else str(value)
        segments.append(
            f"{key}={_RESERVED_CHARS.sub(lambda match: f'%{ord(match[0]):02X}', text)}"
        )
    return "/".join(segments)


def partition_value_expr(path_expr: str, key: str) -> str:
    """Build SQL to decode the partition value from the innermost ``key=`` directory of a file path."""
    encoded_value = f"regexp_extract({path_expr}, '.*/{key}=([^/]*)/')"
    return f"IF({encoded_value} = '{_HIVE_DEFAULT_PARTITION}', '', url_decode(replace({encoded_value}, '+', '%2B')))"


def read_partitioned(
    spark: SparkSession,
    base_path: str,
    column_types: Mapping[str, str],
    partition_keys: Iterable[str],
    partition_dirs: Iterable[str] = ("",),
) -> DataFrame:
    """Read a partitioned Parquet table, or only ``partition_dirs``, with the given column types.

    Partition keys are never null here, so string keys that Spark reads as null are restored to ''.
    """
    reader = spark.read.schema(schemas.to_ddl(column_types)).option(
        "basePath", base_path
    )
    df = reader.parquet(
        *(f"{base_path}/{partition_dir}" for partition_dir in partition_dirs)
    )
    string_keys = {key for key in partition_keys if column_types[key] == "string"}
    return df.selectExpr(
        *(
            f"coalesce({name}, '') AS {name}" if name in string_keys else name
            for name in column_types
        )
    )


def list_files(
    spark: SparkSession, base_path: str, key_types: Mapping[str, str]
) -> DataFrame:
    """List each Parquet ``file`` under ``base_path``, with typed partition columns parsed from its path."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    key_exprs = (
        f"CAST({partition_value_expr('path', key)} AS {dtype}) AS {key}"
        for key, dtype in key_types.items()
    )
    return reader.load(base_path).selectExpr(*key_exprs, "path AS file")


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path, for use on executors."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + remainder.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(remainder, safe='/:@')}"
    )
