"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Rows are ordered by a pseudo-random key. Each pass over a narrow table of keys and sizes counts the
exact bytes between candidate boundaries, and adds finer probes wherever a splitter is still too
far from its target. The documents themselves are shuffled only once.
"""

import json
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    from_json,
    get,
    lit,
    row_number,
    when,
)

from placewright import storage
from placewright.frames import project, aggregate_by
from placewright.llm.documents import TEXT, TEXT_HASH, temp_column_name, staging

_DOC_SIZE_BYTES = f"bigint(octet_length({TEXT})) + 1"

# A key's high bits come from the text hash and its low bits from the id hash, so duplicate texts
# sort together but a splitter can still fall between them.
_TEXT_BITS, _ID_BITS = 36, 26
_KEY_SPACE_SIZE = 1 << (_TEXT_BITS + _ID_BITS)
_PROBES_PER_SPLITTER = 4
_MIN_PROBES_PER_PASS = 4096


class _Histogram(NamedTuple):
    """Sorted non-empty key ranges, with cumulative byte and row counts before each range and at the end."""

    low: np.ndarray
    high: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray

    @property
    def edges(self) -> np.ndarray:
        return np.append(self.low, _KEY_SPACE_SIZE)

    def range_at(self, targets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bytes_below, targets, side="right") - 1

    def nearest_edge(self, targets: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            (self.bytes_below[:-1] + self.bytes_below[1:]) / 2, targets
        )


def _sort_key(seed: int) -> str:
    text_hash = f"shiftrightunsigned(xxhash64({seed}, {TEXT}), {64 - _TEXT_BITS})"
    return f"shiftleft({text_hash}, {_ID_BITS}) | shiftrightunsigned(xxhash64({seed}, doc_id), {64 - _ID_BITS})"


def _array_literal(values: np.ndarray) -> Column:
    return from_json(lit(json.dumps(values.tolist())), "array<bigint>")


def _bucket_index(key: Column, bounds: np.ndarray) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = _array_literal(bounds)
    steps = array(*(lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))))

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def _build_histogram(keys: DataFrame, probes: np.ndarray) -> _Histogram:
    bucketed = keys.withColumn("range", _bucket_index(col("key"), probes))
    totals = aggregate_by(
        bucketed,
        ["range"],
        low="min(key)",
        high="max(key)",
        size="sum(size)",
        rows="count(*)",
    )
    _, low, high, byte_counts, row_counts = (
        np.array(sorted(totals.collect()), np.int64).reshape(-1, 5).T
    )
    return _Histogram(
        low, high, np.append(0, byte_counts.cumsum()), np.append(0, row_counts.cumsum())
    )


def _generate_probes(low: int, high: int, count: int) -> list[int]:
    """Return evenly spaced keys in ``(low, high]``, aligned to text hashes if the range spans several."""
    shift = _ID_BITS if low >> _ID_BITS < high >> _ID_BITS else 0
    first, last = low >> shift, high >> shift
    return [(last - (last - first) * step // count) << shift for step in range(count)]


def _refine_histogram(
    keys: DataFrame, histogram: _Histogram, targets, max_errors, max_doc_size: int
) -> _Histogram:
    """Add probes until each target has an edge within ``max_errors`` bytes, or no edge can get closer."""
    while len(histogram.low):
        buckets = histogram.range_at(targets)
        low = histogram.low[buckets]
        high = histogram.high[buckets]
        error = np.abs(histogram.bytes_below[histogram.nearest_edge(targets)] - targets)
        has_multiple_texts = low >> _ID_BITS < high >> _ID_BITS
        is_oversized_group = (low < high) & (error > max_doc_size / 2)
        to_refine = buckets[
            (error > max_errors) & (has_multiple_texts | is_oversized_group)
        ]
        if not len(to_refine):
            break
        probes_per_splitter = max(
            _PROBES_PER_SPLITTER, _MIN_PROBES_PER_PASS // len(to_refine)
        )
        probes = [
            _generate_probes(
                int(histogram.low[i]),
                int(histogram.high[i]),
                probes_per_splitter * int(n_splitters),
            )
            for i, n_splitters in zip(*np.unique(to_refine, return_counts=True))
        ]
        histogram = _build_histogram(
            keys,
            np.unique(np.concatenate([low, histogram.edges[buckets + 1], *probes])),
        )
    return histogram


def assign_shards(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.002,
    task_bytes: int = 256 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot``, a contiguous index within the shard.

    Each shard's byte size is within ``tolerance`` of the mean, or within the size of the largest
    document if that is greater. Duplicate texts are adjacent, and are split across shards only when
    needed to meet that guarantee. Each shard is sorted in partitions of about ``task_bytes`` or less,
    with slot offsets taken from the histogram, so no task has to hold a whole shard or a whole group
    of duplicates. The order depends on ``seed`` and is independent of input partitioning.

    Null text is treated as empty, and a null id like any other id. Rows with the same id and text get
    consecutive slots in one shard, so they are balanced as a single document. With few rows or one
    very long text, some shards may be empty. Empty input returns an empty result, and the added
    columns overwrite input columns of the same names.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    spark = docs.sparkSession
    with staging(spark):
        keys = storage.materialise(
            project(docs, key=_sort_key(seed), size=_DOC_SIZE_BYTES)
        )
        max_doc_size = keys.agg(F.max("size")).first()[0]
        histogram = _build_histogram(
            keys, np.unique(_generate_probes(0, _KEY_SPACE_SIZE, _MIN_PROBES_PER_PASS))
        )

        total_bytes = int(histogram.bytes_below[-1])
        n_tasks = max(
            total_bytes / task_bytes,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        partitions_per_shard = math.ceil(n_tasks / shards)
        partitions = np.arange(shards * partitions_per_shard)
        targets = partitions / len(partitions) * total_bytes
        max_errors = np.where(
            partitions % partitions_per_shard == 0,
            tolerance / 2 * total_bytes / shards,
            total_bytes / len(partitions) / 4,
        )
        histogram = _refine_histogram(
            keys,
            histogram,
            targets[::partitions_per_shard],
            max_errors[::partitions_per_shard],
            max_doc_size,
        )
        shard_edges = histogram.edges[
            histogram.nearest_edge(targets[::partitions_per_shard])
        ]
        shard_offsets = histogram.rows_below[
            histogram.nearest_edge(targets[::partitions_per_shard])
        ]
        histogram = _refine_histogram(
            keys, histogram, targets, max_errors, max_doc_size
        )

    # Shard boundaries are fixed first, so the partition count cannot change a document's assignment.
    edge_indices = histogram.nearest_edge(targets)
    shard_ids = partitions // partitions_per_shard
    start = shard_edges[shard_ids]
    end = np.append(shard_edges, _KEY_SPACE_SIZE)[shard_ids + 1]
    splitters = np.where(
        partitions % partitions_per_shard == 0,
        start,
        histogram.edges[edge_indices].clip(start, end),
    )
    slot_offsets = np.where(
        splitters == start,
        0,
        histogram.rows_below[edge_indices] - shard_offsets[shard_ids],
    )
    return _repartition_by_splitters(
        docs, _sort_key(seed), splitters, slot_offsets, partitions_per_shard
    )


def _repartition_by_splitters(
    docs: DataFrame, sort_key: str, splitters, slot_offsets, partitions_per_shard: int
) -> DataFrame:
    key_col = temp_column_name()
    partition_col = temp_column_name()
    keyed = docs.withColumn(key_col, expr(sort_key))
    keyed = keyed.withColumn(partition_col, _bucket_index(col(key_col), splitters) - 1)
    window = Window.partitionBy(partition_col).orderBy(
        key_col, "doc_id", expr(TEXT_HASH)
    )
    shard_columns = {
        "size": expr(_DOC_SIZE_BYTES),
        "shard": expr(f"int({partition_col} DIV {partitions_per_shard})"),
        "slot": get(_array_literal(slot_offsets), col(partition_col))
        + row_number().over(window)
        - 1,
    }
    return (
        keyed.repartitionById(len(splitters), col(partition_col))
        .withColumns(shard_columns)
        .drop(key_col, partition_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new ``path`` as Parquet, partitioned by shard.

    Reading a shard's files in filename order returns its rows in slot order.
    """
    with storage.publishing(sharded.sparkSession, path) as staging_path:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_path)
