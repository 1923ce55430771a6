"""Sort rows spatially along a Hilbert curve scaled to each dataset's extent.

Rows have ``lon`` and ``lat``, both null if there is no point. The grouping columns identify the dataset.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placewright.frames import with_sql_columns, join_aggregate, project, aggregate_by
from placewright.functions.text import array_of, bind, quote
from placewright.storage import materialise

_HILBERT_BITS = 16
_BITS_PER_STEP = 4
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 1_000_000

EXTENT_AGGREGATES = {
    "xmin": "min(lon)",
    "xmax": "max(lon)",
    "ymin": "min(lat)",
    "ymax": "max(lat)",
}


@cache
def _build_hilbert_lookup() -> list[int]:
    """Build a lookup table that encodes four bits of each axis per step.

    The table is indexed by orientation (transposed, reversed), x bits and y bits. Each entry holds
    the next eight bits of the key followed by the new orientation.
    """
    lookup = []
    grid_size = 1 << _BITS_PER_STEP
    for index in range(4 * grid_size * grid_size):
        orientation, x, y = (
            index // grid_size**2,
            index // grid_size % grid_size,
            index % grid_size,
        )
        key = 0
        for bit in reversed(range(_BITS_PER_STEP)):
            x_bit, y_bit = ((axis >> bit ^ orientation) & 1 for axis in (x, y))
            if orientation & 2:
                x_bit, y_bit = y_bit, x_bit
            quadrant = 3 * x_bit ^ y_bit
            key = key * 4 + quadrant
            orientation ^= (2, 0, 0, 3)[quadrant]
        lookup.append(key * 4 + orientation)
    return lookup


def _cell(value: str, min_value: str, max_value: str) -> str:
    scaled = f"floor(({value} - {min_value}) / ({max_value} - {min_value}) * {2**_HILBERT_BITS - 1})"
    return f"IF({max_value} > {min_value}, {scaled}, IF({value} IS NULL, NULL, 0L))"


def dataset_extents(
    df: DataFrame, group_keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute ``n_rows``, the bounding box and any additional aggregates for each dataset."""
    return aggregate_by(
        df, group_keys, **{"n_rows": "count(*)", **EXTENT_AGGREGATES, **aggregates}
    )


def with_hilbert_key(
    df: DataFrame, extents: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add the columns of ``extents`` and ``hilbert_key``, which is null for rows without a point.

    The curve runs through a 65536 by 65536 grid from the south-west to the south-east corner.
    """
    cells = with_sql_columns(
        join_aggregate(df, extents, group_keys),
        cell_x=_cell("lon", "xmin", "xmax"),
        cell_y=_cell("lat", "ymin", "ymax"),
    )
    grid_size = 1 << _BITS_PER_STEP
    lookup = f"from_json('{_build_hilbert_lookup()}', 'array<int>')"
    x, y = (
        f"(shiftright({cell}, shift) & {grid_size - 1})"
        for cell in ("cell_x", "cell_y")
    )
    next_state = f"(state & -4) * {grid_size**2} + {lookup}[int(((state & 3) * {grid_size} + {x}) * {grid_size} + {y})]"
    shifts = f"sequence({_HILBERT_BITS - _BITS_PER_STEP}, 0, -{_BITS_PER_STEP})"
    key = f"shiftright(aggregate({shifts}, 0L, (state, shift) -> {next_state}), 2)"
    return project(cells, "* EXCEPT (cell_x, cell_y)", hilbert_key=key)


def _sort_key(group_keys: Sequence[str], tiebreakers: Sequence[str]) -> list[str]:
    return [*group_keys, f"coalesce(hilbert_key, {4**_HILBERT_BITS}L)", *tiebreakers]


class HilbertRanges(NamedTuple):
    """Balanced sort-key ranges: their ``count``, and SQL for a row's range index (``number``)."""

    count: int
    number: str


def compute_hilbert_ranges(
    df: DataFrame,
    n_rows: int,
    extents: DataFrame,
    group_keys: Sequence[str],
    tiebreakers: Sequence[str],
    n_ranges: int,
) -> HilbertRanges:
    """Estimate ranges from a bounded sample, which affects partition boundaries but not row order.

    Spark's built-in range partitioning would read every column of every row just to sample the key.
    """
    if n_ranges == 1:
        return HilbertRanges(1, "0")
    key = f"struct({', '.join(_sort_key(group_keys, tiebreakers))})"
    sample_size = min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES)
    sample = df.sample(sample_size / max(n_rows, sample_size), seed=0)
    sampled_keys = project(with_hilbert_key(sample, extents, group_keys), sort_key=key)
    quantiles = f"transform(sequence(1L, {n_ranges - 1}), n -> get(sorted, int(n * size(sorted) DIV {n_ranges})))"
    (bounds_json,) = sampled_keys.selectExpr(
        f"to_json({bind(quantiles, sorted='sort_array(collect_list(sort_key))')})"
    ).first()

    bounds = f"from_json({quote(bounds_json)}, 'array<{sampled_keys.dtypes[0][1]}>')"
    steps = array_of(
        str(1 << bit) for bit in reversed(range((n_ranges - 1).bit_length()))
    )
    binary_search = f"aggregate({steps}, 0, (at, step) -> IF(get({bounds}, at + step - 1) <= own, at + step, at))"
    return HilbertRanges(n_ranges, bind(binary_search, own=key))


def sort_by_hilbert_key(
    df: DataFrame,
    group_keys: Sequence[str],
    tiebreakers: Sequence[str],
    ranges: HilbertRanges | None = None,
) -> DataFrame:
    """Range-partition and sort rows by dataset, ``hilbert_key`` and the ``tiebreakers`` columns.

    Ranges follow the data distribution, so a large dataset or a dense city spans many partitions.
    """
    sort_columns = [F.expr(expr) for expr in _sort_key(group_keys, tiebreakers)]
    if ranges is None:
        return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    with_range_id = with_sql_columns(df, curve_range=ranges.number)
    return with_range_id.repartitionById(
        ranges.count, col("curve_range")
    ).sortWithinPartitions(*sort_columns)


def with_row_numbers(sorted_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Number the rows of each dataset from 1, given rows sorted by ``sort_by_hilbert_key``.

    A window per dataset would run the whole dataset in a single task. Instead, each partition numbers
    its own rows, then adds an offset from the cumulative per-partition row counts.
    """
    numbered = materialise(
        with_sql_columns(
            sorted_df,
            slice="spark_partition_id()",
            serial="monotonically_increasing_id()",
        )
    )
    partition_stats = aggregate_by(
        numbered, [*group_keys, "slice"], n="count(*)", first_serial="min(serial)"
    )
    preceding_count = (
        f"sum(n) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY slice) - n"
    )
    offsets = project(
        partition_stats,
        *group_keys,
        "slice",
        shift=f"{preceding_count} - first_serial + 1",
    )
    with_offsets = numbered.join(materialise(offsets), [*group_keys, "slice"])
    return project(
        with_offsets, "* EXCEPT (slice, serial, shift)", position="serial + shift"
    )
