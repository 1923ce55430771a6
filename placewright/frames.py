"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_sql_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions over the existing ones."""
    if columns.keys().isdisjoint(map(str.lower, rows.columns)):
        return project(rows, "*", **columns)
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by new ones given as SQL expressions."""
    return rows.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in columns.items())
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as SQL expressions."""
    agg_exprs = [expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return rows.groupBy(*keys).agg(*agg_exprs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def expand_struct(
    rows: DataFrame, struct_expr: str, replacing: Sequence[str] = ()
) -> DataFrame:
    """Add the fields of a struct expression as columns, evaluating it exactly once per row.

    Catalyst's predicate pushdown inlines a projected expression wherever a filter references it,
    which could parse the same JSON line a hundred times. Filters on a generator's output are
    not pushed down, so the struct is passed through ``inline``.
    """
    star_expr = f"* EXCEPT ({', '.join(replacing)})" if replacing else "*"
    return rows.selectExpr(star_expr, f"inline(array({struct_expr}))")


def add_optimiser_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Make columns opaque to the optimiser using ``expand_struct``.

    This stops Catalyst from inlining their expressions into downstream filters and from propagating
    their constraints through joins, which takes seconds of planning time for long rules.
    """
    return expand_struct(rows, f"struct({', '.join(columns)})", replacing=columns)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in a new ``rank`` column.

    Spark also applies the limit before the shuffle, so each task shuffles few rows even for a hot key.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return with_sql_columns(rows, rank=rank).filter(f"rank <= {limit}")


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order_by, 1).drop("rank")


def join_aggregate(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over ``keys`` while allowing AQE skew join optimisation.

    A plain join would reuse the aggregate's partitioning, and adaptive execution splits skewed
    partitions only when both sides come directly from a shuffle. Using a struct as the join key
    forces a separate shuffle of the aggregate. It also makes the join null-safe.
    """
    join_key = f"struct({', '.join(keys)})"
    keyed_summary = project(
        summary, f"* EXCEPT ({', '.join(keys)})", summary_key=join_key
    )
    return rows.join(keyed_summary, expr(f"{join_key} = summary_key"), how).drop(
        "summary_key"
    )


def flag_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``repeated`` column that is true when another row has the same ``keys``.

    This makes distinct counts cheap: unique keys can be pre-aggregated before a join, so
    only duplicate keys need to be joined row by row.
    """
    duplicate_keys = aggregate_by(rows, keys, repeated="count(*) > 1").filter(
        "repeated"
    )
    return with_sql_columns(
        join_aggregate(rows, duplicate_keys, keys, "left"),
        repeated="repeated IS NOT NULL",
    )
