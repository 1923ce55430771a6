"""Profile raw map data to guide build configuration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from placewright.extract import Extract
from placewright.frames import aggregate_by, union_by_name
from placewright.functions.text import array_of, is_finite

# A boundary's rank error is at most the extract's node count divided by this value.
_QUANTILE_ACCURACY = 1_000

# Sketch sizes for a 1.2% standard error in distinct counts, and frequencies within 0.4% of total uses.
_REGISTER_BITS = 13
_MAX_TRACKED_VALUES = 1_000


def compute_zone_boundaries(
    nodes: DataFrame, scope: Sequence[str] = ("region",), n_zones: int = 3
) -> DataFrame:
    """Return the longitudes that split each extract's nodes into zones of roughly equal size.

    Boundaries come from a mergeable quantile sketch, which avoids sorting or shuffling the extract.
    """
    quantiles = array_of(f"{n / n_zones}D" for n in range(1, n_zones))
    extract_stats = aggregate_by(
        nodes.filter(is_finite("lon")),
        scope,
        cuts=f"percentile_approx(lon, {quantiles}, {_QUANTILE_ACCURACY})",
        n_nodes="count(*)",
    )
    boundaries = extract_stats.selectExpr(
        *scope, "posexplode(cuts) AS (n, cut_lon)", "n_nodes"
    )
    return boundaries.selectExpr(*scope, "n + 1 AS cut_no", "cut_lon", "n_nodes")


def profile_tags(extract: Extract) -> DataFrame:
    """Return each tag key's usage count, with estimates of its cardinality and most frequent value.

    Names and addresses are nearly all unique, so counting values exactly would shuffle most of
    the map's text. Instead, each task emits one small, mergeable summary per key.
    """
    tags = union_by_name(
        df.selectExpr("explode(tags) AS (tag_key, value)")
        for df in extract.tables().values()
    )
    # The sketch returns nothing if no value is frequent enough, in which case any value is a valid fallback.
    most_frequent = f"get(approx_top_k(value, 1, {_MAX_TRACKED_VALUES}), 0)"
    return aggregate_by(
        tags.filter("value IS NOT NULL"),
        ["tag_key"],
        n_uses="count(*)",
        approx_values=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {_REGISTER_BITS}))",
        common_value=f"coalesce({most_frequent}.item, min(value))",
        approx_common_uses=f"coalesce({most_frequent}.count, 1)",
    )
