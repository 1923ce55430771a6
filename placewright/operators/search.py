"""Run map viewport queries in batch.

A view has a ``view_id``, a bounding box, a centre (``lon``, ``lat``), a ``zoom``, optional filters,
and the ``group_keys`` columns that identify the dataset it queries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from placewright.frames import (
    with_sql_columns,
    join_aggregate,
    project,
    aggregate_by,
    top_n_per_group,
    union_by_name,
)
from placewright.functions import places as place
from placewright.functions.grid import distance_m
from placewright.functions.text import (
    all_of,
    any_of,
    case_when,
    literal,
    normalise_name,
)
from placewright.operators.containment import points_in_boxes, with_cell_size
from placewright.operators.descent import descend, farthest_corner, nearest_spot
from placewright.operators.ordering import EXTENT_AGGREGATES
from placewright.storage import materialise, temporary_tables

# Maximum places per view: none when zoomed out, a sample from zoom 12, nearly all from zoom 16.
_SAMPLE_LIMIT = case_when(
    ("zoom < 12", 0),
    ("zoom < 16", "greatest(coalesce(sample_limit, 500), 0)"),
    otherwise=10_000,
)
_SAMPLE_BUCKET_BITS = 10

# Maximum number of bounding boxes pushed down to the scan. Together they cover all views.
_COVERING_BOXES = 4

# The minimal place schema that view queries read.
SEARCH_COLUMN_TYPES = {
    **dict.fromkeys(("id", "opening_hours", "wheelchair", "cuisine"), "string"),
    **dict.fromkeys(("websites", "phones", "emails"), "array<string>"),
    **dict.fromkeys(("names", "categories"), "struct<primary:string>"),
    "brand": "struct<names:struct<primary:string>>",
    "bbox": "struct<xmin:double,ymin:double>",
    "confidence": "double",
}

_CENTRE_COLUMNS = ("centre_lon", "centre_lat")
_FILTERS = {
    "wanted_name": f"nullif({normalise_name('name_text')}, '')",
    "wanted_category": "category",
    "quality": "quality",
    "needs": "needs",
}
_SEARCH_ATTRIBUTES = {
    "name": f"lower({place.NAME})",
    "category": place.CATEGORY,
    "score": place.CONFIDENCE,
    **{
        f"has_{detail}": condition
        for detail, condition in place.DETAIL_CONDITIONS.items()
    },
}
_PASSES_FILTERS = all_of(
    "(wanted_category IS NULL OR category = wanted_category)",
    "(wanted_name IS NULL OR contains(name, wanted_name))",
    case_when(
        *(
            (f"quality = '{tier}'", f"score >= {threshold}D")
            for tier, threshold in place.TIER_THRESHOLDS.items()
        ),
        ("quality = 'low'", f"score < {min(place.TIER_THRESHOLDS.values())}D"),
        otherwise="quality IS NULL",
    ),
    case_when(
        *((f"needs = '{d}'", f"has_{d}") for d in place.DETAIL_CONDITIONS),
        otherwise="needs IS NULL",
    ),
)


def _select_searchable_places(
    places: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    located_places = places.filter(place.HAS_POINT)
    return project(
        located_places,
        *group_keys,
        "id",
        lon="bbox.xmin",
        lat="bbox.ymin",
        **_SEARCH_ATTRIBUTES,
    )


def _range_predicate(name: str, bounds: Sequence) -> str:
    return f"{name} >= {literal(bounds[0])} AND {name} <= {literal(bounds[1])}"


def _build_pushdown_filter(
    views: DataFrame, group_keys: Sequence[str]
) -> tuple[str, set[float]]:
    """Return a predicate on places that can be pushed down to Parquet, and the views' cell sizes.

    Views in the same dataset and area are merged into one bounding box.
    """
    ranges = {
        **{key: (key, key) for key in group_keys},
        "bbox.xmin": ("xmin", "xmax"),
        "bbox.ymin": ("ymin", "ymax"),
    }
    box_id = f"pmod(xxhash64({', '.join(group_keys)}, floor(xmin), floor(ymin)), {_COVERING_BOXES})"
    merged_boxes = aggregate_by(
        with_sql_columns(with_cell_size(views), box=box_id),
        ["box"],
        sizes="collect_set(cell_size)",
        ranges=f"struct({', '.join(f'array(min({low}), max({high}))' for low, high in ranges.values())})",
    ).collect()
    predicates = (
        all_of(*map(_range_predicate, ranges, box.ranges)) for box in merged_boxes
    )
    return any_of("false", *predicates), {
        size for box in merged_boxes for size in box.sizes
    }


def _join_places_to_views(
    views: DataFrame, places: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    boxes = project(
        views,
        "view_id",
        *group_keys,
        *EXTENT_AGGREGATES,
        allowance=_SAMPLE_LIMIT,
        **_FILTERS,
    )
    pushdown_filter, cell_sizes = _build_pushdown_filter(boxes, group_keys)
    return points_in_boxes(
        _select_searchable_places(places.filter(pushdown_filter), group_keys),
        boxes,
        group_keys,
        cell_sizes,
    )


def count_in_views(
    views: DataFrame, places: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Count the rows in each non-empty view (``n_in_view``) and those passing its filters (``n_matching``)."""
    counts = {"n_in_view": "count(*)", "n_matching": f"count_if({_PASSES_FILTERS})"}
    return aggregate_by(
        _join_places_to_views(views, places, group_keys), ["view_id"], **counts
    )


def places_in_views(
    views: DataFrame, places: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the place ids in each view's bounding box, with their row counts as ``copies``."""
    return aggregate_by(
        _join_places_to_views(views, places, group_keys),
        ["view_id", "id"],
        copies="count(*)",
    )


def search_views(
    views: DataFrame, places: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Like ``places_in_views``, but only for rows that pass the view's filters."""
    matches = _join_places_to_views(views, places, group_keys).filter(_PASSES_FILTERS)
    return aggregate_by(matches, ["view_id", "id"], copies="count(*)")


def sample_views(
    views: DataFrame, places: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Sample each view's ids up to the limit for its zoom level, numbered by ``slot``.

    Ids are selected in hash order, so the sample is unbiased and deterministic. They are ranked
    within hash buckets, and only the buckets needed to reach the limit are sorted, so a view with
    millions of places is not processed by a single task.
    """
    ids = (
        _join_places_to_views(views, places, group_keys)
        .filter("allowance > 0")
        .select("view_id", "allowance", "id")
    )
    sample_hash = "xxhash64(view_id, id)"
    bucket = f"shiftright({sample_hash}, {64 - _SAMPLE_BUCKET_BITS})"
    bucketed_ids = materialise(with_sql_columns(ids.distinct(), bucket=bucket))
    bucket_offsets = project(
        aggregate_by(bucketed_ids, ["view_id", "bucket"], n="count(*)"),
        "view_id",
        "bucket",
        earlier="sum(n) OVER (PARTITION BY view_id ORDER BY bucket) - n",
        n_in_view="sum(n) OVER (PARTITION BY view_id)",
    )
    candidates = bucketed_ids.join(bucket_offsets, ["view_id", "bucket"]).filter(
        "earlier < allowance"
    )
    rank = (
        f"row_number() OVER (PARTITION BY view_id, bucket ORDER BY {sample_hash}, id)"
    )
    sampled = with_sql_columns(candidates, slot=f"earlier + {rank}").filter(
        "slot <= allowance"
    )
    return sampled.selectExpr("view_id", "int(slot) AS slot", "id", "n_in_view")


def _matches(
    searches: DataFrame, places: DataFrame, group_keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the places matching each ``search``. Only the lowest ``limit`` ids per position can be nearest."""
    keyed_searches = with_sql_columns(
        searches, shelf="coalesce(concat('=', wanted_category), '')"
    )
    keyed_places = with_sql_columns(
        _select_searchable_places(places, group_keys),
        shelf="explode(array(concat('=', category), ''))",
    )
    matches = (
        keyed_places.join(keyed_searches, [*group_keys, "shelf"])
        .filter(_PASSES_FILTERS)
        .select("search", "lon", "lat", "id")
    )
    return top_n_per_group(
        matches.distinct(), ["search", "lon", "lat"], "id", limit
    ).drop("rank")


def nearest_to_views(
    views: DataFrame, places: DataFrame, group_keys: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the ``limit`` ids nearest each view's centre that pass its filters, at any distance.

    Views with the same dataset and filters share a search, so places are read and filtered once.
    Each view then runs branch and bound over its search's matches. A spatial partition with enough
    ids bounds the distance by its farthest corner, and partitions beyond that bound are pruned.
    """

    def distance_from_centre(lon: str, lat: str) -> str:
        return distance_m(*_CENTRE_COLUMNS, lon, lat)

    def prune_candidates(candidates: DataFrame) -> DataFrame:
        upper_bound = f"IF(n_ids >= {limit}, {distance_from_centre(*farthest_corner(*_CENTRE_COLUMNS))}, NULL)"
        bounded = with_sql_columns(
            candidates,
            bound=f"least(bound, min({upper_bound}) OVER (PARTITION BY view_id))",
        )
        return with_sql_columns(
            bounded.filter(
                f"{distance_from_centre(*nearest_spot(*_CENTRE_COLUMNS))} <= bound"
            ),
            undecided="true",
        )

    search_keys = [*group_keys, *_FILTERS]
    centres = project(
        views, "view_id", *group_keys, centre_lon="lon", centre_lat="lat", **_FILTERS
    )
    with temporary_tables(views.sparkSession) as persist_result:
        searches = materialise(
            aggregate_by(centres, search_keys, search="min(view_id)")
        )
        probes = project(
            join_aggregate(centres, searches, search_keys),
            "view_id",
            "search",
            *_CENTRE_COLUMNS,
            bound="double('inf')",
        )
        matches = materialise(_matches(searches, places, group_keys, limit))
        levels = descend(
            matches, probes, ["search"], prune_candidates, n_ids="count(DISTINCT id)"
        )
        pairs = union_by_name(
            [
                probes.limit(0).join(matches, "search"),
                *(level.pairs for level in levels),
            ]
        )
        distances = aggregate_by(
            pairs,
            ["view_id", "id"],
            distance_m=f"min({distance_from_centre('lon', 'lat')})",
        )
        nearest = top_n_per_group(distances, ["view_id"], "distance_m, id", limit)
        return persist_result(nearest.select("view_id", "rank", "id", "distance_m"))
