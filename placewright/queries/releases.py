"""Jobs and audits on published places, with datasets keyed by build and region."""

from pyspark.sql import DataFrame, SparkSession

from placewright import storage
from placewright.frames import with_sql_columns, project, aggregate_by
from placewright.functions.places import CATEGORY, HAS_POINT, POINT
from placewright.operators import audits, changes, duplicates, ordering
from placewright.operators.compiler import Mappings, with_country_code
from placewright.plans import refresh
from placewright.plans.publish import publish_places, summarise_provenance
from placewright.plans.recategorise import recategorise_release
from placewright.sources.geoparquet import ROW_NO, read_footers, read_places
from placewright.sources.tables import read_table, table_path

OLD_BUILD, NEW_BUILD = 1, 2
DATASET_KEY_TYPES = {"build_no": "int", "region": "string"}
DATASET_KEYS = tuple(DATASET_KEY_TYPES)
_FOOTER_METADATA = {"compiler_version": "build_no", "country_code": "max(country_code)"}


def published_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published places from all builds."""
    return read_table(spark, data_dir, "published_places")


def _load_numbered_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_sql_columns(published_places(spark, data_dir), row_no=ROW_NO)


def _split_by_build(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    return places.filter(f"build_no = {OLD_BUILD}"), places.filter(
        f"build_no = {NEW_BUILD}"
    )


def _load_places_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_country_code(
        _load_numbered_places(spark, data_dir),
        read_table(spark, data_dir, "map_regions"),
    )


def write_release(spark: SparkSession, data_dir: str) -> str:
    """Publish every dataset under a new shared path, and return that path."""
    output = storage.new_shared_path(spark, "release")
    publish_places(
        _load_places_with_country(spark, data_dir),
        output,
        DATASET_KEYS,
        ties=["row_no"],
        **_FOOTER_METADATA,
    )
    return output


def recategorize_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every dataset with the current rules and taxonomy, and report each place's category changes."""
    output = storage.new_shared_path(spark, "recategorised")
    mappings = Mappings.from_tables(
        *(
            read_table(spark, data_dir, f"category_{suffix}")
            for suffix in ("rules", "paths")
        )
    )
    recategorised = recategorise_release(
        _load_places_with_country(spark, data_dir),
        output,
        DATASET_KEYS,
        mappings,
        ["row_no"],
        **_FOOTER_METADATA,
    )
    category_exprs = (
        f"{CATEGORY} AS category",
        "taxonomy.alternates",
        "taxonomy.hierarchy",
    )
    return recategorised.selectExpr(
        *DATASET_KEYS, "id", "old_category", *category_exprs, "change"
    )


def write_geoparquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dataset as sorted GeoParquet, and report its extent and its row, id and file counts."""
    published = read_places(spark, write_release(spark, data_dir), DATASET_KEY_TYPES)
    return aggregate_by(
        project(published, *DATASET_KEYS, "id", **POINT, file="_metadata.file_name"),
        DATASET_KEYS,
        n_rows="count(*)",
        n_ids="count(DISTINCT id)",
        **ordering.EXTENT_AGGREGATES,
        n_files="int(count(DISTINCT file))",
    )


def release_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the release, then report each dataset's licence and freshness using only its Parquet footers."""
    footers = read_footers(spark, write_release(spark, data_dir), DATASET_KEY_TYPES)
    metadata_keys = (
        "source",
        "attribution",
        "compiler_version",
        "country_code",
        "osm_data_timestamp",
        "license",
        "exported_at",
    )
    return summarise_provenance(footers, DATASET_KEYS, metadata_keys)


def merge_place_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the regions of each build into one sorted dataset, and count its rows per id."""
    output = storage.new_shared_path(spark, "merged")
    places = _load_numbered_places(spark, data_dir)
    publish_places(
        places, output, ["build_no"], ties=["row_no"], compiler_version="build_no"
    )
    merged = read_places(spark, output, {"build_no": "int"})
    return aggregate_by(
        merged, ["build_no", "id"], copies="count(*)", max_version="max(version)"
    )


def refresh_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the old build, merge in the new one, and report each region's current build, row count and id changes."""
    output = storage.new_shared_path(spark, "refreshed")
    old, new = _split_by_build(_load_numbered_places(spark, data_dir))
    refresh.merge_build(old, output, OLD_BUILD, ties=["row_no"])
    refresh.merge_build(new, output, NEW_BUILD, ties=["row_no"])
    row_counts = aggregate_by(
        refresh.read_current(spark, output), ["region", "build_no"], n_rows="count(*)"
    )
    return row_counts.join(
        changes.count_id_changes(old, new, ["region"]), "region", "left"
    ).fillna(0)


def dataset_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's row count and bounding box, which map viewers use as the initial viewport."""
    return ordering.dataset_extents(
        with_sql_columns(published_places(spark, data_dir), **POINT), DATASET_KEYS
    )


def hilbert_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's position along a Hilbert curve over its dataset's extent."""
    points = with_sql_columns(
        _load_numbered_places(spark, data_dir).filter(HAS_POINT), **POINT
    )
    extents = storage.materialise(ordering.dataset_extents(points, DATASET_KEYS))
    keyed = ordering.with_hilbert_key(points, extents, DATASET_KEYS)
    projected = keyed.select(*DATASET_KEYS, "id", "hilbert_key", "row_no")
    ordered = ordering.sort_by_hilbert_key(projected, DATASET_KEYS, ["id", "row_no"])
    return ordering.with_row_numbers(ordered, DATASET_KEYS).select(
        *DATASET_KEYS, "position", "id", "hilbert_key"
    )


def audit_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's violations of the release invariants. Fail if the stored schema does not match."""
    raw_places = spark.read.parquet(table_path(data_dir, "published_places"))
    return audits.audit_places(raw_places, DATASET_KEYS)


def diff_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places that the new build adds, removes or changes in any column."""
    return changes.diff_places(
        *_split_by_build(published_places(spark, data_dir)), ["region"]
    )


def fingerprint_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each region has the same ids, categories and positions in both builds."""
    return changes.compare_fingerprints(
        *_split_by_build(published_places(spark, data_dir)), ["region"]
    )


def deduplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate places within each grid cell, keeping one representative record per venue."""
    places = published_places(spark, data_dir).selectExpr(
        *DATASET_KEYS,
        "id",
        "confidence",
        "coalesce(version, 1) AS version",
        "bbox",
        *(f"struct({name}.primary) AS {name}" for name in ("names", "categories")),
    )
    return duplicates.deduplicate(places, DATASET_KEYS).drop(
        "bbox", "names", "categories"
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each id to a cluster of same-named places within 100 metres, across all regions of a build."""
    return duplicates.cluster_duplicates(
        published_places(spark, data_dir), ["build_no"]
    )


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fill rate of each attribute per dataset."""
    return audits.column_coverage(published_places(spark, data_dir), DATASET_KEYS)


def confidence_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dataset's confidence bands with their calibration targets."""
    return audits.confidence_distribution(
        published_places(spark, data_dir), DATASET_KEYS
    )


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics per dataset and confidence tier."""
    return audits.quality_profile(published_places(spark, data_dir), DATASET_KEYS)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent categories per dataset and per build. Build-level rows have a null region."""
    return audits.top_categories(published_places(spark, data_dir), DATASET_KEYS)


def category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each dataset's places to the category groups used for map display."""
    taxonomy = read_table(spark, data_dir, "category_paths")
    return audits.category_groups(
        published_places(spark, data_dir), taxonomy, DATASET_KEYS
    )
