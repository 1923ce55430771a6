"""Compile OpenStreetMap data into GeoParquet datasets of places, and check the result.

An input whose name ends in .parquet is read as a table; any other as text or CSV. No command
replaces an existing output.
"""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from placewright import __version__, schemas, storage
from placewright.errors import PublishError, QualityGateError
from placewright.extract import Extract
from placewright.frames import with_sql_columns, aggregate_by
from placewright.functions.confidence import DEFAULT_YEAR
from placewright.functions.places import COUNTRY
from placewright.functions.text import quote
from placewright.operators.audits import audit_places
from placewright.operators.categories import RuleBook
from placewright.operators.changes import diff_places
from placewright.operators.compiler import Mappings
from placewright.operators.elements import prefilter
from placewright.operators.taxonomy import lint_mappings
from placewright.operators.zones import Zones
from placewright.plans import landmarks, refresh, world, zones
from placewright.plans.compile import Build, compile_export, convert_pbf_files
from placewright.plans.publish import publish_places
from placewright.plans.recategorise import recategorise_release
from placewright.plans.serving import serve_views
from placewright.sources import mappings, pbf
from placewright.sources.extracts import read_extract, write_extract
from placewright.sources.geojson import (
    parse_features,
    read_text_lines,
    repartition_lines,
)
from placewright.sources.geoparquet import ROW_NO, read_place_files, read_places
from placewright.sources.tables import TABLE_SCHEMAS, read_map, table_path
from placewright.streaming import funnel, ingest, upsert
from placewright.streaming.chunks import Landing
from placewright.streaming.compile import compile_stream

log = logging.getLogger(__name__)

Options = argparse.Namespace

_MAX_ROWS_SHOWN = 500
_REGION_PARTITION_SCHEMA = {"region": "string"}


def _require_path(spark: SparkSession, path: str) -> str:
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    return path


def _try_read_parquet(
    spark: SparkSession, path: str | None, schema: str
) -> DataFrame | None:
    """Read ``path`` as Parquet, or return None if it is unset or has no .parquet suffix."""
    if path and _require_path(spark, path).rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    return None


def _read_lines(spark: SparkSession, path: str | None, region: str) -> DataFrame:
    if path is None:
        return spark.read.schema(schemas.TEXT_LINES).parquet()
    return _try_read_parquet(spark, path, schemas.TEXT_LINES) or read_text_lines(
        spark, path, region
    )


def _read_rules(spark: SparkSession, options: Options) -> DataFrame:
    table = _try_read_parquet(spark, options.rules, schemas.CATEGORY_RULES)
    return table or mappings.read_rules(spark, options.rules, options.separator)


def _read_taxonomy(spark: SparkSession, options: Options) -> DataFrame:
    table = _try_read_parquet(spark, options.taxonomy, schemas.CATEGORY_PATHS)
    return table or mappings.read_taxonomy(spark, options.taxonomy, options.separator)


def _read_regions(spark: SparkSession, path: str | None) -> DataFrame | None:
    return path and spark.read.schema(schemas.REGIONS).parquet(
        _require_path(spark, path)
    )


def _open_osm_source(spark: SparkSession, path: str) -> Extract | pbf.PbfFiles:
    """Open ``path`` as element tables, ``prefilter`` output, or PBF files named after their regions."""
    if storage.exists(spark, table_path(path, "map_nodes")):
        return read_map(spark, path)
    if storage.list_children(spark, path, "region="):
        return read_extract(spark, path)
    return pbf.PbfFiles.at(spark, path)


def _read_osm_extract(spark: SparkSession, options: Options) -> Extract:
    source = _open_osm_source(spark, options.input)
    if isinstance(source, Extract):
        return source
    loaded = pbf.load(source)
    _fail_on_findings(
        loaded.report.filter("NOT readable"),
        options,
        "damaged files would leave their regions empty",
    )
    return loaded.pooled()


def _read_export(spark: SparkSession, options: Options) -> DataFrame:
    return repartition_lines(
        _read_lines(spark, options.input, options.region), options.parse_tasks
    )


def _create_build(spark: SparkSession, options: Options) -> Build:
    return Build(
        Mappings.from_tables(
            _read_rules(spark, options), _read_taxonomy(spark, options), options.year
        ),
        regions=_read_regions(spark, options.regions),
        country_code=options.country_code,
        spatial_filter=options.spatial_filter,
        version=options.build_version,
    )


def _report_rows(rows: DataFrame, options: Options) -> int:
    """Write all rows to ``--report`` if set, show a preview, and return the total row count."""
    materialised = storage.materialise(rows)
    if options.report:
        with storage.publishing(rows.sparkSession, options.report) as staging_path:
            materialised.write.parquet(staging_path)
    if count := materialised.count():
        materialised.sort(*materialised.columns[:2]).show(
            _MAX_ROWS_SHOWN, truncate=False
        )
    if count > _MAX_ROWS_SHOWN:
        log.warning(
            "showing %d of %d rows; all go to %s",
            _MAX_ROWS_SHOWN,
            count,
            options.report or "--report",
        )
    return count


def _fail_on_findings(findings: DataFrame, options: Options, message: str) -> None:
    if _report_rows(findings, options):
        raise QualityGateError(message)


def _compile(spark: SparkSession, options: Options) -> None:
    """compile a GeoJSON sequence export into one dataset per region"""
    relations = _read_lines(spark, options.relations, options.region)
    compile_export(
        _read_export(spark, options),
        relations,
        options.output,
        _create_build(spark, options),
    )


def _ingest(spark: SparkSession, options: Options) -> None:
    """stream the text exports in region=<name> folders into staged places and a quarantine"""
    input_dir = _require_path(spark, options.input)
    relations = _read_lines(spark, options.relations, options.region)
    ingest.ingest_exports(
        input_dir,
        relations,
        options.work,
        _create_build(spark, options),
        options.chunk_bytes,
    )


def _open_landing(spark: SparkSession, options: Options) -> Landing:
    return Landing(
        spark, _require_path(spark, options.landing), options.files_per_chunk
    )


def _land(spark: SparkSession, options: Options) -> None:
    """add a GeoJSON sequence export to the landing folder that the streaming commands read"""
    Landing.replay(_read_lines(spark, options.input, options.region), options.landing)


def _stream(spark: SparkSession, options: Options) -> None:
    """compile a landing folder chunk by chunk, resuming after a stop"""
    relations = _read_lines(spark, options.relations, options.region)
    compile_stream(
        _open_landing(spark, options),
        relations,
        options.work,
        options.output,
        _create_build(spark, options),
    )


def _funnel(spark: SparkSession, options: Options) -> None:
    """update and show the counts of kept and rejected lines in a landing folder"""
    funnel.update_funnel(_open_landing(spark, options), options.work)
    _report_rows(funnel.read_funnel(spark, options.work), options)


def _upsert(spark: SparkSession, options: Options) -> None:
    """apply the new files of a landing folder to a worldwide table of current places"""
    rules = RuleBook.from_rules(_read_rules(spark, options))
    upsert.upsert_places(
        _open_landing(spark, options), rules, options.work, options.year
    )


def _convert(spark: SparkSession, options: Options) -> None:
    """convert a PBF file, or a folder of them, into one dataset per file"""
    convert_pbf_files(
        pbf.PbfFiles.at(spark, options.input),
        options.output,
        _create_build(spark, options),
    )


def _prefilter(spark: SparkSession, options: Options) -> None:
    """shrink PBF files or element tables to what places need"""
    write_extract(prefilter(_read_osm_extract(spark, options)), options.output)


def _zones(spark: SparkSession, options: Options) -> None:
    """compile PBF files or element tables in three longitude zones and merge them"""
    extract = _read_osm_extract(spark, options)
    build = _create_build(spark, options)
    zones.compile_zones(
        extract, f"{options.work}/zones", build, Zones(cuts=tuple(options.cuts))
    )
    zones.merge_zones(spark, f"{options.work}/zones", options.output, build)


def _world(spark: SparkSession, options: Options) -> None:
    """build every listed region from PBF files, element tables or extracts, resuming after a stop"""
    resuming = storage.exists(spark, f"{options.work}/extracts") and not storage.exists(
        spark, options.input
    )
    source = None if resuming else _open_osm_source(spark, options.input)
    manifest = world.build_release(
        source, options.work, options.output, _create_build(spark, options)
    )
    _report_rows(manifest, options)
    if not manifest.filter(world.HOLDS_BACK_RELEASE).isEmpty():
        raise QualityGateError(
            "the release is withheld until no download is damaged or missing"
        )


def _landmarks(spark: SparkSession, options: Options) -> None:
    """build the per-country landmark datasets from a GeoJSON sequence export"""
    features = parse_features(_read_export(spark, options))
    staged = landmarks.stage_landmarks(features, _read_regions(spark, options.regions))
    landmarks.publish_landmarks(staged, options.output, options.build_version)


def _merge(spark: SparkSession, options: Options) -> None:
    """merge place datasets into one sorted dataset"""
    places = read_place_files(
        spark, *(_require_path(spark, path) for path in options.inputs)
    )
    publish_places(
        with_sql_columns(places, region=quote(options.region), row_no=ROW_NO),
        options.output,
        ["region"],
        ties=["row_no"],
        compiler_version=quote(options.build_version),
        country_code=quote(options.country_code or ""),
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """merge the region datasets of a new build into a long-lived release"""
    places = with_sql_columns(
        read_places(
            spark, _require_path(spark, options.input), _REGION_PARTITION_SCHEMA
        ),
        row_no=ROW_NO,
    )
    n_merged = refresh.merge_build(
        places,
        options.output,
        options.build_no,
        ties=["row_no"],
        country_code=f"max({COUNTRY})",
    )
    log.info(
        "merged %d region(s) that build %d did not have yet", n_merged, options.build_no
    )


def _recategorise(spark: SparkSession, options: Options) -> None:
    """publish region datasets again with categories from the current rules and taxonomy"""
    places = read_places(
        spark, _require_path(spark, options.input), _REGION_PARTITION_SCHEMA
    )
    build = _create_build(spark, options)
    changes = recategorise_release(
        build.with_country_code(with_sql_columns(places, row_no=ROW_NO)),
        options.output,
        ["region"],
        build.mappings,
        ties=["row_no"],
        compiler_version=quote(build.version),
        country_code="max(country_code)",
    )
    _report_rows(
        aggregate_by(changes, ["region", "change"], n_places="count(*)"), options
    )


def _serve(spark: SparkSession, options: Options) -> None:
    """answer a Parquet table of map views from region datasets, reading only what they reach"""
    views = spark.read.schema(TABLE_SCHEMAS["map_views"]).parquet(
        _require_path(spark, options.views)
    )
    _report_rows(
        serve_views(
            views, _require_path(spark, options.input), _REGION_PARTITION_SCHEMA
        ),
        options,
    )


def _lint(spark: SparkSession, options: Options) -> None:
    """fail if the category mappings have orphans, blanks or duplicates"""
    findings = lint_mappings(
        _read_rules(spark, options), _read_taxonomy(spark, options)
    )
    _fail_on_findings(findings, options, "the category mappings have problems")


def _audit(spark: SparkSession, options: Options) -> None:
    """fail if a published dataset breaks the place schema or an invariant"""
    places = spark.read.parquet(_require_path(spark, options.input))
    partition_cols = [
        name for name in places.columns if name not in schemas.PLACE_TYPES
    ]
    _fail_on_findings(
        audit_places(places, partition_cols).filter("NOT passed"),
        options,
        "some datasets failed the audit",
    )


def _diff(spark: SparkSession, options: Options) -> None:
    """fail if two outputs do not hold the same places"""
    old, new = (
        read_place_files(spark, _require_path(spark, path))
        for path in (options.old, options.new)
    )
    _fail_on_findings(diff_places(old, new, []), options, "the outputs differ")


_ARGUMENT_SPECS = {
    "inputs": {"nargs": "+"},
    "--relations": {"help": "relations as OPL text"},
    "--region": {
        "default": "extract",
        "help": "region of an input that has no region column",
    },
    "--rules": {"required": True, "help": "category rules"},
    "--taxonomy": {"required": True, "help": "category paths"},
    "--separator": {"default": ",", "help": "field separator of both CSV files"},
    "--regions": {
        "help": "Parquet table of regions with their country codes and borders"
    },
    "--country-code": {
        "help": "country code of all places, instead of that of their region"
    },
    "--spatial-filter": {"help": "SQL condition on a place's lon and lat"},
    "--build-version": {"default": __version__, "help": "recorded in the footers"},
    "--year": {
        "type": int,
        "default": DEFAULT_YEAR,
        "help": "year that ages are counted from",
    },
    "--work": {"required": True, "help": "shared folder for intermediate results"},
    "--files-per-chunk": {"type": int, "default": 64},
    "--cuts": {
        "type": float,
        "nargs": 2,
        "default": Zones().cuts,
        "help": "longitudes between the zones",
    },
    "--chunk-bytes": {"type": int, "default": ingest.CHUNK_BYTES},
    "--parse-tasks": {
        "type": int,
        "default": 0,
        "help": "spread an unsplittable export over so many tasks",
    },
    "--report": {
        "help": "new Parquet table for all rows, of which only the first are shown"
    },
    "--build-no": {"type": int, "required": True},
}
_MAPPING_ARGS = "--rules --taxonomy --separator"
_BUILD_ARGS = f"{_MAPPING_ARGS} --country-code --spatial-filter --build-version --year"
_COMMANDS: dict[Callable[[SparkSession, Options], None], str] = {
    _compile: f"input output --relations --region --regions --parse-tasks {_BUILD_ARGS}",
    _ingest: f"input --work --chunk-bytes --relations --region --regions {_BUILD_ARGS}",
    _land: "input landing --region",
    _stream: f"landing output --work --files-per-chunk --relations --region --regions {_BUILD_ARGS}",
    _funnel: "landing --work --files-per-chunk --report",
    _upsert: "landing --work --files-per-chunk --rules --separator --year",
    _convert: f"input output --regions {_BUILD_ARGS}",
    _prefilter: "input output --report",
    _zones: f"input output --work --cuts --regions --report {_BUILD_ARGS}",
    _world: f"input regions output --work --report {_BUILD_ARGS}",
    _landmarks: "input regions output --region --parse-tasks --build-version",
    _merge: "inputs output --region --country-code --build-version",
    _refresh: "input output --build-no",
    _recategorise: f"input output --regions --report --country-code --build-version {_MAPPING_ARGS}",
    _serve: "input views --report",
    _lint: f"--report {_MAPPING_ARGS}",
    _audit: "input --report",
    _diff: "old new --report",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placewright", description=__doc__)
    parser.set_defaults(spatial_filter=None, year=DEFAULT_YEAR)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in arguments.split():
            subparser.add_argument(name, **_ARGUMENT_SPECS.get(name, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Spark configuration comes from spark-submit."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("placewright").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("placewright").getOrCreate()
    try:
        with storage.temporary_tables(spark):
            options.run(spark, options)
    except (PublishError, FileNotFoundError, FileExistsError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0
