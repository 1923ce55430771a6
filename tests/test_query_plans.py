"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest
from placewright.queries import features, providers, releases, sites, views
from placewright.session import settings
from placewright.sources.tables import read_table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Adaptive query execution (AQE) thresholds, scaled down for test data.
EAGER_SKEW_SPLITTING = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_tag_reports_do_not_parse_coordinates(spark, data_dir, plan):
    plan_text = plan(features.confidence_scores(spark, data_dir))
    assert "coordinates" not in plan_text and "Python" not in plan_text


def test_bbox_and_build_filters_are_pushed_down_to_parquet_scan(spark, data_dir, plan):
    plan_text = plan(providers.category_counts_in_box(spark, data_dir))
    assert "GreaterThanOrEqual(bbox.xmin,5.86)" in plan_text
    assert "addresses:array<struct<country:string>>" in plan_text
    assert "EqualTo(build_no,2)" in plan(providers.compare_coverage(spark, data_dir))


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan):
    assert re.search(
        r"WindowGroupLimit .* 50, Partial",
        plan(releases.top_categories(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [views.search_places, providers.nearest_same_category, sites.building_anchors],
)
def test_spatial_joins_are_equi_joins_on_cells(spark, data_dir, plan, query):
    plan_text = plan(query(spark, data_dir))
    assert re.search(r"Join \[[^\]]*cell_x", plan_text)
    assert "CartesianProduct" not in plan_text and "NestedLoop" not in plan_text
