"""Tests for audits, comparisons, searches and predictions on small tables of published places."""

import random
from collections import Counter

import pytest
from placewright.frames import with_sql_columns
from placewright.operators import audits, changes, prediction, search
from placewright.sources.tables import read_table
from tests.support.rows import (
    assert_same_rows,
    place,
    make_places_df,
    collect_records,
    make_table,
)

DATASET_COLUMNS = ["build_no", "region"]


def test_nan_and_null_scores_have_no_band_and_unknown_tier(spark):
    rows = [
        place("a", confidence=score) for score in (0.9, 0.89, 0.8, 0.6, "NaN", None)
    ]
    places_df = make_places_df(spark, [*rows, place("a", region="south")])
    bands = audits.confidence_distribution(places_df, ["region"]).collect()
    assert {tuple(row[1:]) for row in bands if row.region == "north"} == {
        ("top", 1, 25, True),
        ("good", 2, 50, False),
        ("basic", 1, 25, True),
        ("low", 0, 0, False),
    }
    assert {tuple(row[2:]) for row in bands if row.region == "south"} == {
        (0, None, False)
    }
    tiers = audits.quality_profile(places_df, []).select("tier", "n_places").collect()
    assert dict(tiers) == {"top": 2, "high": 1, "standard": 1, "unknown": 3}


def test_diff_compares_full_rows_as_multisets(spark):
    def make_names(**common):
        return {"primary": "Inn", "common": common}

    old_rows = [
        place(
            "same",
            confidence="NaN",
            tags={"a": "1", "b": "2"},
            brand={"names": make_names(de="x", fr="y")},
        ),
        place("null list", phones=None),
        place("null map", tags=None),
        place("null struct", brand=None),
        place("list order", phones=["1", "2"]),
        *[place("copies")] * 3,
        place("gone"),
    ]
    new_rows = [
        place(
            "same",
            confidence="NaN",
            tags={"b": "2", "a": "1"},
            brand={"names": make_names(fr="y", de="x")},
        ),
        place("null list", phones=[]),
        place("null map", tags={}),
        place("null struct", brand={}),
        place("list order", phones=["2", "1"]),
        place("copies"),
        place("gone", region="south"),
    ]
    actual = changes.diff_places(
        make_places_df(spark, old_rows), make_places_df(spark, new_rows), ["region"]
    ).collect()
    assert set(map(tuple, actual)) == {
        *(
            ("north", id, 1, 1, "changed")
            for id in ("null list", "null map", "null struct", "list order")
        ),
        ("north", "copies", 2, 0, "changed"),
        ("north", "gone", 1, 0, "removed"),
        ("south", "gone", 0, 1, "added"),
    }


def test_fingerprints_detect_content_changes_and_ignore_row_order(spark):
    base_rows = [place("a", category="b"), place("c")]
    variants = {
        "reordered": [place("c", category="", version=5), place("a", category="b")],
        "two more copies": base_rows + base_rows[:1] * 2,
        "shifted text": [place("ab"), place("c")],
        "empty geometry": [place("a", category="b"), place("c", geometry="")],
    }
    old_df = make_places_df(
        spark,
        [
            row | {"region": name}
            for name in [*variants, "dropped"]
            for row in base_rows
        ],
    )
    new_df = make_places_df(
        spark,
        [row | {"region": name} for name, rows in variants.items() for row in rows],
    )
    actual = changes.compare_fingerprints(old_df, new_df, ["region"]).collect()
    assert [row.region for row in actual if row.same] == ["reordered"]
    assert (
        len({row.old_digest for row in actual}) == 1
        and len({row.new_digest for row in actual}) == 5
    )


def test_samples_are_representative_and_deterministic(spark):
    rows = [
        place(f"osm:{'way' if n % 2 else 'node'}/{n}", n / 4000, 0.5)
        for n in range(4000)
    ]
    viewport = dict(
        view_id=1, build_no=2, region="north", zoom=13, xmin=0, xmax=1, ymin=0, ymax=1
    )
    views_df = make_table(spark, "map_views", [viewport])
    sample = collect_records(
        search.sample_views(views_df, make_places_df(spark, rows), DATASET_COLUMNS)
    )
    assert sorted(row["slot"] for row in sample) == list(range(1, 501))
    strata = Counter(
        (row["id"][4], int(row["id"].split("/")[1]) // 1000) for row in sample
    )
    assert len(strata) == 8 and all(40 < count < 85 for count in strata.values())
    shuffled_df = make_places_df(
        spark, random.Random(1).sample(rows, len(rows))
    ).repartition(5)
    assert_same_rows(
        search.sample_views(views_df, shuffled_df, DATASET_COLUMNS), sample
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir):
    listings_df = read_table(spark, data_dir, "provider_places")
    is_held_out = "right(id, 1) IN ('0', '1', '2') AND categories.primary IS NOT NULL"
    masked_categories = (
        "named_struct('primary', 'secret', 'alternate', categories.alternate)"
    )
    relabelled_df = with_sql_columns(
        listings_df, categories=f"IF({is_held_out}, {masked_categories}, categories)"
    ).repartition(5)
    assert_same_rows(
        prediction.predict_categories(relabelled_df),
        prediction.predict_categories(listings_df),
        ["label"],
    )


def test_prediction_requires_training_data_but_not_a_name(spark):
    unlabelled_rows = [place("x", name="Old Bakery"), place("y")]
    training_rows = [
        place("a3", name="New BAKERY", category="bakery"),
        *[place(f"b{n}", category="bar") for n in (4, 5)],
    ]
    predictions_df = prediction.predict_categories(
        make_places_df(spark, unlabelled_rows + training_rows)
    ).select("id", "predicted")
    assert dict(predictions_df.collect()) == {"x": "bakery", "y": "bar"}
    assert {
        row.predicted
        for row in prediction.predict_categories(
            make_places_df(spark, unlabelled_rows)
        ).collect()
    } == {None}
