"""Predict categories for uncategorised places from their names, brands and websites.

The model is a lookup table. Each feature (``clue``), such as a name token, votes for its most
frequent category, weighted by its precision. Training takes two aggregations and prediction one
join, with one row per place and feature regardless of the number of categories.
"""

from pyspark.sql import DataFrame

from placewright.frames import join_aggregate, project, aggregate_by
from placewright.functions.places import CATEGORY, NAME
from placewright.functions.text import normalise_name

# Labelled places whose id ends in one of these characters are held out from training.
HELD_OUT_ID_SUFFIXES = ("0", "1", "2")

# Pseudocount of incorrect votes added to every feature, which down-weights rare features.
_SMOOTHING = 2.0

_SPLIT = (
    f"CASE WHEN {CATEGORY} IS NULL THEN 'unlabelled'"
    f" WHEN right(id, 1) IN {HELD_OUT_ID_SUFFIXES} THEN 'test' ELSE 'train' END"
)


def _extract_model_features(places: DataFrame) -> DataFrame:
    """Return ``id``, ``split``, ``label`` and ``clue`` per feature; ``clue`` is null if a place has none."""
    tokenised = project(
        places,
        "id",
        split=_SPLIT,
        label=CATEGORY,
        words=rf"regexp_extract_all(lower(coalesce({NAME}, '')), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)",
        marks=(
            f"array(concat('brand:', nullif({normalise_name('brand.names.primary')}, '')),"
            " concat('entity:', nullif(brand.wikidata, '')),"
            " concat('host:', lower(regexp_substr(get(websites, 0), '(?<=//)[^/]+'))))"
        ),
    )
    bigrams = "transform(words, (word, i) -> concat(word, ' ', get(words, i + 1)))"
    features = f"array_except(concat(words, {bigrams}, marks), array(string(NULL)))"
    return project(tokenised, "id", "split", "label", clue=f"explode_outer({features})")


def _get_majority_label(places: DataFrame) -> DataFrame:
    """Return one row with the most frequent training label and its share, both null without training data."""
    labels = project(places.filter(f"{_SPLIT} = 'train'"), label=CATEGORY)
    label_counts = aggregate_by(labels, ["label"], n="count(*)")
    majority_expr = (
        "named_struct('label', min(struct(-n, label)).label, 'share', max(n) / sum(n))"
    )
    return aggregate_by(label_counts, [], usual=majority_expr)


def predict_categories(places: DataFrame) -> DataFrame:
    """Return a ``predicted`` category and a ``score`` for each held-out or unlabelled place.

    Votes for the same category are combined as independent probabilities (noisy-OR). A place with
    no known features falls back to the majority label, which is also returned as ``baseline``.
    """
    features = _extract_model_features(places)
    feature_counts = aggregate_by(
        features.filter("split = 'train' AND clue IS NOT NULL"),
        ["clue", "label"],
        n="count(*)",
    )
    model = aggregate_by(
        feature_counts,
        ["clue"],
        vote="min(struct(-n, label)).label",
        # Integer sums are order-independent, so ties resolve deterministically across runs.
        evidence=f"bigint(-1e9 * log1p(-max(n) / (sum(n) + {_SMOOTHING}D)))",
    )
    place_keys = ["id", "split", "label"]
    votes = join_aggregate(features.filter("split != 'train'"), model, ["clue"], "left")
    vote_totals = aggregate_by(votes, [*place_keys, "vote"], evidence="sum(evidence)")
    top_votes = aggregate_by(
        vote_totals, place_keys, best="max(struct(evidence, vote))"
    )
    return project(
        top_votes.withColumn("usual", _get_majority_label(places).scalar()),
        *place_keys,
        predicted="coalesce(best.vote, usual.label)",
        score="coalesce(1 - exp(-best.evidence / 1e9), usual.share, 0D)",
        baseline="usual.label",
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the model and majority-label baseline accuracy on held-out places."""
    return aggregate_by(
        predictions.filter("split = 'test'"),
        [],
        n_held_out="count(*)",
        accuracy="avg(double(predicted <=> label))",
        baseline_accuracy="avg(double(baseline <=> label))",
    )
