import random
from collections import Counter

import numpy as np
import pytest

from placewright.llm import queries
from placewright.llm.url_filter import Rule, fit_url_model, classify_urls
from tests.llm.support import (
    collect_sorted_rows,
    column,
    make_df,
    sort_rows,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, collect_records

EXAMPLES_SCHEMA = "url string, blocked boolean"


def make_pages(spark, urls):
    return make_df(spark, "page_id bigint, url string", enumerate(urls))


def make_labelled_urls(seed, count):
    """Generate synthetic URLs on reserved domains, with every third one labelled as spam."""
    rng = random.Random(seed)
    words = (["news", "garden", "museum", "recipes"], ["casino", "win", "pills", "xx7"])
    return [
        (
            f"https://{'-'.join(rng.sample(words[n % 3 == 0], 2))}.example/{rng.randrange(999)}",
            n % 3 == 0,
        )
        for n in range(count)
    ]


def witten_bell_log_prob(training_urls, url):
    """Return a URL's mean log-probability per character, using standard Witten-Bell smoothing."""

    def ngrams_by_position(text):
        padded = "\0" * 6 + text + "\0"
        return [
            [padded[i - context_len : i + 1] for context_len in range(7)]
            for i in range(6, len(padded))
        ]

    counts = Counter(
        ngram
        for text in training_urls
        for ngrams in ngrams_by_position(text)
        for ngram in ngrams
    )
    log_probs = []
    for ngrams in ngrams_by_position(url):
        probability = 1 / 257
        for ngram in ngrams:
            if successor_counts := [
                n for other, n in counts.items() if other[:-1] == ngram[:-1]
            ]:
                probability = (counts[ngram] + len(successor_counts) * probability) / (
                    sum(successor_counts) + len(successor_counts)
                )
        log_probs.append(np.log(probability))
    return np.mean(log_probs)


def test_rule_verdicts_match_reference_sql(run, data_dir):
    actual = run(queries.url_verdicts)
    assert all(
        row["rule"] or row["verdict"] == ("allow", "block")[row["p_block"] > 0.5]
        for row in actual
    )
    rule_verdicts = [
        row | {"verdict": row["rule"] and row["verdict"]} for row in actual
    ]
    assert_same_rows(
        rule_verdicts,
        run_duckdb_query(data_dir, queries.URL_RULE_VERDICTS_SQL),
        ignoring=["p_block"],
    )


def test_parses_host_and_path_and_selects_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "http://Éborg/\nx#a": ("Éborg", "/\nx", None),
        "x?y://com/de/http://a.org/": ("com", "/de/http://a.org/", "com/de/"),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    actual = collect_sorted_rows(
        classify_urls(make_pages(spark, cases), queries.URL_RULES),
        "url",
        "host",
        "path",
        "rule",
    )
    assert {row[0]: row[1:] for row in actual} == cases


def test_scores_match_witten_bell_reference(spark):
    training = make_labelled_urls(0, 30)
    urls = ["https://win-news.example/12", "ftp://other", ""]
    model = fit_url_model(
        make_df(spark, EXAMPLES_SCHEMA, training), min_count=1
    )._replace(slope=1.0, intercept=0.0)
    actual = column(classify_urls(make_pages(spark, urls), [], model), "p_block", "url")
    for url in urls:
        blocked_log_prob, allowed_log_prob = (
            witten_bell_log_prob(
                [u for u, blocked in training if blocked == label], url
            )
            for label in (True, False)
        )
        assert actual[url] == pytest.approx(
            1 / (1 + np.exp(allowed_log_prob - blocked_log_prob))
        )


def test_probabilities_are_calibrated_and_rules_take_precedence(spark):
    rng = random.Random(1)
    holdout = make_labelled_urls(2, 300)
    noisy_examples = [
        (url, blocked != (rng.random() < 0.15))
        for url, blocked in make_labelled_urls(1, 3000)
    ]
    model = fit_url_model(
        make_df(
            spark,
            EXAMPLES_SCHEMA,
            [*noisy_examples, (None, True), ("unlabelled", None)],
        ),
        max_grams=800,
    )
    actual = collect_records(
        classify_urls(
            make_pages(spark, [url for url, _ in holdout]),
            [Rule("example", "/1", True)],
            model,
        )
    )
    assert len(model.accepted.shares) <= 800
    assert {row["verdict"] for row in actual if row["rule"]} == {"block"}
    is_correct = [
        (row["verdict"] == "block") == holdout[row["page_id"]][1]
        for row in actual
        if not row["rule"]
    ]
    assert np.mean(is_correct) >= 0.97
    assert np.mean(
        [row["p_block"] for row in actual if holdout[row["page_id"]][1]]
    ) == pytest.approx(0.85, abs=0.06)


def test_handles_edge_case_inputs_and_conflicting_columns(spark):
    urls = [None, "http://a.org/", "http://a.org/", "http://b.net/" + "x" * 300_000]
    result_df = classify_urls(
        with_conflicting_columns(make_pages(spark, urls), "host rule blocked"),
        [Rule("org", "/", True)],
    )
    expected = zip(urls, ["allow", "block", "block", "allow"], ["mine"] * 4)
    assert collect_sorted_rows(result_df, "url", "verdict", "blocked") == sort_rows(
        expected
    )
    assert (
        collect_records(classify_urls(make_pages(spark, []), queries.URL_RULES)) == []
    )
