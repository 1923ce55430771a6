import pytest

import corpus_pipeline
from tests.llm.support import (
    collect_sorted_rows,
    column,
    random_text,
    make_df,
    stored,
    with_conflicting_columns,
)
from tests.support.rows import collect_records

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BANNER = "All rights reserved by the publisher"
QUESTION = random_text(99, 25, 300)


def make_clean_text(seed):
    return random_text(seed, 120, 300)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = make_df(
        spark, "doc_id bigint, quality int", [(n, int(n < 30)) for n in range(50)]
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    make_df(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def collect_stage_outputs(spark, docs, corpus_dir, tmp_path):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1] if results else docs, corpus_dir).write.parquet(
            f"{tmp_path}/{name}"
        )
        results.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [collect_records(result) for result in results]


def test_each_stage_drops_expected_documents_and_preserves_edge_case_rows(
    spark, folder, tmp_path
):
    # The low-quality texts are synthetic and deliberately corrupted.
    texts = {
        n: make_clean_text(n) if n < 30 else make_clean_text(n).replace(" ", "### ")
        for n in range(55)
    }
    texts |= {n: f"{make_clean_text(n)}\n{BANNER}" for n in (61, 62)} | {
        60: BANNER,
        70: f"{make_clean_text(0)} again",
    }
    texts |= {
        80: f"{make_clean_text(80)} {QUESTION}",
        90: None,
        91: "",
        92: random_text(92, 60_000, 300),
        None: make_clean_text(93),
    }
    rows = [
        (n, text, None, "web", text and len(text) or 0)
        for n, text in [*texts.items(), (1, texts[1])]
    ]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, rows),
        "score predicted n_dropped row contaminated token_ids",
    )
    quality_filtered, line_deduped, doc_deduped, decontaminated, encoded = (
        collect_stage_outputs(spark, docs, folder, tmp_path)
    )

    ids_by_stage = [
        set(texts),
        *(
            set(column(output, "doc_id"))
            for output in (
                quality_filtered,
                line_deduped,
                doc_deduped,
                decontaminated,
                encoded,
            )
        ),
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [set(range(30, 55)), {60}, {70}, {80}, set()]
    assert [column(line_deduped, name)[61] for name in ("text", "n_chars")] == [
        make_clean_text(61),
        len(make_clean_text(61)),
    ]
    assert (
        column(line_deduped, "text")[62] == texts[62]
        and len(doc_deduped) == len(line_deduped) - 2
    )
    assert set(
        collect_sorted_rows(
            decontaminated, "score", "predicted", "n_dropped", "row", "contaminated"
        )
    ) == {("mine",) * 5}
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"])
        for row in encoded
    )


def test_every_stage_handles_empty_input(spark, folder, tmp_path):
    assert (
        collect_stage_outputs(spark, make_df(spark, SCHEMA, []), folder, tmp_path)
        == [[]] * 5
    )


def test_pipeline_keeps_only_high_quality_documents(run, data_dir):
    round_trip_by_id = column(run(corpus_pipeline.run), "round_trip")
    quality_labels = column(stored(data_dir, "labels"), "quality")
    assert all(round_trip_by_id.values()) and all(
        quality_labels.get(doc_id, 1) for doc_id in round_trip_by_id
    )
    assert sum(doc_id in round_trip_by_id for doc_id in quality_labels) >= 0.8 * sum(
        quality_labels.values()
    )
