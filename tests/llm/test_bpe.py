import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from placewright.llm import bpe, queries
from tests.llm.support import (
    collect_sorted_rows,
    column,
    make_documents,
    get_executed_plan,
    make_df,
    sort_rows,
    stored,
    with_conflicting_columns,
)
from tests.support.rows import collect_records

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(vocabulary):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_exact_round_trip(spark, vocabulary, texts):
    actual = collect_records(bpe.round_trip(make_documents(spark, texts), vocabulary))
    assert column(actual, "token_ids") == dict(
        enumerate(map(make_reference_encoder(vocabulary), texts))
    )
    assert column(actual, "decoded") == dict(enumerate(text.encode() for text in texts))


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


def test_query_matches_reference_encoder(run, data_dir, vocabulary):
    encode = make_reference_encoder(vocabulary)
    expected = []
    for row in stored(data_dir, "documents"):
        token_ids = np.array(encode(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    actual = collect_sorted_rows(
        run(queries.token_round_trip),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == sort_rows(expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_edge_case_texts_match_reference_encoder(spark, name):
    # Synthetic text, deliberately garbled.
    rng = random.Random(1)
    fragments = [
        *"aeinst.-=0 \n\t\r\0\x1c\x85\xa0éß日本😀\u0301\u2028",
        "'s",
        "'LL",
        "  ",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(1500)]
    texts += [char * count for char in "a-= 0日" for count in (*range(40), 3001)]
    texts += [
        "".join(rng.choices("etaoinshr", k=5000)),
        " a".join(map(chr, range(0x800))),
    ]
    assert_exact_round_trip(
        spark,
        bpe.Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/{name}.tiktoken"),
        texts,
    )


def test_skips_longest_match_when_unreachable_by_bpe_merges(spark):
    merges = [b"bc", b"ab", b"cd", b"aa", b"aab", b"abcd", b"aaaa", b"bcaa"]
    vocabulary = bpe.Vocabulary.from_ranks(
        BYTE_VOCABULARY | {token: 256 + n for n, token in enumerate(merges)}
    )
    rng = random.Random(2)
    texts = [
        "abcd",
        "abcda",
        *("".join(rng.choices("aabcd", k=rng.randrange(14))) for _ in range(2000)),
    ]
    assert_exact_round_trip(spark, vocabulary, texts)


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "hello"),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 300_000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "token_ids decoded ids"
    )
    actual = collect_records(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert collect_sorted_rows(actual, "doc_id", "text", "ids") == sort_rows(
        (*row, "mine") for row in rows
    )
    assert all(row["decoded"] == (row["text"] or "").encode() for row in actual)
    assert [column(actual, "token_ids")[n] for n in (1, 2, None)] == [[], [], [31373]]
    assert (
        collect_records(
            bpe.decode(bpe.encode(make_documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_ids_df = make_df(
        spark,
        "doc_id int, token_ids array<int>",
        enumerate([None, [None], [1, 99999], [], [64]]),
    )
    assert column(bpe.decode(token_ids_df, vocabulary), "decoded") == {
        0: None,
        1: None,
        2: None,
        3: b"",
        4: b"a",
    }


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_VOCABULARY | {b"abc": 256, b"ab": 257}]
)
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        bpe.Vocabulary.from_ranks(ranks)


def test_plan_encodes_once_without_shuffle(spark, data_dir):
    plan = get_executed_plan(queries.token_round_trip(spark, data_dir))
    assert plan.count("token_ids(") == 1 and "Exchange" not in plan
