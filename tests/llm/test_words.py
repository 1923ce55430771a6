import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from placewright.llm.words import (
    WHITESPACE_BYTE_CLASSES,
    PUNCTUATION_BYTE_CLASSES,
    chunks,
    tokenize_words,
)

PIECES = st.sampled_from(
    ["a", "A", "b", "é", "É", "\0", " ", "\n", "\x1c", "\xa0", "abcdefgh", "x" * 23]
)
TEXTS = st.lists(
    st.lists(PIECES).map(lambda pieces: "".join(pieces).encode()),
    min_size=1,
    max_size=5,
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, ngram_size):
    expected_words = [re.findall(rb"[^\x20\x09-\x0D]+", text.lower()) for text in texts]
    ngrams = [
        tuple(words[i : i + ngram_size])
        for words in expected_words
        for i in range(len(words))
    ]
    tokens = tokenize_words(texts, WHITESPACE_BYTE_CLASSES)
    hashes = tokens.ngrams(ngram_size).tolist()
    assert (tokens.bounds[1:] - tokens.bounds[:-1]).tolist() == [
        len(words) for words in expected_words
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_punctuation_runs_can_be_separate_tokens():
    tokens = tokenize_words([b"Wait... what?!"], PUNCTUATION_BYTE_CLASSES)
    assert (
        tokens.hashes.tolist()
        == tokenize_words(
            [b"wait ... what ?!"], WHITESPACE_BYTE_CLASSES
        ).hashes.tolist()
    )


def test_chunks_preserve_text_boundaries_and_order():
    texts = [b"a" * 400_000, b"", b"b" * 2_000_000, b"c"]
    assert list(chunks([pa.array(texts), pa.array([], pa.binary())])) == [
        texts[:3],
        texts[3:],
    ]
