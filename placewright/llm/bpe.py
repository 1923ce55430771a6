"""Linear-time byte-level BPE using longest-match backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
therefore performs no merges. It picks the longest token compatible with the previous one and
backtracks if there is none. Bytes are stored as Latin-1 strings so that the Aho-Corasick automaton
can match them.
"""

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from placewright.llm.documents import to_utf8_bytes, with_struct_fields
from placewright.llm.words import sizes_to_offsets, chunks

# Pre-tokenisation pattern: contractions, letters, digits, other symbols and whitespace.
# Merges never cross the boundaries between these pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 18
_PIECE_CACHE_SIZE = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 64
_NO_MERGE_RANK = 1 << 31


class Vocabulary(NamedTuple):
    """A BPE vocabulary: token ranks, each token's merge pair, and the pre-tokenisation pattern."""

    ranks: dict[str, int]
    halves: dict[str, tuple[str, str]]
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary. ``ranks`` must cover all 256 bytes and rank each token after the merges it needs."""
        token_ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if not all(chr(byte) in token_ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merge_pairs = {
            token: parts
            for token in token_ranks
            if len(parts := _find_last_merge(token, token_ranks)) == 2
        }
        for token, parts in merge_pairs.items():
            if any(
                len(part) > 1 and token_ranks[part] >= token_ranks[token]
                for part in parts
            ):
                raise ValueError(
                    f"token {token_ranks[token]} is ranked before one of its parts"
                )
        return cls(token_ranks, merge_pairs, pattern)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def compatible(self, left: str, right: str) -> bool:
        """Check whether two tokens can be adjacent in a BPE encoding.

        Undoes their merges in reverse order, checking that no merge across the boundary takes priority.
        """
        ranks, rank_limit = self.ranks, _NO_MERGE_RANK
        while ranks.get(left + right, _NO_MERGE_RANK) >= rank_limit:
            if len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right]):
                rank_limit = ranks[left]
                left = self.halves[left][1]
            elif len(right) > 1:
                # Equal-rank merges apply left to right, so the cross-boundary merge also wins a tie here.
                rank_limit = ranks[right] + 1
                right = self.halves[right][0]
            else:
                return True
        return False


def _find_last_merge(token: str, ranks: dict[str, int]) -> tuple[str, ...]:
    """Return a token's final merge pair, or more than two parts if merging cannot produce the token."""
    parts = list(token)
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(parts[i] + parts[i + 1], _NO_MERGE_RANK), i)
            for i in range(len(parts) - 1)
        )
        if rank == _NO_MERGE_RANK:
            break
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return tuple(parts)


class _PieceIdCache(dict):
    """A bounded cache that maps pieces of text to their packed 32-bit token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.packed = {
            token: rank.to_bytes(4, "little")
            for token, rank in vocabulary.ranks.items()
        }
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.compatible)
        self.automaton = ahocorasick.Automaton()
        self.next_shorter = {}
        for token in [*map(chr, range(256)), *vocabulary.halves]:
            self.automaton.add_word(token, (len(token) - 1, token))
            prefix = token[:-1]
            while len(prefix) > 1 and prefix not in vocabulary.halves:
                prefix = prefix[:-1]
            self.next_shorter[token] = prefix
        self.automaton.make_automaton()

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode().decode("latin-1")
        ids = self.packed.get(raw) or b"".join(
            [self.packed[token] for token in self._tokens(raw)]
        )
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(raw) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids

    def _tokens(self, raw: str) -> list[str]:
        """Tokenise a piece. Each prefix has a unique encoding, so failed positions are never retried."""
        size = len(raw)
        compatible = self.compatible
        next_shorter = self.next_shorter
        longest_match = [""] * (size + 1)
        for match_end, (offset, token) in self.automaton.iter(raw):
            longest_match[match_end - offset] = token

        tokens, pos, token = [], 0, longest_match[0]
        while pos < size:
            if not token:
                longest_match[pos] = None
                pos -= len(tokens[-1])
                token = next_shorter[tokens.pop()]
            elif longest_match[end := pos + len(token)] is not None and (
                not pos or compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = next_shorter[token]
        return tokens


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[list[bytes]]:
    """Encode each text as token ids packed into little-endian 32-bit integers."""
    encode_piece = _PieceIdCache(vocabulary).__getitem__
    split_text = regex.compile(vocabulary.pattern).findall
    for texts in chunks(batches):
        pieces_per_text = (
            split_text(text.decode(errors="replace"), concurrent=False)
            for text in texts
        )
        yield [b"".join(map(encode_piece, pieces)) for pieces in pieces_per_text]


def _unpack_token_ids(packed: list[bytes]) -> pa.Array:
    offsets = sizes_to_offsets(len(ids) // 4 for ids in packed)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    token_by_rank = {
        rank: token.encode("latin-1") for token, rank in vocabulary.ranks.items()
    }
    unknown_id = max(token_by_rank) + 1
    tokens = pa.array(map(token_by_rank.get, range(unknown_id + 1)), pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    return decode_batch


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of the full ``text``, without special tokens.

    Rows are encoded independently with no shuffle, so document ids and duplicate rows do not affect
    the result. Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD.
    Runtime is linear even for a single very long word. An empty input gives an empty result, and
    an existing ``token_ids`` column is overwritten.
    """

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_unpack_token_ids, _encode_batches(batches, vocabulary))

    return with_struct_fields(
        docs_df, token_ids(to_utf8_bytes()), lambda ids: {"token_ids": ids}
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is binary as a token may end mid-character.

    An empty array decodes to empty bytes. The result is null if the array is null or contains a
    null or unknown id. An empty input gives an empty result, and an existing ``decoded`` column is
    overwritten.
    """
    return df.withColumn(
        "decoded", arrow_udf(_make_decoder(vocabulary), "binary")("token_ids")
    )


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one UDF, using one Python worker per task instead of two.

    If ``packed`` is true, ``token_ids`` holds little-endian 32-bit integers, as in training files.
    """
    decode_batch = _make_decoder(vocabulary)

    @arrow_udf(
        f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
    )
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _encode_batches(batches, vocabulary):
            id_lists = _unpack_token_ids(chunk)
            fields = [
                pa.array(chunk, pa.binary()) if packed else id_lists,
                decode_batch(id_lists),
            ]
            yield pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    return with_struct_fields(
        docs_df,
        token_ids(to_utf8_bytes()),
        lambda result: {"token_ids": result.token_ids, "decoded": result.decoded},
    )
