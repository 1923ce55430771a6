"""Vectorised tokenization of text batches into flat numpy arrays of 64-bit word hashes."""

from collections.abc import Iterable, Iterator
from string import punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Lookup tables from byte value to class. A word is a run of bytes of the same non-zero class.
WHITESPACE_BYTE_CLASSES = bytes(chr(byte) not in whitespace for byte in range(256))
PUNCTUATION_BYTE_CLASSES = bytes(
    2 if chr(byte) in punctuation else byte_class
    for byte, byte_class in enumerate(WHITESPACE_BYTE_CLASSES)
)


def chunks(batches: Iterable[pa.Array]) -> Iterator[list[bytes]]:
    """Yield whole texts in order, in chunks sized to keep numpy's working arrays in the CPU cache."""
    for batch in batches:
        chunk, size = [], 0
        for text in batch:
            chunk.append(text.as_py())
            size += len(chunk[-1])
            if size >= _CHUNK_BYTES:
                yield chunk
                chunk, size = [], 0
        if chunk:
            yield chunk


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.append(0, np.fromiter(sizes, np.int64).cumsum())


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def pad_segments(
    values: np.ndarray, offsets: np.ndarray, pad_width: int, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad around each segment, returning the padded array and the new position of every value.

    A window extending at most ``pad_width`` from a value then never crosses into another segment.
    """
    positions = np.arange(len(values)) + pad_width * (
        offsets_to_segment_ids(offsets) + 1
    )
    padded = np.full(len(values) + pad_width * len(offsets), fill_value, values.dtype)
    padded[positions] = values
    return padded, positions


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """A tokenized batch, in which the words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    eight_bytes_at: np.ndarray

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        padded, positions = pad_segments(self.hashes, self.bounds, n - 1, 0)
        n_windows = len(padded) - n + 1
        ngram_hashes = padded[:n_windows]
        for shift in range(1, n):
            ngram_hashes = (
                ngram_hashes * _HASH_MULTIPLIER + padded[shift : shift + n_windows]
            )
        return mix64(ngram_hashes[positions])

    def endings(self, n_bytes: int) -> np.ndarray:
        """Hash each word's suffix of up to ``n_bytes`` bytes."""
        suffix_lengths = np.minimum(self.lengths, n_bytes)
        return mix64(
            self.eight_bytes_at[self.starts + self.lengths - suffix_lengths]
            & _LOW_BYTE_MASKS[suffix_lengths]
        )


def tokenize_words(texts: list[bytes], byte_classes: bytes) -> TokenizedTexts:
    """Split texts into words, lower-casing A-Z. Each word's hash covers all of its bytes."""
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    classes = np.frombuffer(joined.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    start_indices = np.flatnonzero(classes[boundaries] != 0)
    starts = boundaries[start_indices]
    lengths = boundaries[start_indices + 1] - starts
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        block = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(block + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_offsets = np.append(0, ((lengths[long_words] - 1) // 8).cumsum())
    word_ids = offsets_to_segment_ids(tail_offsets)
    byte_offsets = 8 * (np.arange(tail_offsets[-1]) - tail_offsets[word_ids] + 1)
    tail_hashes = hash_blocks(
        starts[long_words][word_ids] + byte_offsets,
        lengths[long_words][word_ids] - byte_offsets,
    )
    hashes[long_words] += np.add.reduceat(tail_hashes, tail_offsets[:-1])

    text_offsets = np.searchsorted(
        starts, sizes_to_offsets(len(text) + 1 for text in texts)
    )
    return TokenizedTexts(hashes, text_offsets, starts, lengths, uint64_view)
