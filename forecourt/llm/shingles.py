"""Vectorised 64-bit hashing of words and word n-grams (shingles) for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import sizes_to_offsets, concat_ranges

_BYTES = [bytes([value]) for value in range(256)]

# Translation tables that lower-case A-Z and map word separators to a space.
SPLIT_AT_SPACE = b"".join(b" " if byte.isspace() else byte.lower() for byte in _BYTES)
LETTERS_AND_DIGITS = b"".join(
    byte.lower() if byte.isalnum() else b" " for byte in _BYTES
)


class Hashes(NamedTuple):
    """Flattened hashes for a batch of texts: text `i` has `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.bounds)

    def by_text(self) -> list[np.ndarray]:
        """Return a view of each text's hashes."""
        return np.split(self.values, self.bounds[1:-1])


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def fixed_random(count: int) -> np.ndarray:
    """Return pseudorandom 64-bit integers that are stable across processes and library versions."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def word_hashes(texts: pa.Array, byte_table: bytes) -> Hashes:
    """Hash every word, preserving order. Hashing is vectorised over 8-byte chunks."""
    raw = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer((b" ".join(raw) + b" " * 8).translate(byte_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = sizes_to_offsets(n_chunks)
    positions = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + 8 * np.arange(
        chunk_offsets[-1]
    )
    bytes_left = (np.repeat(ends, n_chunks) - positions).astype(np.uint64)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[positions]
    trimmed_chunks = chunks << (64 - 8 * np.minimum(bytes_left, 8))
    values = np.add.reduceat(mix(trimmed_chunks ^ mix(bytes_left)), chunk_offsets[:-1])

    text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in raw], np.int64))
    return Hashes(values, np.searchsorted(starts, text_starts))


def shingle_hashes(
    texts: pa.Array, width: int, byte_table: bytes = SPLIT_AT_SPACE
) -> Hashes:
    """Hash every `width`-word shingle, in order. A shorter non-empty text yields one shingle."""
    words = word_hashes(texts, byte_table)
    # Zero-pad each text so that a short text's only shingle does not overlap the next text.
    starts = sizes_to_offsets(words.sizes + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = words.values
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15) + padded[shift : shift + starts[-1]]
        )
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return Hashes(
        mix(hashes[concat_ranges(starts[:-1], counts)]), sizes_to_offsets(counts)
    )


def shingle_sets(texts: pa.Array, width: int) -> Hashes:
    """Return each text's distinct shingle hashes in ascending order."""
    shingles = shingle_hashes(texts, width)
    for text_hashes in shingles.by_text():
        text_hashes.sort()
    values, bounds = shingles
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Hashes(values[unique_indices], np.searchsorted(unique_indices, bounds))
