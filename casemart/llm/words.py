"""Vectorized operations on text batches that avoid per-word Python overhead."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use 10 to 20 times as much memory as the input slice.
SLICE_BYTES = 3 << 20

# Odd multipliers for hash mixing: the 32- and 64-bit golden ratio and the two SplitMix64 constants.
_GOLDEN_32 = np.uint32(0x9E3779B1)
_GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of at most ``max_bytes``; an oversized text gets its own slice.

    Unused memory is released after each slice. Workers are reused across tasks, so the Arrow and
    NumPy heaps would otherwise each stay at their peak size.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        limit_index = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(limit_index, start + 1)
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(
    texts: pa.Array,
    split: Callable[[pa.Array], pa.ListArray] = pc.utf8_split_whitespace,
) -> TokenizedTexts:
    """Split on whitespace and dictionary-encode, so each distinct word is processed only once."""
    lists = split(texts)
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    empty_idx = np.flatnonzero(codes == words.dictionary.index("").as_py())
    return TokenizedTexts(
        words.dictionary,
        np.delete(codes, empty_idx),
        offsets - empty_idx.searchsorted(offsets),
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``strings`` and the length of each string."""
    string_list = pa.ListArray.from_arrays([0, len(strings)], strings)
    joined = pc.binary_join(string_list, pa.scalar("", strings.type))[0].as_py()
    return to_code_points(joined), pc.utf8_length(strings).to_numpy()


def hash_ngrams(
    code_points: np.ndarray, max_n: int, num_bits: int
) -> Iterator[np.ndarray]:
    """For n from 1 to ``max_n``, yield the ``num_bits``-bit hash of the n-gram at each position."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(max_n):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _GOLDEN_32
        yield hashes >> (32 - num_bits)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + _GOLDEN_64
    for shift, multiplier in zip((30, 27), _SPLITMIX):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word that is stable across batches."""
    code_points, lengths = flatten_code_points(vocabulary)
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(len(code_points)) - np.repeat(offsets[:-1], lengths)
    return mix64(
        sum_segments(mix64((positions << 21 | code_points).view(np.uint64)), offsets)
    )
