"""NumPy and Arrow idioms for working on many texts at once inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_bounds(lengths) -> np.ndarray:
    """Where segments of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """The number of the segment in which each element lies."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ...`` for each start and length, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_true_runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true elements."""
    edges = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each segment of ``values``; zero for an empty one."""
    filled = bounds[1:] > bounds[:-1]
    filled_sums = np.add.reduceat(values, bounds[:-1][filled])
    sums = np.zeros(len(filled), filled_sums.dtype)
    sums[filled] = filled_sums
    return sums


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A dense code for each key, and for each code the position of one key that has it."""
    encoded = pc.dictionary_encode(pa.array(keys))
    codes = encoded.indices.to_numpy().astype(np.intp)
    examples = np.empty(len(encoded.dictionary), np.intp)
    examples[codes] = np.arange(len(keys))
    return codes, examples


def lookup_sorted(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted keys, and the places of those that are."""
    places = np.searchsorted(sorted_keys, wanted)
    found = places < len(sorted_keys)
    found[found] = sorted_keys[places[found]] == wanted[found]
    return found, places[found]


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Equal-ranked bytes lie together, so small ones are cheap."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    header = np.array([width, len(values)], "<u4").tobytes()
    return header + pa.compress(planes[:width].tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """The unsigned 64-bit integers that ``pack`` was given."""
    width, count = map(int, np.frombuffer(packed, "<u4", 2))
    planes = pa.decompress(packed[8:], width * count, "zstd")
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    return values.view("<u8").ravel()
