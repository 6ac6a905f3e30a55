"""Texts as flat arrays of bytes or code points, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditmart.llm.words import one_array, starts_of

FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 4_000_000


def text_slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of about ``size`` bytes, each with the place of its first text. Nulls become empty."""
    texts = pc.fill_null(one_array(texts), "")
    starts = starts_of(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size)) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over the hash range."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return hashes ^ (hashes >> np.uint64(33))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts, and at the end the total, and the UTF-8 bytes of all texts."""
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return starts - starts[0], flat[starts[0]:starts[-1]]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same in code points."""
    _, flat = flat_bytes(texts)
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    return starts_of(lengths), np.frombuffer(flat.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    starts, flat = flat_bytes(words)
    powers = np.full(len(flat) + 1, FACTOR, np.uint64)
    inverse = np.full(len(flat) + 1, pow(int(FACTOR), -1, 2**64), np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1])))
    return mixed((sums[starts[1:]] - sums[starts[:-1]]) * np.cumprod(inverse)[starts[:-1]])


def count_flags(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flags are set in each group."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[starts])
