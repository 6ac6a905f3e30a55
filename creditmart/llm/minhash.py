"""Word shingles of texts and their HyperMinHash sketches.

A sketch has one 16-bit register per bucket of the hash range. It describes the
smallest hash in the bucket by its number of leading zeros and the ten bits that
follow the leading one. Equal smallest hashes always give equal registers, so
compression never hides a similar pair; the rare chance matches are subtracted
when similarity is estimated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from creditmart.llm.characters import FACTOR, mixed
from creditmart.llm.words import gather_runs, split_words, starts_of, word_codes

#: A band of 5 equal registers makes a candidate. At a similarity of 0.8, all 32 bands miss with a chance of 3 in a million.
BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each text, as ascending 64-bit hashes, and where each text starts.

    Words are lower-cased from A to Z. A text of fewer words has one shingle of
    all its words; one without words has none.
    """
    counts, words = split_words(texts, lower=True)
    codes, vocabulary = word_codes(words)
    hashes = pd.util.hash_array(np.asarray(vocabulary.to_pylist(), dtype=object), categorize=False)[codes] if len(codes) else np.zeros(0, np.uint64)
    starts = starts_of(counts)
    lengths = np.where(counts < size, np.minimum(counts, 1), counts - size + 1)
    first = gather_runs(starts[:-1], lengths)
    last = np.repeat(starts[1:], lengths)
    shingles = np.zeros(len(first), np.uint64)
    for i in range(size):
        inside = first + i < last
        shingles = shingles * FACTOR + np.where(inside, hashes[np.minimum(first + i, max(0, len(hashes) - 1))] | np.uint64(1), np.uint64(0)) if len(first) else shingles
    shingles, ends = mixed(shingles), starts_of(lengths)
    sets = [np.unique(shingles[a:b]) for a, b in zip(ends, ends[1:])]
    return starts_of(np.array([len(s) for s in sets], np.int64)), np.concatenate([np.zeros(0, np.uint64), *sets])


def sketches(starts: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Registers of each non-empty set, one row each; the rows of empty sets are 0.

    A bucket that no shingle falls into takes the register of another bucket, in
    an order fixed for each bucket, so that registers of small sets also match
    with a chance equal to the similarity.
    """
    sets = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    bucket = ((shingles >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    place = sets * REGISTERS + bucket
    smallest = np.flatnonzero(np.diff(place, prepend=-1))  # hashes ascend in each set, and so do their buckets
    fraction, exponent = np.frexp((shingles[smallest] * np.uint64(REGISTERS)).astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 62)
    registers = np.full((len(starts) - 1) * REGISTERS, -1, np.int32)
    registers[place[smallest]] = (zeros << MANTISSA_BITS) + np.clip((2 * fraction - 1) * 2**MANTISSA_BITS, 0, 2**MANTISSA_BITS - 1).astype(np.int32)
    registers = registers.reshape(-1, REGISTERS)
    own = registers.copy()
    numbers = np.arange(REGISTERS)
    steps = np.array([s for s in range(1, REGISTERS) if s % 2 and s % 5])[(numbers * 29) % 64]  # these visit every bucket
    rows = np.flatnonzero((own < 0).any(axis=1) & (own >= 0).any(axis=1))
    for turn in range(1, REGISTERS + 1):
        if not len(rows):
            break
        part = registers[rows]
        part = np.where(part < 0, own[rows][:, (numbers * 71 + 13 + turn * steps) % REGISTERS], part)
        registers[rows] = part
        rows = rows[(part < 0).any(axis=1)]
    return np.maximum(registers, 0).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per set and band."""
    keys = np.zeros((len(registers), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    grouped = registers.reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
    for i in range(BAND_REGISTERS):
        keys = mixed(keys * FACTOR + grouped[:, :, i])
    return keys


def estimated_similarity(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one sketch to others, corrected for registers that match by chance.

    Two unrelated smallest hashes are exponentially spread by the sizes of their
    sets; they share a register if they fall into the same interval, whose width
    is about 0.72 / 2^10 of their value.
    """
    matches = (others == one).mean(axis=1)
    chance = 0.72 / 2**MANTISSA_BITS * size * sizes / (size + sizes) ** 2
    return (matches - chance) / (1 - chance)
