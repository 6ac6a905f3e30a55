"""Words of texts, split inside Arrow so that no Python object is made per word.

A word is a run of characters other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as a regular expression for Spark's functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return column


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """The number of words of each text, and all words in order. A null text has none.

    ``lower`` lower-cases A to Z only.
    """
    texts = pc.ascii_trim_whitespace(pc.fill_null(one_array(texts), ""))
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    counts = np.where(pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), 0,
                      pc.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(np.int64)
    words = lists.flatten()
    if len(words) != counts.sum():
        words = words.filter(pc.not_equal(words, ""))
    return counts, words


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, and the distinct words in the order of their numbers."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Where each group starts in the flat array, and at the end its length."""
    return np.concatenate(([0], np.cumsum(counts)))


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` for each i, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
