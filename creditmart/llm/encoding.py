"""Encoding texts with a word-splitting tokenizer, each distinct word once.

For tokenizers that drop white space and never join characters across it, the
ids of a text are the ids of its words in turn. Texts repeat their words often,
so a task asks the tokenizer only for words it has not seen.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from creditmart.llm.words import gather_runs, split_words, starts_of, word_codes

#: Words a Python worker remembers before it starts anew.
KNOWN_WORDS = 1_000_000


class WordEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._forget()

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(path: str) -> "WordEncoder":
        """One encoder for all tasks of a Python worker."""
        return WordEncoder(path)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Places of distinct words in the memory, after encoding the new ones."""
        if len(self.known) + len(words) > KNOWN_WORDS:
            self._forget()
        known = self.known
        new = [w for w in words if w not in known]
        if new:
            lengths, ids = [], []
            for i in range(0, len(new), 10_000):
                for encoding in self.tokenizer.encode_batch(new[i:i + 10_000], add_special_tokens=False):
                    own = encoding.ids
                    lengths.append(len(own))
                    ids += own
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self.lengths = np.concatenate((self.lengths, np.array(lengths, np.int64)))
            self.ids = np.concatenate((self.ids, np.array(ids, np.int32)))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids per text, the end id included, and all ids in order. A null text is empty."""
        counts, words = split_words(texts)
        codes, vocabulary = word_codes(words)
        numbers = self._numbers(vocabulary.to_pylist())
        places, lengths = starts_of(self.lengths)[:-1][numbers], self.lengths[numbers]
        word_lengths = lengths[codes]
        ends = starts_of(word_lengths)[starts_of(counts)]
        totals = np.diff(ends) + 1
        ids = np.full(int(totals.sum()), end_id, np.int32)
        inside = np.ones(len(ids), bool)
        inside[np.cumsum(totals) - 1] = False
        ids[inside] = self.ids[gather_runs(places[codes], word_lengths)]
        return totals, ids
