"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters,
most frequent first. A document's own list is compared with each profile by
out-of-place distance: how many ranks every n-gram has moved, or the length of a
profile if it is missing there. The nearest profile gives the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.characters import code_points, text_slices

#: N-grams in a profile.
PROFILE_SIZE = 400
UNKNOWN = "und"
#: Stands for any run of characters that aren't letters.
GAP = 1


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """The lower-case letter of each code point, or ``GAP``."""
    table = np.full(0x110000, GAP, np.int64)
    for i in range(0x110000):
        letter = chr(i)
        if letter.isalpha():
            table[i] = ord(letter.lower()[0])
    return table


def letter_ngrams(points: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of 1 to 3 symbols: letters, with one gap between words and at both ends."""
    symbols = np.concatenate(([GAP], letter_table()[points], [GAP]))
    symbols = symbols[np.concatenate(([True], (symbols[1:] != GAP) | (symbols[:-1] != GAP)))]
    pairs = (symbols[:-1] << 21) | symbols[1:]
    return np.concatenate((symbols[symbols != GAP], pairs, (pairs[:-1] << 21) | symbols[2:]))


def ranked(codes: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent codes, most frequent first, ties by code."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(documents: DataFrame) -> pd.DataFrame:
    """Profiles (lang, ngram, rank) from every document that has a text and a lang.

    N-grams are counted over all documents in Spark. Only the ``PROFILE_SIZE``
    most frequent of each language come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, names = pd.factorize(batch.column("lang").to_numpy(zero_copy_only=False))
            found: dict[int, list] = {}
            for first, texts in text_slices(batch.column("text")):
                starts, points = code_points(texts)
                of = langs[first:first + len(texts)]
                for lang in np.unique(of):
                    own = [letter_ngrams(points[starts[i]:starts[i + 1]]) for i in np.flatnonzero(of == lang)]
                    found.setdefault(int(lang), []).append(np.unique(np.concatenate(own), return_counts=True))
            for lang, parts in found.items():
                total = pd.Series(np.concatenate([c for _, c in parts])).groupby(np.concatenate([g for g, _ in parts])).sum()
                yield pa.RecordBatch.from_pydict({"lang": pa.array([names[lang]] * len(total), pa.string()),
                                                  "ngram": total.index.to_numpy(), "n": total.to_numpy()})

    counts = (documents.where("text is not null and lang is not null").select("lang", "text")
              .mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE)
            .select("lang", "ngram", (F.col("rank") - 1).alias("rank")).toPandas())


class ProfileMatcher:
    """Profiles as one table: the rank of every known n-gram in every language."""

    def __init__(self, profiles: pd.DataFrame):
        table = profiles.pivot_table(index="ngram", columns="lang", values="rank", fill_value=PROFILE_SIZE)
        self.langs, self.ngrams = [*table.columns], table.index.to_numpy(np.int64)
        self.ranks = table.to_numpy(np.int64)

    def match(self, points: np.ndarray) -> tuple[str, float]:
        """The nearest language and how near it is, 0 (nothing in common) to 1 (same ranks)."""
        codes = letter_ngrams(points)
        if not self.langs or not len(codes) or codes[0] == (GAP << 21 | GAP) or not (letter_table()[points] != GAP).any():
            return UNKNOWN, 0.0
        own = ranked(codes)
        place = np.minimum(np.searchsorted(self.ngrams, own), len(self.ngrams) - 1)
        moved = np.abs(self.ranks[place] - np.arange(len(own))[:, None])
        missing = (self.ngrams[place] != own)[:, None] | (self.ranks[place] == PROFILE_SIZE)
        distance = np.where(missing, PROFILE_SIZE, moved).sum(axis=0)
        best = int(distance.argmin())
        return self.langs[best], 1.0 - float(distance[best]) / (PROFILE_SIZE * len(own))


def identify_languages(documents: DataFrame, profiles: pd.DataFrame, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``documents`` with two more columns: the predicted language and its score (0 to 1).

    ``und`` and 0 if the text is null or has no letter, or no language is known.
    Ties go to the first language by name. Only the text decides. Existing
    columns of the same names are replaced.
    """
    kept = documents.drop(*names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + f", `{names[0]}` string, `{names[1]}` double"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ProfileMatcher(profiles)
        for batch in batches:
            found = []
            for _, texts in text_slices(batch.column("text")):
                starts, points = code_points(texts)
                found += [matcher.match(points[a:b]) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())],
                [*batch.schema.names, *names])

    return kept.mapInArrow(predict, schema)


def hashed_part(doc_id: Column, parts: int) -> Column:
    """A number from 0 to ``parts`` - 1 that depends on the doc_id as text; a null one counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def keep_identified(documents: DataFrame, min_score: float) -> DataFrame:
    """The rows of ``documents`` whose text resembles one of its languages, with their columns."""
    names = ("predicted language", "language score")
    found = identify_languages(documents, learn_profiles(documents), names)
    return found.where((F.col(f"`{names[0]}`") != UNKNOWN) & (F.col(f"`{names[1]}`") >= min_score)).select(
        *[F.col(f"`{c}`") for c in documents.columns])
