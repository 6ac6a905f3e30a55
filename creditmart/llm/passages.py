"""Removal of passages that stand more than once in a corpus.

A passage is a window of consecutive words. It is repeated if the same words also
start at any other place, in the same text or another. Windows are as many as words,
so most are ruled out before any is compared:

1. Sketch. A window falls into the counter of its rarest-looking part, the run of
   words with the smallest hash among its runs of half its length. Neighbouring
   windows share that part, so a text touches one counter for about nine windows.
   Every task counts its own texts, and Spark adds the counts up. Like in any
   count-min sketch a counter is never too low: a window whose counter stands at 1
   is unique. The sketch is one row of 2^44 counters, of which only those in use are
   kept, so it grows with the corpus and needs no broadcast.
2. Exact counts. The other windows are grouped by 128 bits of their words.

Both steps send back only what stands once, which is found without gathering the
places of any frequent passage: of a group of one, the smallest place is the place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.characters import FACTOR, mixed, text_slices, word_hashes
from creditmart.llm.tables import written
from creditmart.llm.words import split_words, starts_of, word_codes

WINDOW_WORDS = 35
#: Bits of a hash that don't matter to the sketch: it has 2^(64 - 20) counters.
COUNTER_SHIFT = np.uint64(20)
#: Bytes of text handled at once.
TEXT_BYTES = 2_000_000
KEY = ["doc_id", "print"]


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, by the place of its first one; runs beyond the end have the largest hash."""
    found = np.full(len(hashes), 2**64 - 1, np.uint64)
    if len(hashes) >= size:
        powers = np.full(len(hashes), FACTOR, np.uint64)
        inverse = np.full(len(hashes), pow(int(FACTOR), -1, 2**64), np.uint64)
        powers[0] = inverse[0] = 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers))))
        found[:len(hashes) - size + 1] = mixed((sums[size:] - sums[:-size]) * np.cumprod(inverse)[:len(hashes) - size + 1])
    return found


def sliding(best: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each value and the ``width`` - 1 that follow; the last ones see fewer."""
    found, span = values.copy(), 1
    while span < width:
        step = min(span, width - span)
        found[:max(0, len(found) - step)] = best(found[:max(0, len(found) - step)], found[step:])
        span += step
    return found


class Windows:
    """All windows of some texts, by the place of their first word."""

    def __init__(self, texts: pa.Array, size: int):
        self.size = size
        self.counts, self.words = split_words(texts)
        codes, vocabulary = word_codes(self.words)
        self.hashes = word_hashes(vocabulary)[codes] if len(codes) else np.zeros(0, np.uint64)
        self.starts = starts_of(self.counts)
        self.valid = np.arange(len(self.hashes)) + size <= np.repeat(self.starts[1:], self.counts)
        self.parts = run_hashes(self.hashes, size - size // 2)
        self.rarest = sliding(np.minimum, self.parts, size // 2 + 1)

    def counters(self) -> np.ndarray:
        """The sketch's counter of each window."""
        return (self.rarest >> COUNTER_SHIFT).view(np.int64)

    def rare_parts(self) -> np.ndarray:
        """Places of the parts that stand for at least one window."""
        highest = sliding(np.maximum, np.where(self.valid, self.rarest, np.uint64(0))[::-1], self.size // 2 + 1)[::-1]
        return np.flatnonzero(highest == self.parts)

    def suspicious(self, unique_counters: np.ndarray) -> np.ndarray:
        """Which windows the sketch can't rule out. A counter at 1 belongs to one text, so those of all texts may be mixed."""
        return self.valid & ~np.isin(self.counters(), unique_counters)


def text_of(place: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, place, side="right") - 1


def flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length of each list, and all values in order. A null list is empty."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return lengths, column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def standing_once(places: DataFrame, by: list[str], kept: str) -> DataFrame:
    """For each text, as one list, ``kept`` of those of its ``places`` whose group ``by`` has no other place."""
    values = [*KEY, *([kept] if kept not in by else [])]
    single = places.groupBy(*by).agg(F.count("*").alias("n"), *[F.min(c).alias(f"one {c}") for c in values]).where("n = 1")
    return single.groupBy(*[F.col(f"one {c}").alias(c) for c in KEY]).agg(
        F.collect_list(kept if kept in by else f"one {kept}").alias(kept))


def with_lists(texts: DataFrame, lists: DataFrame) -> DataFrame:
    """``texts`` with the lists found for each. Always a merge join: the lists grow with the corpus."""
    names = [c for c in lists.columns if c not in KEY]
    found = lists.select(F.col("doc_id").alias("of"), F.col("print").alias("its print"), *names)
    return texts.hint("merge").join(found, (F.col("print") == F.col("its print")) & F.col("doc_id").eqNullSafe(F.col("of")), "left").select(
        *KEY, "text", *names)


def remove_repeated_passages(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` (doc_id, text) without the words of repeated windows of ``window_words`` words.

    Words are runs of characters other than ASCII white space, compared unchanged.
    Returns one row per row of ``documents``: doc_id, n_words, n_removed and kept,
    the other words joined by single spaces. All copies of a passage go, the first
    included; what is repeated is judged on the texts as given. A text that is null
    or shorter than a window keeps all its words. Equal rows repeat each other,
    whatever their doc_ids. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("print", F.xxhash64("text"))

    def own_keys(batch: pa.RecordBatch, first: int, rows: np.ndarray) -> list[pa.Array]:
        return [batch.column(c).take(pa.array(rows + first)) for c in KEY]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column("text"), TEXT_BYTES):
                windows = Windows(part, window_words)
                places = windows.rare_parts()
                yield pa.RecordBatch.from_arrays(
                    [*own_keys(batch, first, text_of(places, windows.starts)),
                     pa.array((windows.parts[places] >> COUNTER_SHIFT).view(np.int64))], [*KEY, "counter"])

    counters = written(standing_once(texts.mapInArrow(sketch, "doc_id long, print long, counter long"), ["counter"], "counter"), "counters")

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column("text"), TEXT_BYTES):
                windows = Windows(part, window_words)
                places = np.flatnonzero(windows.suspicious(flat_lists(batch.column("counter").slice(first, len(part)))[1]))
                rows = text_of(places, windows.starts)
                hashes = [run_hashes(h, window_words)[places].view(np.int64) for h in (windows.hashes, mixed(windows.hashes ^ FACTOR))]
                yield pa.RecordBatch.from_arrays(
                    [*own_keys(batch, first, rows), pa.array(places - windows.starts[rows]), *map(pa.array, hashes)],
                    [*KEY, "place", "one", "two"])

    found = with_lists(texts, counters).mapInArrow(exact, "doc_id long, print long, place long, one long, two long")
    places = standing_once(found, ["one", "two"], "place")
    lists = written(counters.withColumn("place", F.lit(None).cast("array<long>")).unionByName(
        places.withColumn("counter", F.lit(None).cast("array<long>")))
        .groupBy(*KEY).agg(F.first("counter", ignorenulls=True).alias("counter"), F.first("place", ignorenulls=True).alias("place")), "unique")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column("text"), TEXT_BYTES):
                windows = Windows(part, window_words)
                own = batch.slice(first, len(part))
                repeated = windows.suspicious(flat_lists(own.column("counter"))[1])
                lengths, places = flat_lists(own.column("place"))
                repeated[places + np.repeat(windows.starts[:-1], lengths)] = False
                begun = np.concatenate((np.zeros(window_words, np.int64), np.cumsum(repeated)))
                kept = begun[window_words:] == begun[:-window_words]
                left = np.diff(np.concatenate(([0], np.cumsum(kept)))[windows.starts])
                lists = pa.ListArray.from_arrays(pa.array(starts_of(left).astype(np.int32)), windows.words.filter(pa.array(kept)))
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), pa.array(windows.counts), pa.array(windows.counts - left), pc.binary_join(lists, " ")],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return with_lists(texts, lists).mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
