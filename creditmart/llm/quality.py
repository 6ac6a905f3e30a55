"""Quality rules for documents: word rules, and a perplexity band for each language.

Texts that the character model finds far less or far more likely than other
texts of their language are rejected: noise on one side, monotonous filler on
the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.characters import FACTOR, count_flags, flat_bytes, mixed, text_slices, word_hashes
from creditmart.llm.perplexity import CharacterModel, count_ngrams, text_ngrams
from creditmart.llm.tables import written
from creditmart.llm.words import split_words, starts_of, word_codes

MIN_WORDS = 50
#: Percent of a text's words that may lie in 3-word sequences found twice or more.
MAX_REPEATED = 50
#: A band reaches this many interquartile ranges beyond the quartiles of its language's log perplexities.
BAND_WIDTH = 4.0
#: And at least this far, for languages with few different texts.
LEAST_REACH = 0.1
SYMBOL_BYTES = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
SPACE_BYTES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
CONTINUED_BYTES = (np.arange(256) & 0xC0) == 0x80

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lists = pc.split_pattern(texts, "\n")
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    codes, lines = word_codes(lists.flatten())
    wordy = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    again = pd.Series(text * (len(lines) + 1) + codes).duplicated().to_numpy()
    return np.bincount(text[again & wordy[codes]], minlength=len(texts))


def repeated_words(counts: np.ndarray, words: pa.Array) -> np.ndarray:
    """Words in 3-word windows that occur twice or more in their text, the first time included."""
    text = np.repeat(np.arange(len(counts)), counts)
    if len(text) < 3:
        return np.zeros(len(counts), np.int64)
    codes, vocabulary = word_codes(words)
    codes, size = codes.astype(np.int64), len(vocabulary)
    pairs, _ = pd.factorize(codes[:-1] * size + codes[1:])
    windows, different = pd.factorize(pairs[:-1].astype(np.int64) * size + codes[2:])
    whole = text[:-2] == text[2:]
    keys = np.where(whole, windows * len(counts) + text[:-2], -1 - np.arange(len(windows)))
    again = pd.Series(keys).duplicated(keep=False).to_numpy()
    covered = np.zeros(len(text), bool)
    for i in range(3):
        covered[i:len(again) + i] |= again
    return np.bincount(text[covered], minlength=len(counts))


def text_prints(counts: np.ndarray, words: pa.Array) -> np.ndarray:
    """The smallest hash of each text's 3-word windows: copies share it, and so do most near copies."""
    hashes, found = word_hashes(words), np.full(len(counts), np.iinfo(np.int64).max)
    text = np.repeat(np.arange(len(counts)), counts)
    if len(text) > 2:
        windows = mixed((hashes[:-2] * FACTOR + hashes[1:-1]) * FACTOR + hashes[2:]).view(np.int64)
        whole = text[:-2] == text[2:]
        filled = np.flatnonzero(counts > 2)
        found[filled] = np.minimum.reduceat(windows[whole], starts_of(counts[filled] - 2)[:-1]) if len(filled) else 0
    return found


def measure_texts(texts: pa.Array, model: CharacterModel) -> dict[str, np.ndarray]:
    counts, words = split_words(texts)
    starts, flat = flat_bytes(texts)
    ngram_starts, ngrams = text_ngrams(texts)
    scores = np.concatenate(([0.0], np.cumsum(model.score(ngrams), dtype=np.float64)))[ngram_starts]
    return {
        "text_print": text_prints(counts, words),
        "n_words": counts,
        "word_chars": count_flags(~(SPACE_BYTES | CONTINUED_BYTES)[flat], starts),
        "n_symbols": count_flags(SYMBOL_BYTES[flat], starts),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(counts, words),
        "log_perplexity": -np.diff(scores) / np.maximum(np.diff(ngram_starts), 1),
    }


def judge_documents(documents: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``documents`` (doc_id, text, lang).

    Returns doc_id, fingerprint (of the text), lang, the counts in ``MEASURES``,
    log_perplexity (natural log, per character), base_failed (fewer than
    ``MIN_WORDS`` words, or over ``MAX_REPEATED`` percent in repeated windows)
    and kept (not failed and inside the perplexity band of its lang; a null lang
    has a band of its own). Exact and near copies
    of a text count about once for its band. A null text has no words and fails. Equal rows get
    equal verdicts. Other columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(CharacterModel.fit(count_ngrams(documents)))

    kept = ["doc_id", "fingerprint", "lang"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure_texts(texts, model.value) for _, texts in text_slices(batch.column("text"))]
            if parts:
                values = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
                yield pa.RecordBatch.from_arrays(
                    [*map(batch.column, kept),
                     *[pa.array(v, pa.float64() if k == "log_perplexity" else pa.int64()) for k, v in values.items()]],
                    [*kept, *values])

    measured = written(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text", "lang").alias("fingerprint"),
                         "lang", "text")
        .mapInArrow(measure, "doc_id long, fingerprint long, lang string, text_print long, " + ", ".join(f"{m} long" for m in MEASURES)
                    + ", log_perplexity double"), "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    reach = F.greatest(BAND_WIDTH * (F.col("q")[1] - F.col("q")[0]), F.lit(LEAST_REACH))
    bands = (measured.where("not base_failed").groupBy(F.col("lang").alias("band_lang"), "text_print").agg(F.min("log_perplexity").alias("log_perplexity"))
             .groupBy("band_lang").agg(quartiles.alias("q"))
             .select("band_lang", (F.col("q")[0] - reach).alias("lowest"), (F.col("q")[1] + reach).alias("highest")))
    inside = F.col("log_perplexity").between(F.col("lowest"), F.col("highest"))
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .drop("band_lang", "lowest", "highest", "text_print"))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with their columns."""
    good = judge_documents(documents).where("kept").select(F.col("fingerprint").alias("good text")).distinct()
    fingerprint = F.xxhash64("doc_id", "text", "lang")
    return documents.join(good, fingerprint == F.col("good text"), "left_semi")
