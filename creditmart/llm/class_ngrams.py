"""A Brown class bigram model: P(word | previous word) = P(class | previous class) * P(word | class).

Every training word gets its class by exchange clustering over all word pairs.
Texts are encoded once, in chunks that hold their own vocabulary; numbers and counts
of words then reach the chunks in compressed blocks instead of one row per word of
running text. Every task gets the classes, one byte per word number, of which there
are at most ``MOST_NUMBERS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.characters import text_slices, word_hashes
from creditmart.llm.tables import removed, written
from creditmart.llm.words import split_words, word_codes

#: Bytes of text in a chunk.
CHUNK_BYTES = 8_000_000
EXCHANGE_CLASSES, EXCHANGE_ROUNDS = 64, 10
#: Words that training lacks are classed like most training words with their last letter (folded to 48 values) and the mark after it.
ENDINGS, MARKS = 48, ("", ".", ",", "|")
CLASSES = EXCHANGE_CLASSES + 1
#: Texts begin and end with this class, which has one member.
END = CLASSES - 1
#: The neighbours of words that make up about so many tokens are kept together, and so many words are moved at once.
BUCKET_TOKENS, MOVED_WORDS = 1_000_000, 5_000
#: In vocabularies beyond this size, words share numbers, and words with one number share a class. It bounds what tasks and driver hold.
MOST_NUMBERS = 2**28
#: Added to word counts, and weight of the class frequencies in transitions.
WORD_SMOOTHING, CLASS_SMOOTHING = 0.1, 4.0


def packed(*columns: np.ndarray) -> bytes:
    """Columns of numbers below 2^32, all of one length. Equal bytes of all numbers lie together, which compresses best."""
    numbers = np.concatenate([c.astype("<u4") for c in columns])
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(data: pa.Scalar, columns: int = 1) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data.as_py()), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(columns, -1)


def packed_words(words: pa.Array) -> bytes:
    """Words hold no spaces, so a space can stand between them."""
    return zstandard.compress(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_buffer())


def unpacked_words(data: pa.Scalar) -> pa.Array:
    text = zstandard.decompress(data.as_py()).decode()
    return pc.split_pattern(pa.array([text] if text else [], pa.string()), " ").flatten()


def encode_chunks(documents: DataFrame) -> DataFrame:
    """Texts as word numbers. One row per chunk: chunk, doc_ids, held_out, lengths, codes, words and n (in training texts)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), CHUNK_BYTES):
                part = batch.slice(first, len(texts))
                counts, words = split_words(texts, lower=True)
                codes, vocabulary = word_codes(words)
                training = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), counts)
                known = np.bincount(codes[training], minlength=len(vocabulary))
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                blocks = [pa.array([x], pa.binary()) for x in (packed(codes), packed_words(vocabulary), packed(known))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").slice(0, 1), one(part.column("doc_id")), one(part.column("held_out")), one(pa.array(counts)), *blocks],
                    ["chunk", "doc_ids", "held_out", "lengths", "codes", "words", "n"])

    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(
        encode, "chunk long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, codes binary, words binary, n binary")


def number_words(chunks: DataFrame) -> DataFrame:
    """Numbers and counts of all words, the most frequent ones first.

    Each chunk deals its words into buckets by their hash. A bucket holds the words of
    about eight chunks, however many there are, and numbers its words by itself. Returns
    for each bucket one row with its training words (chunk is null; codes are their
    endings), and one per chunk with what the chunk's codes stand for: numbers, or -1
    less the ending of words that training lacks.
    """
    buckets = 8 + chunks.count() // 8

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, n = unpacked_words(batch.column("words")[row]), unpacked(batch.column("n")[row])[0]
                bucket = (word_hashes(words) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                used = [order[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([bucket[x[0]] for x in used], pa.int64()), "chunk": pa.array([batch.column("chunk")[row].as_py()] * len(used), pa.int64()),
                    "words": pa.array([packed_words(words.take(pa.array(x))) for x in used], pa.binary()),
                    "found": pa.array([packed(x, n[x]) for x in used], pa.binary())})

    def number(blocks: pa.Table) -> pa.Table:
        parts = [unpacked_words(x) for x in blocks.column("words")]
        found = [unpacked(x, 2) for x in blocks.column("found")]
        own, words = word_codes(pa.concat_arrays(parts))
        totals = np.zeros(len(words), np.int64)
        np.add.at(totals, own, np.concatenate([n for _, n in found]).astype(np.int64))
        order = np.argsort(-totals, kind="stable")
        numbers, endings = np.empty(len(words), np.int64), word_endings(words)
        numbers[order] = (np.arange(len(words)) * buckets + blocks.column("bucket")[0].as_py()) % MOST_NUMBERS
        training = totals > 0
        rows = [(None, packed(endings[training]), packed(numbers[training]), packed_counts(totals[training]))]
        numbers = np.where(training, numbers, -1 - endings).astype(np.int32).view(np.uint32)
        ends = np.cumsum([len(x) for x in parts])
        for chunk, (codes, _), end in zip(blocks.column("chunk").to_pylist(), found, ends):
            mine = own[end - len(codes):end]
            rows.append((chunk, packed(codes), packed(numbers[mine]), packed_counts(totals[mine])))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3))], ["chunk", "codes", "numbers", "totals"])

    return (chunks.select("chunk", "words", "n").mapInArrow(deal, "bucket long, chunk long, words binary, found binary")
            .groupBy("bucket").applyInArrow(number, "chunk long, codes binary, numbers binary, totals binary"))


def packed_counts(counts: np.ndarray) -> bytes:
    return packed(counts >> 32, counts & 0xFFFFFFFF)


def unpacked_counts(data: pa.Scalar) -> np.ndarray:
    high, low = unpacked(data, 2)
    return (high.astype(np.int64) << 32) + low


def word_endings(words: pa.Array) -> np.ndarray:
    """Number of each word's ending."""
    last, mark = pc.utf8_slice_codeunits(words, -1), np.zeros(len(words), np.int64)
    for i, sign in enumerate(MARKS[1:], 1):
        mark[pc.equal(last, sign).to_numpy(zero_copy_only=False)] = i
    letters = pc.utf8_slice_codeunits(pc.utf8_rtrim(words, characters="".join(MARKS)), -1).dictionary_encode()
    folded = np.array([ord(c) % ENDINGS if c else 0 for c in letters.dictionary.to_pylist()] or [0], np.int64)
    return mark * ENDINGS + folded[letters.indices.to_numpy(zero_copy_only=False)]


def best_classes(before: np.ndarray, after: np.ndarray, classes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For each word, the class in which the training text is most likely.

    ``before`` and ``after`` count, for each word, the classes next to it;
    ``pairs`` counts how often each class follows each. A word is taken out of its
    class before the classes are compared.
    """
    ahead, behind = pairs.sum(axis=1), pairs.sum(axis=0)
    tokens = max(1.0, ahead.sum())
    # how much more often two classes meet than by chance; 0 for a class that is still empty
    pull = lambda met, one, other: np.log((met + 1) / (one * other / tokens + 1))
    known = pull(pairs, ahead[:, None], behind[None, :])
    score, number = before @ known + after @ known.T, np.arange(len(classes))
    for side, table, used, own, others in ((before, pairs.T, known.T, behind, ahead), (after, pairs, known, ahead, behind)):
        left = np.maximum(own[classes] - side.sum(axis=1), 0)[:, None]
        without = pull(np.maximum(table[classes] - side, 0), left, others[None, :])
        score[number, classes] += (side * (without - used[classes])).sum(axis=1)
    return score.argmax(axis=1)


def word_neighbours(chunks: DataFrame, tokens: int) -> tuple[DataFrame, int]:
    """The neighbours of all training words, and the number of buckets they are dealt into.

    Row ``bucket`` has those of every ``buckets``-th word from word ``bucket`` on, packed:
    words (counted among these), others (twice the neighbour's number, and 1 more if it comes
    after the word) and how often they meet.
    """
    buckets = 1 + tokens // BUCKET_TOKENS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = ChunkText(batch, row)
                own = chunk.numbers[chunk.codes].astype(np.int64)
                good = chunk.training[:-1] & (chunk.text[:-1] == chunk.text[1:])
                pairs, n = np.unique((own[:-1][good] << 32) + own[1:][good], return_counts=True)
                one, other = pairs >> 32, pairs & 0xFFFFFFFF
                keys, n = np.concatenate(((other << 32) + 2 * one, (one << 32) + 2 * other + 1)), np.concatenate((n, n))
                order = np.lexsort((keys, (keys >> 32) % buckets))
                keys, n = keys[order], n[order]
                bucket = (keys >> 32) % buckets
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(keys) else np.zeros(1, np.int64)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(bucket[cuts[:-1]], pa.int64()),
                    "neighbours": pa.array([packed((keys[a:b] >> 32) // buckets, keys[a:b] & 0xFFFFFFFF, n[a:b])
                                            for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def merge(blocks: pa.Table) -> pa.Table:
        words, others, n = np.concatenate([unpacked(x, 3) for x in blocks.column("neighbours")], axis=1)
        keys = (words.astype(np.int64) << 32) + others
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        n = np.minimum(np.add.reduceat(n[order].astype(np.int64), first), 2**32 - 1)  # the most that fits
        merged = packed(keys[first] >> 32, keys[first] & 0xFFFFFFFF, n)
        return pa.table({"bucket": blocks.column("bucket").slice(0, 1), "neighbours": pa.array([merged], pa.binary())})

    schema = "bucket long, neighbours binary"
    return written(chunks.select("held_out", "lengths", "codes", "numbers").mapInArrow(count, schema)
                   .groupBy("bucket").applyInArrow(merge, schema), "word-neighbours"), buckets


def exchange_classes(chunks: DataFrame, size: int, tokens: int) -> np.ndarray:
    """Exchange clustering of all training words, with numbers below ``size``, by their neighbours in all training texts.

    Spark counts the neighbours once. In each round it adds up how often classes
    meet, and each task then moves its own words. Half of the words move at a time,
    so that words that belong together don't change places.
    """
    classes = (np.arange(size) % EXCHANGE_CLASSES).astype(np.uint8)
    if not size:
        return classes
    neighbours, buckets = word_neighbours(chunks, tokens)
    context = chunks.sparkSession.sparkContext

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield batch.column("bucket")[i].as_py(), *unpacked(batch.column("neighbours")[i], 3)

    for turn in range(EXCHANGE_ROUNDS):
        shared = context.broadcast(classes)

        def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(EXCHANGE_CLASSES**2)
            for bucket, words, others, n in rows_of(batches):
                after = others & 1 == 1
                pair = shared.value[bucket::buckets][words[after]].astype(np.int64) * EXCHANGE_CLASSES + shared.value[others[after] >> 1]
                total += np.bincount(pair, n[after], len(total))
            yield pa.RecordBatch.from_pydict({"pair": np.arange(len(total)), "n": total})

        found = neighbours.mapInArrow(meet, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
        pairs = np.zeros(EXCHANGE_CLASSES**2)
        pairs[found["pair"]] = found["n"]
        pairs = pairs.reshape(EXCHANGE_CLASSES, EXCHANGE_CLASSES)

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket, words, others, n in rows_of(batches):
                own = shared.value[bucket::buckets].copy()
                for first in range(0, len(own), MOVED_WORDS):
                    a, b = np.searchsorted(words, [first, first + MOVED_WORDS])
                    part = own[first:first + MOVED_WORDS]
                    place = ((others[a:b] & 1).astype(np.int64) * len(part) + words[a:b] - first) * EXCHANGE_CLASSES + shared.value[others[a:b] >> 1]
                    sides = np.bincount(place, n[a:b], 2 * len(part) * EXCHANGE_CLASSES).reshape(2, len(part), EXCHANGE_CLASSES)
                    moves = np.flatnonzero(((bucket + buckets * (first + np.arange(len(part)))) // EXCHANGE_CLASSES % 2 == turn % 2) & sides.any(axis=(0, 2)))
                    part[moves] = best_classes(sides[0, moves], sides[1, moves], part[moves], pairs)
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int64()), "classes": pa.array([own.tobytes()], pa.binary())})

        classes = classes.copy()
        for row in neighbours.mapInArrow(move, "bucket long, classes binary").collect():
            classes[row["bucket"]::buckets] = np.frombuffer(row["classes"], np.uint8)
        shared.unpersist()
    removed(neighbours)
    return classes


class ChunkText:
    """One row of the chunk table as arrays."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, row: int = 0):
        get = lambda name: batch.column(name)[row]
        self.lengths = get("lengths").values.to_numpy(zero_copy_only=False)
        self.codes = unpacked(get("codes"))[0]
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.held_out = get("held_out").values.to_numpy(zero_copy_only=False)
        self.training = ~self.held_out[self.text]
        #: of the chunk's words: their numbers, or -1 less their ending if training lacks them
        self.numbers = unpacked(get("numbers"))[0].view(np.int32)


@dataclass
class ClassModel:
    classes: np.ndarray  #: by word number
    by_ending: np.ndarray  #: for words that training lacks
    transitions: np.ndarray | None = None  #: log10 P(class | previous class)
    mass: np.ndarray | None = None  #: smoothed size of each class

    def classes_of(self, numbers: np.ndarray) -> np.ndarray:
        found = self.by_ending[np.maximum(-1 - numbers, 0)]
        found[numbers >= 0] = self.classes[numbers[numbers >= 0]]
        return found

    def steps(self, chunk: ChunkText, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Previous and own class of every token, and the text it belongs to; each text's end comes last."""
        ends = np.cumsum(chunk.lengths + 1) - 1
        own = np.full(int((chunk.lengths + 1).sum()), END)
        inside = np.ones(len(own), bool)
        inside[ends] = False
        own[inside] = classes[chunk.codes]
        return np.concatenate(([END], own[:-1])) * CLASSES + own, np.repeat(np.arange(len(ends)), chunk.lengths + 1)


def score_texts(documents: DataFrame) -> DataFrame:
    """log10 probability of every text under a model learned from those not held out.

    ``documents`` needs doc_id, text and held_out. Returns one row per row:
    doc_id, held_out, n_tokens (words, and one end), n_known (tokens that occur
    in training), train_tokens, base_score (unigrams with 0.1 added to each
    count) and score (the class model). A null text is empty: only its end is
    scored. Other columns are ignored.
    """
    chunks = written(encode_chunks(documents), "chunks")
    texts = chunks.select(F.explode("held_out").alias("held_out")).where("not held_out").count()
    meanings = written(number_words(chunks), "word-numbers")
    vocabulary = meanings.where("chunk is null")

    def vocabulary_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, totals in zip(batch.column("numbers"), batch.column("totals")):
                numbers, totals = unpacked(numbers)[0], unpacked_counts(totals)
                yield pa.RecordBatch.from_pydict({"n": [totals.sum()], "words": [len(totals)], "size": [int(numbers.max(initial=0)) + 1]},
                                                 pa.schema([(k, pa.int64()) for k in ("n", "words", "size")]))

    n_words, n_different, size = vocabulary.select("numbers", "totals").mapInArrow(vocabulary_sizes, "n long, words long, size long").agg(
        *[F.coalesce(x, F.lit(0)) for x in (F.sum("n"), F.sum("words"), F.max("size"))]).first()
    tokens, different = n_words + texts, n_different + (texts > 0)

    def join_meanings(left: pa.Table, right: pa.Table) -> pa.Table:
        codes = [unpacked(x)[0] for x in right.column("codes")]
        numbers, totals = np.zeros(sum(map(len, codes)), np.uint32), np.zeros(sum(map(len, codes)), np.int64)
        for place, number, total in zip(codes, right.column("numbers"), right.column("totals")):
            numbers[place], totals[place] = unpacked(number)[0], unpacked_counts(total)
        return (left.select(["doc_ids", "held_out", "lengths", "codes"])
                .append_column("numbers", pa.array([packed(numbers)], pa.binary()))
                .append_column("totals", pa.array([packed_counts(totals)], pa.binary())))

    numbered = written(chunks.select("chunk", "doc_ids", "held_out", "lengths", "codes").groupBy("chunk").cogroup(
        meanings.where("chunk is not null").withColumnRenamed("chunk", "of").groupBy("of")).applyInArrow(
        join_meanings, "doc_ids array<long>, held_out array<boolean>, lengths array<long>, codes binary, numbers binary, totals binary"), "numbered-chunks")
    removed(chunks)
    chunks = numbered
    classes = documents.sparkSession.sparkContext.broadcast(exchange_classes(chunks, size if n_words else 0, n_words))

    def class_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for endings, numbers, totals in zip(*(batch.column(k) for k in ("codes", "numbers", "totals"))):
                found = pd.DataFrame({"ending": unpacked(endings)[0].astype(np.int64), "class": classes.value[unpacked(numbers)[0]].astype(np.int64),
                                      "n": unpacked_counts(totals), "words": 1})
                yield pa.RecordBatch.from_pandas(found.groupby(["ending", "class"], as_index=False).sum(), preserve_index=False)

    sizes = (vocabulary.select("codes", "numbers", "totals").mapInArrow(class_sizes, "ending long, class long, n long, words long").groupBy("ending", "class")
             .agg(F.sum("n").alias("n"), F.sum("words").alias("words")).toPandas())
    removed(meanings)
    endings = np.zeros((ENDINGS * len(MARKS), EXCHANGE_CLASSES))
    endings[sizes["ending"].to_numpy(np.int64), sizes["class"].to_numpy(np.int64)] = sizes["words"]
    by_ending = np.where(endings.any(axis=1), endings.argmax(axis=1), endings.sum(axis=0).argmax())
    sizes = sizes.groupby("class", as_index=False)[["n", "words"]].sum()

    def class_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, model = np.zeros(CLASSES**2, np.int64), ClassModel(classes.value, by_ending)
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = ChunkText(batch, row)
                steps, text = model.steps(chunk, model.classes_of(chunk.numbers))
                total += np.bincount(steps[~chunk.held_out[text]], minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pair, "n": total[pair]})

    pairs = (chunks.select("held_out", "lengths", "codes", "numbers").mapInArrow(class_pairs, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(CLASSES**2)
    table[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    table = table.reshape(CLASSES, CLASSES)
    share = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    transitions = np.log10((table + CLASS_SMOOTHING * share) / (table.sum(axis=1, keepdims=True) + CLASS_SMOOTHING)).ravel()
    mass = np.full(CLASSES, WORD_SMOOTHING)
    mass[sizes["class"].to_numpy(np.int64)] += (sizes["n"] + WORD_SMOOTHING * sizes["words"]).to_numpy(float)

    base = tokens + WORD_SMOOTHING * (different + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ClassModel(classes.value, by_ending, transitions, mass)
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = ChunkText(batch, row)
                known = unpacked_counts(batch.column("totals")[row])
                own = model.classes_of(chunk.numbers)
                steps, text = model.steps(chunk, own)
                amount = len(chunk.lengths)
                by_text = lambda values: np.bincount(chunk.text, values[chunk.codes], amount)
                plain = np.log10((known + WORD_SMOOTHING) / base)
                emitted = np.log10((known + WORD_SMOOTHING) / model.mass[own])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_ids")[row].values, "held_out": chunk.held_out, "n_tokens": chunk.lengths + 1,
                    "n_known": by_text(known > 0).astype(np.int64) + int(texts > 0), "train_tokens": np.full(amount, tokens),
                    "base_score": by_text(plain) + np.log10((texts + WORD_SMOOTHING) / base),
                    "score": by_text(emitted) + np.bincount(text, model.transitions[steps], amount)})

    return chunks.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
