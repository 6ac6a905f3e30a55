"""SentencePiece encoding and decoding that also splits giant documents.

Ordinary texts go to the SentencePiece library. A giant text is cut into chunks
at any character, and each chunk is encoded by a task of its own. What a chunk
needs to know is the boundary state: which piece covers the cut.

The segmentation is a best path through all pieces of the text. In a
byte-pair-encoding model, a series of pieces is what the merges produce exactly
if every two neighbours are what the merges make of these two alone. So a step
between two pieces weighs 0 if that holds and minus infinity if not, and only one
path through the whole text has a finite weight.

1. Each chunk gives its transfer matrix: the finite entries between the pieces
   that may cover its first cut and those that may cover its last one.
2. The matrices of a document are combined in the (max, +) algebra, which leaves
   one state at every cut.
3. Each chunk traces its own path between its two states.
"""

from __future__ import annotations

import re
from ast import literal_eval
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.characters import text_slices
from creditmart.llm.tables import written

#: Characters in a chunk. Longer texts are split.
CHUNK_CHARS = 32_768
#: Ids decoded at once, and pairs of pieces whose fit is remembered by a worker.
DECODED_IDS, KNOWN_PAIRS = 200_000, 50_000
GAP = "▁"
#: No piece reaches across the start of a word.
WORD_START = re.compile(f"(?<!{GAP}){GAP}")

State = tuple[int, int]  # start and end of the piece that covers a cut, relative to the cut


class PieceModel:
    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.first_byte = self.library.piece_to_id("<0x00>")
        self.fit = lru_cache(maxsize=KNOWN_PAIRS)(self._fit)

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(path: str) -> "PieceModel":
        """One model for all tasks of a Python worker."""
        return PieceModel(path)

    def merge(self, text: str) -> list[str]:
        """What the merges make of a short text: the best pair first, the leftmost of equals."""
        parts = [*text]
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _fit(self, one: str, other: str) -> bool:
        return self.merge(one + other) == [one, other]

    def starting(self, text: str, at: int) -> list[int]:
        """Ends of all pieces that start here; a character without a piece stands for itself."""
        return [at + n for n in range(1, min(self.longest, len(text) - at) + 1) if n == 1 or text[at:at + n] in self.ids]

    def paths(self, text: str, begin: list[State], cut: int) -> dict[State, dict[State, State | None]]:
        """For each first piece, every piece that a finite path reaches, with the one before it, up to those that cover ``cut``."""
        return {first: self._path(text, first, cut) for first in begin}

    def _path(self, text: str, first: State, cut: int) -> dict[State, State | None]:
        before: dict[State, State | None] = {first: None}
        open_at = {first[1]: [first]}
        for at in range(first[1], cut):
            for piece in open_at.pop(at, ()):
                for end in self.starting(text, at):
                    if (at, end) not in before and self.fit(text[slice(*piece)], text[at:end]):
                        before[at, end] = piece
                        open_at.setdefault(end, []).append((at, end))
        return before

    def numbers(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self.first_byte + b for b in piece.encode("utf-8", "surrogatepass")]


class Chunk:
    """A part of a text between two cuts, with enough context to see every piece that covers them."""

    def __init__(self, model: PieceModel, text: str, start: int, end: int, is_last: bool):
        self.model, self.text, self.start, self.end, self.is_last = model, text, start, end, is_last
        inner = [m.start() for m in WORD_START.finditer(text, start, end)]
        self.words = (inner[0], inner[-1]) if inner else None

    def covering(self, cut: int) -> list[State]:
        """Every piece that holds the last character before the cut."""
        return [(at, end) for at in range(max(0, cut - self.model.longest), cut) for end in self.model.starting(self.text, at) if end >= cut]

    def _spans(self, states: list[State] | None) -> list[tuple[dict, int, bool]]:
        """The stretches to walk: from the first cut to a word, and from the last word to the last cut."""
        first = lambda at: [(at, end) for end in self.model.starting(self.text, at)]
        if self.words is None:
            return [(self.model.paths(self.text, states if states is not None else first(self.start), self.end), self.end, self.is_last)]
        head = [] if states is None else [(self.model.paths(self.text, states, self.words[0]), self.words[0], True)]
        return [*head, (self.model.paths(self.text, first(self.words[1]), self.end), self.end, self.is_last)]

    def matrix(self, is_first: bool) -> list[tuple[State | None, State | None]]:
        """Finite entries, with states relative to their cuts; None is the state before the text and after it."""
        spans = self._spans(None if is_first else self.covering(self.start))
        reached = lambda path, cut, exact: [p for p in path if (p[1] == cut if exact else p[0] < cut <= p[1])]
        ends = lambda span, path: {None if self.is_last else (a - self.end, b - self.end) for a, b in reached(path, self.end, span[2])}
        before = lambda state: None if is_first else (state[0] - self.start, state[1] - self.start)
        if len(spans) == 1:
            outs = {(before(s), e) for s, path in spans[0][0].items() for e in ends(spans[0], path)}
            return sorted(outs, key=str)
        ins = {before(s) for s, path in spans[0][0].items() if reached(path, self.words[0], True)}
        outs = {e for path in spans[1][0].values() for e in ends(spans[1], path)}
        return sorted(((i, o) for i in ins for o in outs), key=str)

    def trace(self, begin: State | None, end: State | None) -> list[int]:
        """Ids of all pieces that start in this chunk."""
        spans = self._spans(None if begin is None else [(begin[0] + self.start, begin[1] + self.start)])
        found: list[int] = []
        for number, (paths, cut, _) in enumerate(spans):
            last = number == len(spans) - 1
            if last and self.words is not None:
                first_word = self.start if begin is None else self.words[0]
                middle = self.text[first_word:self.words[1]]
                found += self.model.library.encode(middle[1:]) if middle else []
            found += self._trace(paths, cut, None if not last or end is None else (end[0] + self.end, end[1] + self.end))
        return found

    def _trace(self, paths: dict, cut: int, end: State | None) -> list[int]:
        for path in paths.values():
            for piece in [p for p in path if p[1] == cut] if end is None else [end]:
                pieces = []
                while piece is not None and piece in path:
                    pieces.append(piece)
                    piece = path[piece]
                if pieces:
                    return [i for a, b in reversed(pieces) if a >= self.start for i in self.model.numbers(self.text[a:b])]
        raise ValueError("no path between the states of a chunk")


def cuts_of(text: str, size: int) -> list[int]:
    """Ends of the chunks. A cut never splits a run of gaps, whose merges depend on their place in the run."""
    cuts, at = [], size
    while at < len(text) - size // 2:
        while at < len(text) and text[at] == GAP:
            at += 1
        if at >= len(text) - 64:
            break
        cuts.append(at)
        at += size
    return [*cuts, len(text)]


def choose_states(matrices: list[list[tuple]]) -> list[tuple]:
    """The states before and after each chunk on the one path of finite weight."""
    reached = [{None}]
    for matrix in matrices:
        reached.append({after for before, after in matrix if before in reached[-1]})
    state, chosen = None, []
    for matrix, known in zip(reversed(matrices), reversed(reached[:-1])):
        before = next(b for b, after in matrix if after == state and b in known)
        chosen.append((before, state))
        state = before
    return chosen[::-1]


def encode_documents(documents: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Piece ids of every text, as the SentencePiece library gives them.

    Returns doc_id, part and ids. A text of up to ``chunk_chars`` characters has
    the one part 0, a longer one a row for each chunk; the ids of its parts in
    turn are those of the text. A null text counts as empty and has no ids. Rows
    with equal or null doc_ids are encoded each on its own. Other columns are
    ignored.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    giant = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = PieceModel.shared(model_path).library
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(np.zeros(len(texts), np.int32)),
                     pa.array(library.encode(texts.to_pylist(), num_threads=1), pa.list_(pa.int32()))], ["doc_id", "part", "ids"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = PieceModel.shared(model_path).longest
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(c) for c in ("row", "doc_id", "text"))):
                text = GAP + text.as_py().replace(" ", GAP)
                start, parts = 0, []
                for end in cuts_of(text, chunk_chars):
                    left = max(0, start - context)
                    parts.append((row.as_py(), doc_id.as_py(), len(parts), text[left:end + context], start - left, end - left, end == len(text)))
                    start = end
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*parts), (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.bool_()))],
                    ["row", "doc_id", "part", "text", "start", "end", "is_last"])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel.shared(model_path)
        for batch in batches:
            found = [repr(Chunk(model, r["text"], r["start"], r["end"], r["is_last"]).matrix(r["part"] == 0))
                     for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("part"), pa.array(found, pa.string())], ["row", "part", "matrix"])

    def combine(table):
        table = table.sort_by("part")
        states = choose_states([literal_eval(m) for m in table.column("matrix").to_pylist()])
        return table.drop(["matrix"]).append_column("states", pa.array([repr(s) for s in states], pa.string()))

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel.shared(model_path)
        for batch in batches:
            ids = [Chunk(model, r["text"], r["start"], r["end"], r["is_last"]).trace(*literal_eval(r["states"])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "part", "ids"])

    chunks = written(rows.where(giant).mapInArrow(
        split, "row long, doc_id long, part int, text string, start int, end int, is_last boolean"), "pieces")
    states = (chunks.mapInArrow(transfer, "row long, part int, matrix string")
              .groupBy("row").applyInArrow(combine, "row long, part int, states string"))
    result = "doc_id long, part int, ids array<int>"
    return rows.where(~giant).mapInArrow(encode, result).unionByName(chunks.join(states, ["row", "part"]).mapInArrow(trace, result))


def decode_parts(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, part, ids, text): the text of each part; joined in order, a document's parts give its text back."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = PieceModel.shared(model_path).library
        gap = library.piece_to_id(GAP)
        for batch in batches:
            ends = np.cumsum(batch.column("ids").value_lengths().to_numpy(zero_copy_only=False))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, DECODED_IDS + (ends[first - 1] if first else 0), side="right")))
                some = batch.slice(first, last - first)
                # the library drops one gap before the first word: a later part gets one more to lose
                texts = library.decode([[gap, *ids] if part else ids for part, ids in zip(some.column("part").to_pylist(), some.column("ids").to_pylist())])
                yield some.append_column("text", pa.array(texts, pa.string()))
                first = last

    return encoded.mapInArrow(decode, "doc_id long, part int, ids array<int>, text string")
