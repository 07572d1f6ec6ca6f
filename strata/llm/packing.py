"""Packing tokenised documents into windows of fixed length by the sum-of-squares rule.

A document that fits no window is first cut into full windows.  What is left of it, like every shorter
document, is placed whole: of all fill levels that have room for it, and a new window, it goes where the
sum of the squared numbers of windows at each level becomes least.  That keeps the open windows spread
over many levels, so that most later documents find one that they fill exactly.  The numbers are held in
one array, with an entry for each level.

The windows still open at the end of a task are closed by cutting: their contents are laid end to end and
cut into full windows, and what remains into windows of powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
ID_BYTES = 4
OPEN_WINDOWS = 4096  # open windows a task holds before it closes them
KNOWN_CHARS = 1 << 24  # characters of words remembered with their ids
OUT_ROWS = 4096
MARKS = frozenset(".,;:!?")


class WordIds:
    """Token ids of texts, for tokenizers that drop white space and so never join two words.

    Words are kept with their ids, as most of them come again.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, each as four bytes, lowest first."""
        words = text.replace("\n", " ").split(" ")
        new = {word for word in words if word not in self.known}
        if new:
            if self.chars > KNOWN_CHARS:
                self.known, self.chars, new = {}, 0, set(words)
            marked = {word for word in new if ends_in_mark(word)}
            self.learn({word[:-1] for word in marked} | {word[-1] for word in marked} | (new - marked))
            self.known.update((word, self.known[word[:-1]] + self.known[word[-1]]) for word in marked)
            self.chars += sum(map(len, new))
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, words: set[str]) -> None:
        """Look up the ids of those words that are not known yet."""
        new = [word for word in words if word not in self.known]
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        packed = np.fromiter(itertools.chain.from_iterable(ids), dtype="<u4").tobytes()
        ends = list(itertools.accumulate(len(i) * ID_BYTES for i in ids))
        self.known.update((word, packed[start:end]) for word, start, end in zip(new, [0, *ends], ends, strict=False))


def ends_in_mark(word: str) -> bool:
    """Whether a punctuation mark follows the last letter of ``word``; such a mark has ids of its own."""
    return word[-1:] in MARKS and word[-2:-1].isascii() and word[-2:-1].isalpha()


class Piece(NamedTuple):
    """Consecutive tokens of one document."""

    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The piece in two, the first with ``at`` tokens."""
        return (self._replace(ids=self.ids[:at * ID_BYTES]),
                self._replace(ids=self.ids[at * ID_BYTES:], start=self.start + at))


class Packer:
    """Places pieces into windows of ``size`` tokens; full windows come out as lists of pieces."""

    def __init__(self, size: int, open_windows: int = OPEN_WINDOWS):
        self.size = size
        self.limit = open_windows
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.open = 0

    def level_for(self, length: int) -> int:
        """The fill level whose window should take ``length`` more tokens; 0 is a new window."""
        here, after = self.counts[:self.size - length + 1], self.counts[length:]
        # Half the change of the sum of squares when a window moves up from each level.
        change = np.where(here > 0, after - here + 1.0, np.inf)
        change[-1] -= 0.5  # a full window is no longer counted
        change[0] = after[0] + 0.5  # and a new one was not counted before
        return len(change) - 1 - int(np.argmin(change[::-1]))  # of equal levels the fullest

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place one document; yields the windows that it fills."""
        while piece.length >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        if not piece.length:
            return
        level = self.level_for(piece.length)
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
            self.open -= 1
        window.append(piece)
        level += piece.length
        if level == self.size:
            yield window
            return
        self.windows[level].append(window)
        self.counts[level] += 1
        self.open += 1
        if self.open > self.limit:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Close all open windows, cutting documents so that none needs padding."""
        left = [piece for level in reversed(self.windows) for window in level for piece in window]
        total = sum(piece.length for piece in left)
        self.__init__(self.size, self.limit)
        room = [self.size] * (total // self.size)
        room += [1 << bit for bit in reversed(range(self.size.bit_length())) if total % self.size >> bit & 1]
        left.reverse()
        for length in room:
            window = []
            while length:
                piece = left.pop()
                if piece.length > length:
                    piece, rest = piece.cut(length)
                    left.append(rest)
                window.append(piece)
                length -= piece.length
            yield window


@functools.lru_cache(maxsize=1)
def _word_ids(name: str) -> WordIds:
    """One tokenizer for each Python worker and file, kept between its tasks."""
    return WordIds(SparkFiles.get(name))


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every row of ``docs``, end it with ``end_id`` and pack all into windows of ``size`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its document's tokens before it),
    ``ids`` (32-bit numbers, lowest byte first), ``doc_tokens``, ``sequence_id`` (the window) and ``offset``
    (its place there).  Every token is in exactly one piece.  No window has padding: those that are not
    full hold a power of two tokens, at most one of each such length for every closing.

    A NULL or empty text has only the end token.  Rows with a NULL or repeated id are documents of their
    own.  Other columns are not read, whatever their names.  An empty table gives no rows.  Each task packs
    the rows of its partition in their order, so write the result if it is to be read more than once.

    The tokenizer must drop white space, as tokens are looked up word by word.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    doc_type = rows.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = _word_ids(name), Packer(size)
        sequence = TaskContext.get().partitionId() << 40
        id_type = None
        out: list[tuple] = []

        def full_windows() -> Iterator[list[Piece]]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                    ids = words.encode(text.as_py() or "") + end
                    yield from packer.add(Piece(doc.as_py(), 0, ids, len(ids) // ID_BYTES))
            yield from packer.close()

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            kinds = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*pieces, strict=True), kinds, strict=True)],
                names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for window in full_windows():
            offset = 0
            for piece in window:
                out.append((*piece, sequence, offset))
                offset += piece.length
            sequence += 1
            if len(out) >= OUT_ROWS:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    return rows.mapInArrow(pack, f"doc_id {doc_type}, start long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long")


def document_pieces(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each document's tokens lie in windows of 2048, with a checksum of each piece."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), path)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
