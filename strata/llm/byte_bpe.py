"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

The rank file lists byte strings in merge order.  Each byte is mapped to a character, and
every byte string becomes a BPE piece whose score is its negated rank, so sentencepiece merges the
same pairs in the same order.  Nothing is trained and the text is not normalised.  The text is cut
by the split pattern first and each match encoded by itself; a task remembers the matches it has
seen, as most of them repeat.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BREAK = "\u0101"
SPACE_RUN = regex.compile(r"\s (?!$)|\s$")
UNKNOWN, NORMAL, BPE = 2, 1, 2  # piece types and model type of the sentencepiece format


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a length-delimited value, a small number or a 32-bit float."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def read_ranks(data: bytes) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), in rank order."""
    rows = [line.split() for line in data.splitlines() if line]
    pieces = [b""] * len(rows)
    for piece, rank in rows:
        pieces[int(rank)] = base64.b64decode(piece)
    return pieces


def as_chars(raw: bytes) -> str:
    """Each byte as the character of its number; 0, which sentencepiece refuses, as U+0100."""
    return raw.decode("latin-1").replace("\0", "\u0100")


def build_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model, with ranks as ids and ``<unk>`` after the last."""
    vocabulary = [_field(1, _field(1, as_chars(p).encode()) + _field(2, float(-rank)) + _field(3, NORMAL))
                  for rank, p in enumerate(pieces)]
    vocabulary.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, UNKNOWN)))
    trainer = _field(3, BPE) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(vocabulary) + _field(2, trainer) + _field(3, normaliser)


class ByteBpe:
    """Encodes texts to ranks and back."""

    def __init__(self, ranks: bytes, split: str = SPLIT, remembered: int = 300_000):
        self.pieces = read_ranks(ranks)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=build_model(self.pieces))
        self.unknown = len(self.pieces)
        self.matches = regex.compile(split).findall
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def encode_matches(self, matches: list[str]) -> list[bytes]:
        """Ranks of each match of the split pattern, encoded by itself, as 32-bit numbers.

        One call takes all of them, kept apart by a character that no piece holds and that so comes
        back as the unknown id.
        """
        mapped = as_chars(b"\xff".join(map(str.encode, matches)))  # no text has the byte FF
        ids = np.array(self.model.encode(mapped.replace("\xff", BREAK)), dtype=np.int32)
        ends = (np.flatnonzero(ids == self.unknown) * 4).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *[end + 4 for end in ends]], [*ends, len(raw)], strict=True)]

    def learn(self, words: list[str]) -> None:
        """Encode ``words``, each as it stands after a space; one that begins with a space, without."""
        matches = [self.matches(word[1:] if word[:1] == " " else " " + word) for word in words]
        encoded = iter(self.encode_matches(list(chain.from_iterable(matches))))
        for word, own in zip(words, matches, strict=True):
            self.known[word] = next(encoded) if len(own) == 1 else b"".join(islice(encoded, len(own)))

    def encode(self, text: str) -> np.ndarray:
        """Token ranks of a text.

        A space between two characters that are no white space always begins a match, so most texts
        can be cut at their spaces, and words already known need no further splitting.
        """
        if not text:
            return np.empty(0, dtype=np.int32)
        if text[0].isspace() or SPACE_RUN.search(text):
            return np.frombuffer(b"".join(self.encode_matches(self.matches(text))), dtype=np.int32)
        words = text.split(" ")
        words[0] = " " + words[0]
        new = {word for word in words if word not in self.known}
        if new:
            if len(self.known) > self.remembered:
                self.known.clear()
                new = set(words)
            self.learn(list(new))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def _codec(name: str) -> ByteBpe:
    """One codec for each Python worker and rank file, kept between its tasks."""
    with open(SparkFiles.get(name), "rb") as file:
        return ByteBpe(file.read())


def _ship(spark: SparkSession, rank_path: str) -> str:
    """Send the rank file to every executor; returns the name to find it by."""
    spark.sparkContext.addFile(rank_path)
    return os.path.basename(rank_path)


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (token ranks) of every row; a NULL text has no tokens."""
    name = _ship(docs.sparkSession, rank_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))],
                                             names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """The inverse of :func:`encode_documents`: ``doc_id`` and ``text``.

    Bytes that are no UTF-8, which only ids from elsewhere give, become replacement characters.
    """
    name = _ship(encoded.sparkSession, rank_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            texts = [codec.decode(ids or []).decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def token_digests(docs: DataFrame, rank_path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and report digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes).  A NULL text counts as empty.
    """
    name = _ship(docs.sparkSession, rank_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        decimal = [str(i) for i in range(len(codec.pieces))]
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "").tolist()
                counts.append(len(ids))
                id_digests.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str, rank_path: str | None = None) -> DataFrame:
    """Token count and digests of every document, by the rank file of ``TOKENIZER_DIR``."""
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), rank_path)
