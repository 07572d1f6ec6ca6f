"""Removal of long byte strings that occur more than once in a corpus, by suffix arrays.

A string of 200 bytes that occurs twice contains the same anchor both times: the stretch of 132 bytes
with the smallest hash in it.  So the surroundings of equal anchors are brought together, and each
group is searched with a suffix array of its own.  Surroundings that are equal as a whole count once,
and anchors found only once are never sent anywhere.

An anchor that draws too many different surroundings, as the edge of a very common passage does, is
grown on either side by half of what it lacks to 200 bytes, until its groups are small.  Each string
around it contains one of the two grown anchors, so nothing is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.buckets import Crowds, measure_crowds, whole_groups
from strata.llm.repeats import as_array, flag_repeated, may_repeat, repeated_bitmap
from strata.llm.shingles import BATCH_BYTES, mix, prefix_sums, stretch
from strata.llm.suffix_array import suffix_array
from strata.session import shared_dir

LENGTH = 200  # bytes of a string that must not occur twice
ANCHOR = 132
GROUP_ROWS = 2048  # different surroundings of one anchor that are searched together
PLACE_BITS = np.uint64(28)  # of a position within a batch of texts


def growth(length: int = ANCHOR) -> list[int]:
    """Lengths that an anchor takes when it grows by half of what it lacks, up to ``LENGTH``."""
    lengths = [length]
    while lengths[-1] < LENGTH:
        lengths.append(lengths[-1] + -(-(LENGTH - lengths[-1]) // 2))
    return lengths


class Texts:
    """Some texts as one array of bytes, with running hashes and the bounds of each text."""

    def __init__(self, texts: list[bytes]):
        self.raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.sums = prefix_sums(self.raw)

    def anchors(self) -> np.ndarray:
        """Where the anchor of each string of ``LENGTH`` bytes begins, without repeats.

        It is the leftmost of the ``ANCHOR``-byte stretches with the smallest hash in the string.
        """
        windows = len(self.raw) - LENGTH + 1
        if windows < 1:
            return np.empty(0, dtype=np.int64)
        places = np.arange(len(self.raw) - ANCHOR + 1)
        least = stretch(self.sums, places, places + ANCHOR) >> PLACE_BITS << PLACE_BITS | places.astype(np.uint64)
        width, span = LENGTH - ANCHOR + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:windows], least[width - span:width - span + windows])
        inside = np.ones(windows, dtype=bool)  # strings that do not run into the next text
        for end in self.bounds[1:-1]:
            inside[max(end - LENGTH + 1, 0):end] = False
        found = (least[inside] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        return np.unique(found)


class Stretches:
    """Anchors at one stage of their growth, each with the part of its text that it can share.

    ``lo`` and ``hi`` bound the surroundings: whatever string of ``LENGTH`` bytes contains the
    stretch from ``a`` to ``b`` lies within them.
    """

    def __init__(self, texts: Texts, a: np.ndarray, length: int):
        owner = np.searchsorted(texts.bounds, a, side="right") - 1
        fits = (a >= texts.bounds[owner]) & (a + length <= texts.bounds[owner + 1])
        self.texts, self.length = texts, length
        self.a, self.owner = a[fits], owner[fits]
        self.b = self.a + length
        self.lo = np.maximum(texts.bounds[self.owner], self.b - LENGTH)
        self.hi = np.minimum(texts.bounds[self.owner + 1], self.a + LENGTH)
        self.keys = mix(stretch(texts.sums, self.a, self.b) + np.uint64(length))
        self.around = mix(stretch(texts.sums, self.lo, self.hi) + (self.a - self.lo).astype(np.uint64))

    def only(self, chosen: np.ndarray) -> Stretches:
        part = object.__new__(Stretches)
        part.texts, part.length = self.texts, self.length
        for name in ("a", "b", "owner", "lo", "hi", "keys", "around"):
            setattr(part, name, getattr(self, name)[chosen])
        return part

    def grown(self, length: int) -> Stretches:
        """Each stretch twice: grown to the left and to the right."""
        return Stretches(self.texts, np.unique(np.concatenate([self.a - (length - self.length), self.a])), length)


def follow(texts: Texts, levels: list[Crowds]) -> tuple[list[Stretches], Stretches]:
    """The stretches to be searched, and those still to be measured at the next stage of growth."""
    settled, lengths = [], growth()
    current = Stretches(texts, texts.anchors(), lengths[0])
    for stage, level in enumerate(levels):
        crowd = level.of(current.keys)
        last = stage == len(lengths) - 1
        settled.append(current.only(crowd >= 1 if last else crowd == 1))
        if last:
            return settled, current.only(crowd < 0)
        current = current.only(crowd > 1).grown(lengths[stage + 1])
    return settled, current


def batches_of(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Row keys and UTF-8 texts, in lists of about ``BATCH_BYTES`` bytes."""
    keys: list[int] = []
    texts: list[bytes] = []
    size = 0
    for batch in rows:
        for key, text in zip(batch["row_key"].to_pylist(), batch["text"], strict=True):
            keys.append(key)
            texts.append((text.as_py() or "").encode("utf-8", "replace"))
            size += len(texts[-1])
            if size >= BATCH_BYTES:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The bytes of each text that belong to a string found more than once in the corpus.

    Returns ``row_key`` (a hash of the row's id and text) and ``starts``, a list of pairs: all strings
    of ``LENGTH`` bytes that start from the first up to the second number occur somewhere else too, in
    another text or in the same one.  The pairs of a text come in any order and may overlap.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = _keyed(docs, id_col, text_col).select("row_key", "text")
    levels: list[Crowds] = []
    crowded = None  # texts that still had anchors to grow at the last stage
    while True:
        known = spark.sparkContext.broadcast((levels, crowded))
        measured = texts.mapInArrow(_measure(known), "key long, around long" + ", row_key long" * bool(levels))
        if levels:
            measured = measured.checkpoint()
            crowded = as_array(repeated_bitmap(measured.select("row_key", F.lit(2).alias("n")), "row_key", counted="n"))
        # One bit for each of 64 kinds of surroundings: many copies of a few kinds make no crowd.
        sizes = (measured.groupBy("key")
                 .agg(F.count(F.lit(1)).alias("n"), F.bit_or(F.expr("shiftleft(1L, int(around & 63))")).alias("kinds"))
                 .where("n > 1").select("key", F.when(F.bit_count("kinds") > 60, F.col("n")).otherwise(2).alias("size"))
                 .checkpoint())
        known.destroy()
        levels.append(measure_crowds(sizes, GROUP_ROWS))
        if len(levels) == len(growth()) or not levels[-1].sizes.any():
            break
    known = spark.sparkContext.broadcast(levels)
    around = texts.mapInArrow(_surroundings(known), "key long, around long, before binary, after binary, length int")
    shared = around.repartition("key").sortWithinPartitions("key").mapInArrow(
        search, "key long, around long, low int, high int")
    places = texts.mapInArrow(_places(known), "key long, around long, row_key long, a int")
    return places.join(shared, ["key", "around"]).groupBy("row_key").agg(
        F.collect_set(F.struct((F.col("a") - F.col("high")).alias("first"), (F.col("a") - F.col("low")).alias("last")))
        .alias("starts"))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("row_key"))


def _measure(known: Broadcast):
    """Keys and surroundings of the anchors at the first stage of growth not measured yet; after the first stage with their texts' keys.

    A text without anchors at one stage has none at the next, so it is not searched for them again.
    """
    def measure(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, crowded = known.value
        if crowded is not None:
            rows = (batch.filter(pa.array(may_repeat(batch["row_key"].to_numpy().view(np.uint64), crowded))) for batch in rows)
        for keys, texts in batches_of(rows):
            _, current = follow(Texts(texts), levels)
            columns = {"key": current.keys.view(np.int64), "around": current.around.view(np.int64)}
            if levels:
                columns["row_key"] = np.array(keys, dtype=np.int64)[current.owner]
            yield pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in columns.items()})
    return measure


def _surroundings(known: Broadcast):
    """What surrounds each shared anchor.  A task sends equal surroundings twice, which says enough."""
    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: set[int] = set()
        twice: set[int] = set()
        for _, texts in batches_of(rows):
            batch = Texts(texts)
            raw = batch.raw.tobytes()
            out = []
            for part in follow(batch, known.value)[0]:
                for key, around, lo, a, b, hi in zip(part.keys.view(np.int64).tolist(), part.around.view(np.int64).tolist(),
                                                     part.lo.tolist(), part.a.tolist(), part.b.tolist(), part.hi.tolist(),
                                                     strict=True):
                    name = key ^ around
                    if name not in twice:
                        (twice if name in once else once).add(name)
                        out.append((key, around, raw[lo:a], raw[b:hi], part.length))
            columns = zip(*out, strict=True) if out else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             names=["key", "around", "before", "after", "length"])
    return send


def _places(known: Broadcast):
    """Where each shared anchor stands: its row and its first byte."""
    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in batches_of(rows):
            batch = Texts(texts)
            for part in follow(batch, known.value)[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.keys.view(np.int64)), pa.array(part.around.view(np.int64)),
                     pa.array(np.array(keys, dtype=np.int64)[part.owner]),
                     pa.array((part.a - batch.bounds[part.owner]).astype(np.int32))],
                    names=["key", "around", "row_key", "a"])
    return send


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For surroundings sorted by anchor: which strings around the anchor occur more than once.

    Returns ``low`` and ``high`` for runs of them: how far before the anchor they start.  Surroundings
    that came more than once are repeated as a whole.  The others are searched in one suffix array for
    many anchors, after cutting off what no other text has in the same place.
    """
    for table, cuts in whole_groups(batches, ["key"], 8192):
        rows = table.to_pylist()
        runs: list[tuple[int, int, int, int]] = []
        searched: list[tuple[dict, bytes, bytes, bool]] = []
        for start, end in zip(cuts.tolist(), cuts[1:].tolist(), strict=False):
            different = {row["around"]: row for row in rows[start:end]}
            again = len(different) < end - start and Counter(row["around"] for row in rows[start:end])
            group = list(different.values())
            width = LENGTH - group[0]["length"]
            for row in group if again else ():
                if again[row["around"]] > 1:
                    low, high = max(0, width - len(row["after"])), min(width, len(row["before"]))
                    if low <= high:
                        runs.append((row["key"], row["around"], low, high))
            if len(group) > 1:
                before = shared_lengths([row["before"][::-1] for row in group])
                after = shared_lengths([row["after"] for row in group])
                searched += [(row, row["before"][len(row["before"]) - b:], row["after"][:a], bool(again) and again[row["around"]] > 1)
                             for row, b, a in zip(group, before, after, strict=True) if a + b >= width]
        if searched:
            runs += search_together(searched)
        yield pa.RecordBatch.from_arrays(
            [pa.array([run[k] for run in runs], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
            names=["key", "around", "low", "high"])


def shared_lengths(strings: list[bytes]) -> list[int]:
    """For each string, the longest start that it shares with any of the others."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    longest = [0] * len(strings)
    for one, other in zip(order, order[1:], strict=False):
        size = min(len(strings[one]), len(strings[other]))
        differ = int.from_bytes(strings[one][:size]) ^ int.from_bytes(strings[other][:size])
        shared = size - (differ.bit_length() + 7) // 8
        longest[one], longest[other] = max(longest[one], shared), max(longest[other], shared)
    return longest


def search_together(searched: list[tuple[dict, bytes, bytes, bool]]) -> list[tuple[int, int, int, int]]:
    """Runs of repeated strings among surroundings given as (row, before, after, already known).

    An anchor is written as a single number of its own, so two strings are equal only if they hold the
    same anchor at the same place.  Each text ends with a number that no other has.
    """
    count = len(searched)
    anchors: dict[int, int] = {}
    parts = []
    for at, (row, before, after, _) in enumerate(searched):
        anchor = anchors.setdefault(row["key"], len(anchors)) + count + 257
        parts += [np.frombuffer(before, dtype=np.uint8) + np.int64(count + 1), [anchor],
                  np.frombuffer(after, dtype=np.uint8) + np.int64(count + 1), [count - at]]
    text = np.concatenate([*parts, [0]]).astype(np.int64)
    before = np.array([len(b) for _, b, _, _ in searched])
    after = np.array([len(a) for _, _, a, _ in searched])
    begins = np.cumsum(np.append(0, before + after + 2))[:-1]
    width = LENGTH - np.array([row["length"] for row, *_ in searched])
    order = suffix_array(text)
    owner = np.searchsorted(begins, order, side="right") - 1
    ahead = before[owner] - (order - begins[owner])  # bytes between the start and the anchor
    inside = (ahead >= 0) & (ahead <= width[owner]) & (width[owner] - ahead <= after[owner])
    order, owner, ahead = order[inside], owner[inside], ahead[inside]
    same = _equal_neighbours(text, order, width[owner] + 1)
    repeated = (np.append(same, False) | np.append(False, same))[:len(order)]
    repeated &= ~np.array([known for *_, known in searched])[owner]
    runs: list[list[int]] = []
    for at, start in sorted(zip(owner[repeated].tolist(), ahead[repeated].tolist(), strict=True)):
        if runs and runs[-1][0] == at and runs[-1][2] == start - 1:
            runs[-1][2] = start
        else:
            runs.append([at, start, start])
    return [(searched[at][0]["key"], searched[at][0]["around"], low, high) for at, low, high in runs]


def _equal_neighbours(text: np.ndarray, order: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Whether each suffix and the next one in ``order`` agree in their first ``widths`` numbers."""
    same = widths[1:] == widths[:-1]
    for step in range(int(widths.max(initial=0))):
        at = np.flatnonzero(same & (widths[1:] > step))
        if not len(at):
            break
        same[at] = text[order[at] + step] == text[order[at + 1] + step]
    return same


def cut(text: bytes, starts: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the strings that start within ``starts``, and how many stretches went."""
    kept, end, spans = [], 0, 0
    reach = -1
    for first, last in sorted(starts):
        if first > reach:
            kept.append(text[end:first])
            spans += 1
        reach = end = max(reach, last + LENGTH)
    return b"".join([*kept, text[end:]]), spans


def mark_repeating(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``rows`` plus the boolean ``repeats``: true for all that have ``spans``, and by chance for a few others."""
    found = repeated_bitmap(spans.withColumn("n", F.lit(2)), "row_key", counted="n")
    return flag_repeated(rows, "row_key", found, "repeats")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text as bytes without what is repeated anywhere in the corpus.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else, in the same
    text or another.  Returns ``doc_id``, ``kept`` (binary), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (stretches removed) for each row of ``docs``.  NULL counts as empty.  Rows that are
    equal in id and text are repeats of each other like any other two texts.
    """
    rows = _keyed(docs, id_col, text_col)
    spans = repeated_spans(docs, id_col, text_col).checkpoint()
    marked = mark_repeating(rows, spans)  # only these texts are shuffled to meet their spans
    joined = (marked.where("repeats").join(spans, "row_key", "left").select("doc_id", "text", "starts")
              .unionByName(marked.where("not repeats").select("doc_id", "text"), allowMissingColumns=True))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts in zip(batch["text"], batch["starts"], strict=True):
                whole = text.as_py().encode("utf-8", "replace")
                kept, spans = cut(whole, [(s["first"], s["last"]) for s in starts.as_py() or ()])
                out.append((kept, len(whole), len(whole) - len(kept), spans))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*out, strict=True) if out else [()] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]],
                                             names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(remove, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without repeated strings, with a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
