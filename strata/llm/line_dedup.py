"""Removal of lines that repeat or nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, with repeats of a word numbered.  Their hashes deal the words into parts, a few more
than two similar lines can differ in words.  Such lines then agree in several whole parts.  All lines put their parts
in the same order, most letters first, so similar lines share one of the first few, and meet in its bucket.

A first pass over the texts sends only parts, each with a sketch of its line.  A sketch is a row of bits of which every
word turns one over, so it shows in how many words two lines must differ.  Most lines meet none that could be similar,
and are never looked at again.  The others meet in their buckets, where their words decide.  Each is compared in full with
the few lines closest to it, and with all others only if none of those is similar enough.

Equal lines are one line once they have been sent.  Crowded buckets are dealt into blocks and cells (see
:mod:`strata.llm.buckets`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.buckets import Crowds, measure_crowds, whole_groups
from strata.llm.repeats import as_array, may_repeat, repeated_bitmap
from strata.llm.shingles import batches_of, measured_words, mix
from strata.session import shared_dir

BANDS = np.unique(np.ceil(1.6 ** np.arange(47)).astype(np.int64))  # least words of the lines that are dealt into equally many parts
KEY_GROUPS = 1 << 10  # of part keys that are searched together
MOST_BITS = 28  # log2 of the bits in the largest maps of keys and lines
HELD_KEYS = 1 << 20
SKETCH_BITS = 32 * np.arange(1, 9)  # of the sketches sent with parts
TOLD_APART = SKETCH_BITS / 2 - 1.9 * np.sqrt(SKETCH_BITS)  # unrelated lines nearly always differ in more bits than this
MOST_COMPARED = 1 << 15  # different lines of a bucket that the first pass compares; more are all looked at again
BLOCK_ROWS = 2048  # lines of a bucket compared with each other in one cell
SHORT_LINE = 64  # words
SENT_LINES = 1 << 12
CLOSEST = 2  # lines of a cell that a line is compared with first
ENOUGH = 8  # lines of a cell among which those are chosen
HELD_PAIRS = 1 << 20
LINES = "doc_id long, line int, name long, size int, sketch_a long, sketch_b long, parts array<int>, words array<int>"
MET = "key int, cell long, block long, size int, later boolean, name long, doc_id long, line int, sketch_a long, sketch_b long"
PAIRS = "name long, earlier long, more boolean"


def counted_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one range after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def line_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of some lines as hashes, those of one line together, their lengths, and where each line's words begin.

    Repeats of a word within a line are numbered, so that their hashes differ.
    """
    hashes, lengths, starts = measured_words(texts)
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(np.count_nonzero(sizes), dtype=np.uint64), sizes[sizes > 0])
    order = np.argsort(owner << np.uint64(46) | hashes >> np.uint64(18))
    hashes, lengths = hashes[order], lengths[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)]
    first = np.flatnonzero(new)
    repeat = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    return np.where(repeat > 0, mix(hashes + repeat.astype(np.uint64)), hashes), lengths, starts


def names_of(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit name for each line: equal for lines of the same words."""
    sums = np.append(np.uint64(0), np.cumsum(mix(words)))
    return mix(sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)


def sketches(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """128 bits for each line, of which every word turns one over; for lines of few words both halves in the first.

    ``starts`` says where each line's words begin, and where the last line's end; no line is without words.
    """
    bits = np.uint64(1) << (words >> np.uint64(57) & np.uint64(63))
    second = words >> np.uint64(63) == 1
    a, b = (np.bitwise_xor.reduceat(np.where(half, bits, np.uint64(0)), starts[:-1]) for half in (~second, second))
    short = np.diff(starts) <= SHORT_LINE
    return np.stack([np.where(short, a ^ b, a), np.where(short, np.uint64(0), b)], axis=1).view(np.int64)


def most_different(words: np.ndarray, threshold: float) -> np.ndarray:
    """In how many words two similar lines can differ that have so many ``words`` together."""
    return np.floor((1 - threshold) / (1 + threshold) * words + 1e-6).astype(np.int64)


def deal(words: np.ndarray, lengths: np.ndarray, starts: np.ndarray,
         threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some lines, the band of sizes in which each is dealt, the keys of its parts there, and whose each key is.

    The longer line of a pair says into how many parts both are dealt.  So a line that may be the shorter one of a
    pair across the bounds of ``BANDS`` is dealt twice.  Of two lines' ``n`` parts at most ``d`` differ, ``d`` being
    the most words they can differ in; then the first ``d + 1`` of each hold a common one.
    """
    sizes = np.diff(starts)
    longest = np.floor(sizes / threshold + 1e-6).astype(np.int64)
    for line, own_band in bands_of(sizes, threshold):
        top = BANDS[own_band + 1] - 1
        parts = most_different(2 * top, threshold) + 2 + top // 16
        needed = most_different(np.minimum(longest[line], top) + sizes[line], threshold) + 1
        begins = np.append(0, np.cumsum(parts))
        at, dealt = counted_ranges(starts[line], sizes[line]), np.repeat(np.arange(len(line)), sizes[line])
        mixed = mix(words[at])
        slot = begins[dealt] + (mixed >> np.uint64(33)).astype(np.int64) % parts[dealt]
        sums = np.zeros(begins[-1], dtype=np.uint64)
        np.add.at(sums, slot, mixed)
        letters = np.minimum(np.bincount(slot, lengths[at], begins[-1]), 1023).astype(np.uint64)
        owner = np.repeat(np.arange(len(line)), parts)
        number = (np.arange(begins[-1]) - begins[owner]) << 8 | own_band[owner]
        key = mix(sums + mix(number.astype(np.uint64)))
        order = np.argsort(owner.astype(np.uint64) << np.uint64(46) | (np.uint64(1023) - letters) << np.uint64(36) | key >> np.uint64(28))
        chosen = order[counted_ranges(begins[:-1], needed)]
        yield line, own_band, key[chosen], owner[chosen]


def bands_of(sizes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The lines that have words, with the band of each; then those dealt in the next band too, and so on."""
    longest = np.floor(sizes / threshold + 1e-6).astype(np.int64)
    band, last = (np.searchsorted(BANDS, size, side="right") - 1 for size in (sizes, longest))
    for step in range(int((last - band).max(initial=0)) + 1):
        line = np.flatnonzero((sizes > 0) & (band + step <= last))
        yield line, band[line] + step


def part_keys(words: np.ndarray, lengths: np.ndarray, starts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts by which lines meet, and the line of each key (see :func:`deal`).  Similar lines share a key."""
    dealt = [(keys, line[owner]) for line, _, keys, owner in deal(words, lengths, starts, threshold)]
    keys, line = (np.concatenate(column) for column in zip(*dealt, strict=True))
    order = np.argsort(line, kind="stable")
    return keys[order], line[order]


def units_of(band: np.ndarray, threshold: float) -> np.ndarray:
    """How many numbers of 32 bits the sketch of a line has in a band."""
    return np.minimum(np.searchsorted(TOLD_APART, most_different(2 * (BANDS[band + 1] - 1), threshold)) + 1, len(SKETCH_BITS))


def long_sketches(words: np.ndarray, starts: np.ndarray, line: np.ndarray, units: np.ndarray) -> np.ndarray:
    """The sketches of some lines, one after the other, each of so many ``units``."""
    sizes, bits = np.diff(starts)[line], 32 * units
    begins, each = np.cumsum(bits) - bits, np.repeat(bits, sizes).astype(np.uint64)
    place = (words[counted_ranges(starts[line], sizes)] >> np.uint64(32)) * each >> np.uint64(32)
    turned = np.bincount(np.repeat(begins, sizes) + place.astype(np.int64), minlength=bits.sum()) & 1
    return np.packbits(turned.astype(bool), bitorder="little").view(np.uint32)


def sketch_names(sketches: np.ndarray, units: np.ndarray) -> np.ndarray:
    """A hash of each of some sketches that have so many ``units``."""
    begins = np.cumsum(units) - units
    place = np.arange(len(sketches)) - np.repeat(begins, units)
    return mix(np.add.reduceat(mix(sketches + (place.astype(np.uint64) + np.uint64(1) << np.uint64(32))), begins))


def split_lines(batch: pa.RecordBatch) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """The lines of some documents that are not empty, with their documents' ids and their places there."""
    split = [text.split("\n") for text in batch.column("text").to_pylist()]
    counts = np.array([len(lines) for lines in split], dtype=np.int64)
    docs = np.repeat(batch.column("doc_id").to_numpy(), counts)
    places = counted_ranges(np.zeros(len(split), dtype=np.int64), counts).astype(np.int32)
    full = np.flatnonzero(np.fromiter((len(line) > 0 for lines in split for line in lines), dtype=bool, count=len(docs)))
    docs, places = docs[full], places[full]
    done = 0
    for part in batches_of([line for lines in split for line in lines if line]):
        yield part, docs[done:done + len(part)], places[done:done + len(part)]
        done += len(part)


def lines_to_compare(texts: DataFrame, threshold: float) -> np.ndarray:
    """A map that holds the lines which may be similar or equal to another, and by chance others.

    It holds the name of a line's sketch if another line of a bucket may be similar or another line has the same sketch,
    and the name of a line that came again.
    """
    def pack(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        bands = np.concatenate([bands for bands, *_ in held])
        for band in np.unique(bands):
            units = int(units_of(band, threshold))
            keys = np.concatenate([keys[own == band] for own, keys, _, _ in held])
            begins = np.concatenate([at[own == band] + offset for (own, _, at, _), offset in zip(
                held, np.cumsum([0, *[len(sketches) for *_, sketches in held]]), strict=False)])
            sketches = np.concatenate([sketches for *_, sketches in held])
            order = np.argsort(keys)
            keys = keys[order]
            part = (keys >> np.uint64(54)).astype(np.int32)
            rows = np.column_stack([keys.astype(np.uint32), sketches[begins[order][:, None] + np.arange(units)]])
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            cuts = pa.array(np.append(starts, len(keys)) * 4 * (units + 1), pa.int32())
            packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, cuts.buffers()[1], pa.py_buffer(np.ascontiguousarray(rows))])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), band, dtype=np.int32)), pa.array(part[starts]), packed],
                                             names=["band", "part", "keys"])

    def pack_names(named: list[np.ndarray]) -> pa.RecordBatch:
        """Pairs of a sketch's name and its line's, as if they were a band of their own."""
        pairs = np.concatenate(named)
        pairs = pairs[np.argsort(pairs[:, 0])]
        part = (pairs[:, 0] >> np.uint64(54)).astype(np.int32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        cuts = pa.array(np.append(starts, len(pairs)) * 16, pa.int32())
        packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, cuts.buffers()[1], pa.py_buffer(pairs)])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), -1, dtype=np.int32)), pa.array(part[starts]), packed],
                                          names=["band", "part", "keys"])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        named: list[np.ndarray] = []
        for batch in batches:
            for lines, *_ in split_lines(batch):
                words, lengths, starts = line_words(lines)
                names = names_of(words, starts).view(np.uint64)
                for line, band, keys, owner in deal(words, lengths, starts, threshold):
                    if len(line):
                        units = units_of(band, threshold)
                        sketches = long_sketches(words, starts, line, units)
                        held.append((band[owner], keys, (np.cumsum(units) - units)[owner], sketches))
                        named.append(np.column_stack([sketch_names(sketches, units), names[line]]))
                if sum(len(keys) for _, keys, *_ in held) > HELD_KEYS:
                    yield from pack(held)
                    yield pack_names(named)
                    held, named = [], []
        if held:
            yield from pack(held)
            yield pack_names(named)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["band", "part"], 4096):
            bands, parts, packed = table["band"].to_numpy(), table["part"].to_numpy(), table["keys"].to_pylist()
            for band in np.unique(bands):
                chosen = np.flatnonzero(bands == band)
                if band < 0:
                    pairs = np.frombuffer(b"".join([packed[at] for at in chosen]), dtype=np.uint64).reshape(-1, 2)
                    yield pa.RecordBatch.from_arrays([pa.array(repeated_names(pairs).view(np.int64))], names=["mark"])
                    continue
                units = int(units_of(band, threshold))
                rows = np.frombuffer(b"".join([packed[at] for at in chosen]), dtype=np.uint32).reshape(-1, units + 1)
                sizes = np.array([len(packed[at]) for at in chosen]) // (4 * (units + 1))
                keys = np.repeat(parts[chosen].astype(np.uint64), sizes) << np.uint64(32) | rows[:, 0]
                most = int(most_different(2 * (BANDS[band + 1] - 1), threshold))
                yield pa.RecordBatch.from_arrays([pa.array(lines_near_others(keys, rows[:, 1:], most).view(np.int64))], names=["mark"])

    return held_in_map(texts.mapInArrow(draw, "band int, part int, keys binary").repartition("band", "part")
                       .sortWithinPartitions("band", "part").mapInArrow(search, "mark long"), "mark")


def repeated_names(pairs: np.ndarray) -> np.ndarray:
    """The names of lines that came again, and those of sketches that different lines have."""
    sketch, line = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))].T
    same = sketch[1:] == sketch[:-1]
    equal = same & (line[1:] == line[:-1])
    return np.concatenate([np.unique(line[1:][equal]), np.unique(sketch[1:][same & ~equal])])


def lines_near_others(keys: np.ndarray, sketches: np.ndarray, most: int) -> np.ndarray:
    """The names of sketches that differ in at most so many bits from another one of the same key."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    order = order[(np.append(same, False) | np.append(False, same))[:len(order)]]
    if not len(order):
        return np.empty(0, dtype=np.uint64)
    keys, sketches = keys[order], sketches[order]
    names = sketch_names(sketches.ravel(), np.full(len(keys), sketches.shape[1]))
    order = np.lexsort((names, keys))
    keys, names, sketches = keys[order], names[order], sketches[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))
    keys, names, sketches = keys[new], names[new], sketches[new]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    ends = np.repeat(starts + sizes, sizes)
    near = np.repeat(sizes > MOST_COMPARED, sizes)
    left, step = np.flatnonzero(~near), 1
    while len(left):
        left = left[left + step < ends[left]]
        open_ = left[~(near[left] & near[left + step])]
        differ = np.zeros(len(open_), dtype=np.int64)
        for column in sketches.T:
            differ += np.bitwise_count(column[open_] ^ column[open_ + step])
        found = open_[differ <= most]
        near[found] = near[found + step] = True
        step += 1
    return np.unique(names[near])


def lines_to_send(batches: Iterator[pa.RecordBatch], marked: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    """One row (``LINES``) for every line that the map of :func:`lines_to_compare` holds.

    ``parts`` holds the keys by which the line meets others.  Lines that only came again have neither parts nor words.
    """
    for batch in batches:
        for part, docs, places in split_lines(batch):
            words, lengths, starts = line_words(part)
            sizes = np.diff(starts)
            names = names_of(words, starts)
            near = np.zeros(len(part), dtype=bool)
            for line, band in bands_of(sizes, threshold):
                if len(line):
                    units = units_of(band, threshold)
                    near[line[may_repeat(sketch_names(long_sketches(words, starts, line, units), units), marked)]] = True
            chosen = np.flatnonzero(near | may_repeat(names.view(np.uint64), marked) & (sizes > 0))
            if not len(chosen):
                continue
            counts = np.where(near, sizes, 0)[chosen]
            cuts = np.append(0, np.cumsum(counts))
            at = counted_ranges(starts[chosen], counts)
            own = words[at]
            keys, owner = part_keys(own, lengths[at], cuts, threshold)
            sketch = np.zeros((len(chosen), 2), dtype=np.int64)
            if len(own):
                sketch[counts > 0] = sketches(own, np.append(cuts[:-1][counts > 0], len(own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[chosen]), pa.array(places[chosen]), pa.array(names[chosen]),
                 pa.array(sizes[chosen].astype(np.int32)), pa.array(sketch[:, 0]), pa.array(sketch[:, 1]),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(chosen) + 1)), pa.int32()),
                                          pa.array(keys.astype(np.uint32).view(np.int32))),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array((own >> np.uint64(32)).astype(np.uint32).view(np.int32)))],
                names=[field.split()[0] for field in LINES.split(", ")])


def meet(batches: Iterator[pa.RecordBatch], known: Crowds, judged: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """One row (``MET``) for every cell in which a line meets others.

    ``later`` marks lines that may be the later one of a pair: those whose names ``judged`` holds, or all.
    """
    for whole in batches:
        for at in range(0, whole.num_rows, SENT_LINES):
            batch = whole.slice(at, SENT_LINES)
            parts, names = batch.column("parts"), batch.column("name").to_numpy()
            counts, keys = parts.value_lengths().to_numpy(), keys_of(parts.flatten())
            later = np.ones(len(names), dtype=bool) if judged is None else may_repeat(names.view(np.uint64), judged)
            line = np.repeat(np.arange(len(counts)), counts)
            crowd = known.of(keys).astype(np.int64)
            shared = np.flatnonzero(crowd > 0)
            blocks = 1 << (crowd[shared] - 1)
            other = counted_ranges(np.zeros(len(blocks), dtype=np.int64), blocks)
            shared, blocks = np.repeat(shared, blocks), np.repeat(blocks, blocks)
            line = line[shared]
            own = names[line] % blocks
            taken = {name: batch.column(name).take(pa.array(line)) for name in
                     ("size", "name", "doc_id", "line", "sketch_a", "sketch_b")}
            yield pa.RecordBatch.from_pydict({
                "key": parts.flatten().take(pa.array(shared)), "cell": np.minimum(own, other) * blocks + np.maximum(own, other),
                "block": np.where(own == other, -1, own), "later": later[line], **taken}).select(
                    [field.split()[0] for field in MET.split(", ")])


def sketched_difference(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words two lines must differ in by their sketches; only long lines have a second half ``b``."""
    first, second = a[left] ^ a[right], b[left] ^ b[right]
    halves = np.bitwise_count(first).astype(np.int64) + np.bitwise_count(second)
    return np.where((b[left] != 0) & (b[right] != 0), halves, np.bitwise_count(first ^ second))


def later_and_earlier(table: pa.Table, cuts: np.ndarray, threshold: float, enough: int | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of rows that may be similar: the later line, the earlier one, and how many words differ at least.

    ``cuts`` says where cells begin; their rows are sorted by size.  A cell for two blocks compares across them.
    A line that has been the later one of ``enough`` pairs gets no more.
    """
    size, judged, block, name, doc, line = (table[c].to_numpy() for c in ("size", "later", "block", "name", "doc_id", "line"))
    sketch = [table[c].to_numpy().view(np.uint64) for c in ("sketch_a", "sketch_b")]
    ends = np.repeat(cuts[1:], np.diff(cuts))
    place = np.empty(len(size), dtype=np.int64)
    place[np.lexsort((line, doc))] = np.arange(len(size))
    pairs = np.zeros(len(size), dtype=np.int64)
    left = np.arange(len(size))
    step = 1
    while len(left):
        left = left[left + step < ends[left]]
        left = left[size[left] >= threshold * size[left + step] - 1e-9]  # later rows are longer still
        late = np.where(place[left] < place[left + step], left + step, left)
        late, first = (late, left) if enough is None else (late[pairs[late] < enough], left[pairs[late] < enough])
        early = 2 * first + step - late
        fit = judged[late] & ((block[late] < 0) | (block[late] != block[early])) & (name[late] != name[early])
        late, early = late[fit], early[fit]
        differ = sketched_difference(*sketch, late, early)
        fit = differ <= most_different(size[late].astype(np.int64) + size[early], threshold)
        late, early = late[fit], early[fit]
        if len(late):
            np.add.at(pairs, late, 1)
            yield late, early, differ[fit]
        step += 1


def find_pairs(batches: Iterator[pa.RecordBatch], threshold: float, most: int | None) -> Iterator[pa.RecordBatch]:
    """Possible pairs (``name``, ``earlier``) of each cell, at ``most`` so many for each later line.

    These are the pairs that differ least; ``more`` tells whether there were others.
    """
    for table, cuts in whole_groups(batches, ["key", "cell"]):
        names = table["name"].to_numpy()
        more = np.zeros(len(names), dtype=bool)
        held: list[tuple[np.ndarray, ...]] = []
        count = 0

        def taken() -> tuple[np.ndarray, ...]:
            late, early, differ = (np.concatenate(column) for column in zip(*held, strict=True))
            if most is not None:
                order = np.lexsort((names[early], differ, late))
                late, early, differ = late[order], early[order], differ[order]
                extra = np.append(np.zeros(min(most, len(late)), dtype=bool), late[most:] == late[:-most])
                more[late[extra]] = True
                late, early, differ = late[~extra], early[~extra], differ[~extra]
            return late, early, differ

        def batch_of(late: np.ndarray, early: np.ndarray, _: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(names[late]), pa.array(names[early]), pa.array(more[late])], names=["name", "earlier", "more"])

        for found in later_and_earlier(table, cuts, threshold, None if most is None else ENOUGH):
            held.append(found)
            count += len(found[0])
            if count > HELD_PAIRS:
                count = 0
                held = [taken()]
                if most is None:
                    yield batch_of(*held.pop())
        if held:
            yield batch_of(*taken())


def drawn_parts(lines: DataFrame, judged: np.ndarray | None = None, asked: np.ndarray | None = None) -> DataFrame:
    """The ``key`` of every part by which a line meets others.

    With ``judged`` only of the lines whose names that map holds, with ``asked`` only the keys that it holds.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if judged is not None:
                batch = batch.filter(pa.array(may_repeat(batch.column("name").to_numpy().view(np.uint64), judged)))
            keys = keys_of(batch.column("parts").flatten())
            if asked is not None:
                keys = keys[may_repeat(keys, asked)]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])

    return lines.select("name", "parts").mapInArrow(draw, "key long")


def keys_of(parts: pa.Array) -> np.ndarray:
    return mix(parts.to_numpy().view(np.uint32).astype(np.uint64))


def bits_for(values: int) -> int:
    """Log2 of the bits in a map that holds so many values and few others."""
    return min(max((16 * values).bit_length(), 16), MOST_BITS)


def held_in_map(values: DataFrame, column: str) -> np.ndarray:
    """A map that holds the ``values``, and by chance a few others.  It grows with their number up to a fixed size."""
    stored = values.select(column).checkpoint()
    bits = bits_for(stored.count())
    return as_array(repeated_bitmap(stored.withColumn("n", F.lit(2)), column, bits, counted="n"), bits)


def possible_pairs(lines: DataFrame, threshold: float, most: int | None = None,
                   undecided: DataFrame | None = None) -> DataFrame:
    """The pairs of distinct ``lines`` that their buckets, lengths and sketches do not rule out.

    With ``undecided`` (``name``) only these lines are the later one of a pair, and only their buckets are used.
    """
    context = lines.sparkSession.sparkContext
    judged = asked = None
    if undecided is not None:
        judged = held_in_map(undecided, "name")
        asked = held_in_map(drawn_parts(lines, judged).distinct(), "key")
    sizes = drawn_parts(lines, asked=asked).groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sizes = sizes.checkpoint()
    known = context.broadcast((measure_crowds(sizes, BLOCK_ROWS, bits_for(sizes.count())), judged))
    met = lines.mapInArrow(lambda batches: meet(batches, *known.value), MET)
    return (met.repartition("key", "cell").sortWithinPartitions("key", "cell", "size")
            .mapInArrow(lambda batches: find_pairs(batches, threshold, most), PAIRS))


def similar_pairs(pairs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (of :func:`find_pairs`) whose words have a Jaccard similarity of ``threshold`` or more."""
    words = lines.select("name", "words")
    common = F.size(F.array_intersect("words", "others"))
    return (pairs.select("name", "earlier").join(words, "name").join(words.toDF("earlier", "others"), "earlier")
            .where(common >= threshold * (F.size("words") + F.size("others") - common) - 1e-9).select("name", "earlier"))


def similar_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line that repeats an earlier one: ``doc_id``, ``line`` (from 0) and ``exact``.

    Lines are in the order of their document's id, then of their place in it.  A line is listed if any
    earlier line, listed or not, has the same words (``exact``) or a Jaccard similarity of ``threshold`` or
    more.  Words are what stands between white space, in small letters.  Lines without words are never
    listed, nor are those of rows without an id.  Repeated rows of one id count as one document whose lines
    come at the same place.  An empty table gives no rows, and other columns are not read, whatever their names.
    """
    spark = docs.sparkSession
    folder = shared_dir(spark)
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    marked = spark.sparkContext.broadcast(lines_to_compare(texts, threshold))
    stored = f"{folder}/lines-{uuid.uuid4().hex}"  # Parquet takes a third of a checkpoint's space
    texts.mapInArrow(lambda batches: lines_to_send(batches, marked.value, threshold), LINES).write.parquet(f"{stored}/all")
    every = spark.read.parquet(f"{stored}/all")
    every.groupBy("name").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("n"),
        *[F.any_value(c).alias(c) for c in ("size", "sketch_a", "sketch_b", "parts", "words")]).select(
        "name", "first.*", "n", "size", "sketch_a", "sketch_b", "parts", "words").write.parquet(f"{stored}/distinct")
    lines = spark.read.parquet(f"{stored}/distinct")

    closest = (possible_pairs(lines, threshold, CLOSEST)
               .groupBy("name", "earlier").agg(F.bool_or("more").alias("more")).checkpoint())
    near = similar_pairs(closest, lines, threshold).select("name").distinct().checkpoint()
    undecided = closest.where("more").join(near, "name", "left_anti").select("name").distinct().checkpoint()
    if not undecided.isEmpty():
        others = possible_pairs(lines, threshold, undecided=undecided).select("name", "earlier").distinct()
        near = near.unionByName(similar_pairs(others, lines, threshold).select("name")).distinct()

    found = lines.select("name", F.struct("doc_id", "line").alias("first"), "n").join(
        near.withColumn("near", F.lit(True)), "name", "left").where("n > 1 or near")
    return (every.select("doc_id", "line", "name").join(found, "name")
            .withColumn("exact", F.struct("doc_id", "line") != F.col("first"))
            .where("exact or near").select("doc_id", "line", "exact"))


def drop_similar_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without the lines of :func:`similar_lines`, ``n_lines`` and ``n_removed``.

    There is one row for every row of ``docs``.  A NULL text stays NULL and has no lines.
    """
    found = (similar_lines(docs, threshold, id_col, text_col).groupBy(F.col("doc_id").alias("__id"))
             .agg(F.collect_set("line").alias("removed")))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    lines = F.split("text", "\n", -1)
    kept = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(
        F.filter(lines, lambda line, at: ~F.array_contains("removed", at)), "\n"))
    return texts.join(found, F.col("doc_id") == F.col("__id"), "left").select(
        "doc_id", kept.alias("text"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its lines repeat or nearly repeat an earlier line of the corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = similar_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
    sizes = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed"), "removed_lines")
