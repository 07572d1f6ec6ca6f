"""Word shingles of many texts at once, as sorted sets of 32-bit hashes.

A word is a run of bytes that are no ASCII white space, after lower-casing.  Words are hashed from
running sums over the bytes of a whole batch, so no loop runs over characters or words.  Two
different shingles of a pair of texts collide once in billions, which is far below what could move a
similarity across a threshold.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np

BATCH_BYTES = 1 << 17  # keeps the arrays of a batch in the processor's cache
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    return _powers(base, 1 << max(n, 2 * BATCH_BYTES).bit_length())[:n]


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of ``raw`` follows (see :func:`stretch`)."""
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[raw] * powers(BASE, len(raw)), out=sums[1:])
    return sums


def stretch(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end; equal bytes give equal hashes anywhere."""
    shifts = powers(INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * shifts[starts])


def batches_of(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """The texts in lists of about ``BATCH_BYTES`` characters; a longer text is a list of its own."""
    batch: list[str] = []
    size = 0
    for text in texts:
        if batch and size + len(text or "") > BATCH_BYTES:
            yield batch
            batch, size = [], 0
        batch.append(text or "")
        size += len(text or "")
    if batch:
        yield batch


def measured_words(batch: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, their lengths in bytes, and where each text's words begin and end."""
    parts = [t.lower().encode("utf-8", "replace") for t in batch]
    raw = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    begins = np.cumsum([0, *[len(p) + 1 for p in parts]])
    edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_SPACE[raw]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    return stretch(prefix_sums(raw), starts, ends), ends - starts, np.searchsorted(starts, begins)


def hash_words(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and where each text's words begin and end."""
    hashes, _, starts = measured_words(batch)
    return hashes, starts


def shingle_arrays(batch: list[str], words: int = 5,
                   rarity: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingle sets of some texts in one array: all shingles, where each text's begin, and a name for each set.

    There is one more beginning than texts, the end of the last.  Equal sets have equal names; names are
    64 bits wide and made from unshortened hashes, so they tell even the shortest texts of a corpus apart.
    """
    hashes, first = hash_words(batch)
    owner = np.repeat(np.arange(len(batch)), np.diff(first))
    joined = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(min(words, len(hashes))):
        joined[:len(hashes) - k] += mix(hashes[k:] + np.uint64(k))
    whole = np.zeros(len(hashes), dtype=bool)
    whole[:max(len(hashes) - words + 1, 0)] = owner[words - 1:] == owner[:max(len(hashes) - words + 1, 0)]
    for doc in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < words)):
        a, b = first[doc], first[doc + 1]
        joined[a] = sum(int(h) * (2 * i + 1) for i, h in enumerate(hashes[a:b])) % (1 << 64)
        whole[a] = True
    wide = mix(joined[whole])
    values = wide >> np.uint64(32)
    if rarity is not None:
        classes = rarity[hashes & np.uint64(len(rarity) - 1)]
        least = classes.copy()
        for k in range(1, min(words, len(hashes))):
            np.minimum(least[:-k], np.where(owner[k:] == owner[:-k], classes[k:], 15), out=least[:-k])
        values = values >> np.uint64(4) | least[whole].astype(np.uint64) << np.uint64(28)
    keyed = owner[whole].astype(np.uint64) << np.uint64(32) | values
    order = np.argsort(keyed)
    keyed = keyed[order]
    new = np.append(True, keyed[1:] != keyed[:-1])[:len(keyed)]
    keyed = keyed[new]
    starts = np.searchsorted(keyed, np.arange(len(batch) + 1, dtype=np.uint64) << np.uint64(32))
    sums = np.append(np.uint64(0), np.cumsum(mix(wide[order][new])))
    return keyed.astype(np.uint32), starts, mix(sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)


def shingle_sets(texts: Sequence[str | None], words: int = 5, rarity: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``words`` words, sorted.

    A text of fewer words is one shingle; a text without words has none.  With ``rarity``, a class
    from 0 (rare) to 15 for each slot of a word's hash, a shingle is as rare as its rarest word, and
    rare shingles come first.
    """
    for batch in batches_of(texts):
        values, starts, _ = shingle_arrays(batch, words, rarity)
        yield from np.split(values, starts[1:-1])


def named_sets(texts: Sequence[str | None], words: int = 5) -> Iterator[tuple[int | None, np.ndarray]]:
    """The sets of :func:`shingle_sets`, each with its name; an empty set has none."""
    for batch in batches_of(texts):
        values, starts, names = shingle_arrays(batch, words)
        for name, shingles in zip(names.tolist(), np.split(values, starts[1:-1]), strict=True):
            yield (name if len(shingles) else None), shingles
