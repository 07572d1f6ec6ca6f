"""A suffix array by prefix doubling, for the small texts that one task searches.

Suffixes are first put into groups by the number they begin with.  Those of a group agree so far, and the
groups of what follows tell how they go on, so each round doubles the length by which suffixes are told
apart.  Only suffixes that still share their group are sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in lexicographic order.

    ``text`` is an array of numbers whose last one is smaller than all others.
    """
    size = len(text)
    order = np.argsort(text, kind="stable")
    group = np.empty(size, dtype=np.int64)  # the first place that a suffix's group takes in the order
    places, keys = np.arange(size), text[order]
    length = 1
    while len(places):
        new = np.append(True, keys[1:] != keys[:-1])
        starts = np.flatnonzero(new)
        group[order[places]] = np.repeat(places[starts], np.diff(np.append(starts, len(places))))
        places = places[~(new & np.append(new[1:], True))]
        suffixes = order[places]
        keys = group[suffixes] * size + group[suffixes + length]
        sorting = np.argsort(keys)
        order[places], keys = suffixes[sorting], keys[sorting]
        length *= 2
    return order
