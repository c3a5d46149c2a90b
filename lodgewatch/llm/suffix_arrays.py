"""Suffix arrays of byte strings in numpy: order, common prefixes, repeated strings."""

from __future__ import annotations

import numpy as np

_LANE = 64


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number that sorts like them; zeros follow the text."""
    words = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    return words


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Larsson and Sadakane's refinement: suffixes that agree so far form groups, and a
    group is sorted by the groups that its members' continuations are in, which
    doubles the sorted length. Groups of one are left alone.
    """
    words, n = _words(text), len(text)
    order = np.argsort(words)
    found = words[order]
    starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    # A suffix's group is the place in the order where the group begins, plus 1; 0 is the end of the text.
    group = np.zeros(n + 1, np.int64)
    group[order] = np.repeat(starts + 1, np.diff(np.append(starts, n)))
    places, length = np.arange(n), 8
    while len(places):
        sizes = np.diff(np.append(starts, len(places)))
        places = places[np.repeat(sizes > 1, sizes)]
        if not len(places):
            break
        members = order[places]
        keys = (group[members] << 32) | group[np.minimum(members + length, n)]
        by_key = np.argsort(keys)
        keys, members = keys[by_key], members[by_key]
        order[places] = members
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        group[members] = np.repeat(places[starts] + 1, np.diff(np.append(starts, len(places))))
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that each suffix in the order shares with the one before it, up to about ``limit``.

    Kasai's rule: a suffix shares at least one byte less than the suffix that starts
    one byte earlier. The text is walked in many lanes at once.
    """
    n = len(text)
    lanes = -(-n // _LANE)
    words = np.concatenate([_words(text), np.zeros(limit + 16, np.uint64)])
    before = np.full(lanes * _LANE, n)
    before[order[1:]] = order[:-1]
    shared = np.zeros(lanes * _LANE, np.int64)
    length = np.zeros(lanes, np.int64)
    for step in range(_LANE):
        at = np.arange(lanes) * _LANE + step
        other = before[at]
        length = np.where((other < n) & (at < n), np.maximum(length - 1, 0), 0)
        open_ = np.flatnonzero((other < n) & (at < n) & (length < limit))
        while len(open_):
            differ = words[at[open_] + length[open_]] ^ words[other[open_] + length[open_]]
            same = sum((differ >> np.uint64(shift) == 0).astype(np.int64) for shift in range(0, 64, 8))
            length[open_] += same
            open_ = open_[(same == 8) & (length[open_] < limit)]
        # The zeros after the text are not part of it.
        length = np.minimum(length, np.maximum(n - np.maximum(at, other), 0))
        shared[at] = length
    return shared[order]


def repeated_starts(texts: list[bytes], n_starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings of ``width`` bytes occur twice or more among several texts.

    Only strings that start at the first ``n_starts`` positions of each text count.
    Returns their positions in the joined texts in suffix order, whether each
    occurs again, and whether each is the first of its equals in that order.
    """
    text = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    steps = np.zeros(len(text) + 1, np.int64)
    np.add.at(steps, offsets[:-1], 1)
    np.add.at(steps, offsets[:-1] + n_starts, -1)
    order = suffix_order(text)
    chosen = np.flatnonzero(np.cumsum(steps)[order] > 0)
    shared = common_prefixes(text, order, width)[: chosen[-1] + 1]
    like_previous = np.concatenate([[False], np.minimum.reduceat(shared, chosen[:-1] + 1) >= width]) if len(chosen) > 1 else np.array([False])
    return order[chosen], like_previous | np.append(like_previous[1:], False), ~like_previous
