"""Strings of a minimum length that occur more than once in a set of texts, by their Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

_UNSET = -1


def _sorted_suffixes(codes: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Places in the order of the ``length`` characters that follow, a text's end before all of them."""
    n, size = len(codes), 7
    key = np.zeros(n, np.uint64)
    padded = np.concatenate([codes, np.zeros(size, np.uint64)])
    for i in range(size):
        key = key << np.uint64(9) | np.where(left > i, padded[i : i + n], np.uint64(0))
    while True:
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if size >= length or rank[order[-1]] == n - 1:
            return order
        key = rank * (n + 1)
        key[:-size] += np.where(left[:-size] > size, rank[size:] + 1, 0)
        size *= 2


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """Places, in the joined texts, where a string of ``length`` bytes begins that begins elsewhere too.

    Strings end with their text. Intervals of suffixes that share a prefix are
    extended backward by one character at a time, breadth first, so the common
    prefix of neighbouring suffixes is found by increasing length. At ``length``
    the search ends: neighbours that no interval has parted by then share as much.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data)
    if n < length:
        return np.zeros(0, np.int64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
    order = _sorted_suffixes(data.astype(np.uint64) + np.uint64(1), left, length)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    # The transform: where the suffix that is longer by one character stands; -1 if the text begins here.
    begins = np.concatenate([[True], left[:-1] == 1])
    longer = np.where(begins[order], -1, place[order - 1])
    first = np.append(data[order].astype(np.int16), -1)

    common = np.full(n + 1, _UNSET, np.int16)  # with the suffix before
    last = np.flatnonzero(first[:-1] != first[1:])
    begin = np.concatenate([[0], last[:-1] + 1])
    common[last + 1] = 0
    owner_of, owners = np.full(n + 1, -1, np.int64), 0
    for shared in range(1, length):
        width = last - begin + 1
        inside = np.arange(width.sum()) + np.repeat(begin - np.cumsum(width) + width, width)
        owner = np.repeat(np.arange(len(width)) + owners, width)
        owners += len(width)
        to = longer[inside]
        to, owner = to[to >= 0], owner[to >= 0]
        owner_of[to] = owner
        ends = (owner_of[to + 1] != owner) | (first[to + 1] != first[to])
        starts = (to == 0) | (owner_of[to - 1] != owner) | (first[to - 1] != first[to])
        begin, last = np.sort(to[starts]), np.sort(to[ends])
        new = common[last + 1] == _UNSET
        begin, last = begin[new], last[new]
        common[last + 1] = shared
        if not len(last):
            break
    whole = left[order] >= length
    same = (common[1:n] == _UNSET) & whole[1:] & whole[:-1]
    return np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
