"""Counts faces on drawn grey pictures: light ovals with two dark eyes above a dark mouth.

A picture is cut into connected light patches. A patch is a face if it is an
oval whose dark spots are two eyes side by side in its upper half and one mouth
centred in its lower half; plain ovals, bars and other patterns are not.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable

import numpy as np

#: Grey level from which a pixel belongs to a light patch.
LIGHT = 128

#: Width in pixels of the smallest face that is looked for in a picture that is not enlarged.
FACE_WIDTH = 18


def decode_grey_png(data: bytes) -> np.ndarray:
    """Pixels of an 8-bit grey PNG without interlacing and line filters; ValueError or zlib.error for anything else."""
    if data[:8] != b"\x89PNG\r\n\x1a\n":
        raise ValueError("not a PNG file")
    at, size, packed = 8, None, []
    while at + 8 <= len(data):
        length, kind = struct.unpack_from(">I4s", data, at)
        body = data[at + 8 : at + 8 + length]
        if kind == b"IHDR":
            *size, depth, colour, _, _, interlaced = struct.unpack(">II5B", body)
            if (depth, colour, interlaced) != (8, 0, 0):
                raise ValueError("not a plain 8-bit grey picture")
        elif kind == b"IDAT":
            packed.append(body)
        at += 12 + length
    if size is None:
        raise ValueError("no picture header")
    lines = np.frombuffer(zlib.decompress(b"".join(packed)), np.uint8).reshape(size[1], size[0] + 1)
    if lines[:, 0].any():
        raise ValueError("filtered lines")
    return lines[:, 1:]


def patches(mask: np.ndarray) -> list[np.ndarray]:
    """Connected patches of a mask, diagonal neighbours included, each as runs: line, first column, end column."""
    edges = np.diff(np.pad(mask, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    line, first = np.nonzero(edges == 1)
    runs = np.column_stack([line, first, np.nonzero(edges == -1)[1]])
    owner = list(range(len(runs)))

    def root(i: int) -> int:
        while owner[i] != i:
            owner[i] = i = owner[owner[i]]
        return i

    above = 0
    rows = runs.tolist()
    for i, (y, a, b) in enumerate(rows):
        while rows[above][0] < y - 1 or (rows[above][0] == y - 1 and rows[above][2] < a):
            above += 1
        j = above
        while rows[j][0] == y - 1 and rows[j][1] <= b:
            owner[root(j)] = root(i)
            j += 1
    roots = np.array([root(i) for i in range(len(runs))])
    return [runs[roots == r] for r in np.unique(roots)]


def is_face(patch: np.ndarray) -> bool:
    """Whether a patch is an oval with two eyes and a mouth, and no other dark spots."""
    (top, left), (bottom, right) = patch[:, :2].min(axis=0), patch[:, ::2].max(axis=0) + (1, 0)
    height, width = bottom - top, right - left
    light = np.zeros((height, width), dtype=bool)
    for y, a, b in patch - (top, left, left):
        light[y, a:b] = True
    inside = np.logical_or.accumulate(light, axis=1) & np.logical_or.accumulate(light[:, ::-1], axis=1)[:, ::-1]
    if not (1 <= height / width <= 1.6 and 0.65 <= inside.mean() <= 0.9):  # an upright oval fills about pi / 4 of its frame
        return False
    spots = []
    for spot in patches(inside & ~light):
        size = spot[:, 2] - spot[:, 1]
        spots.append((np.average(spot[:, 0] + 0.5, weights=size) / height, np.average(spot[:, 1:].mean(axis=1), weights=size) / width))
    if len(spots) != 3:
        return False
    (y1, x1), (y2, x2) = sorted(spots[:2], key=lambda s: s[1])
    y3, x3 = spots[2]
    return abs(y1 - y2) < 0.1 and max(y1, y2) < 0.5 < y3 and x1 < 0.4 < x3 < 0.6 < x2


def face_detector() -> Callable[[bytes, int], int]:
    """A detector for ``count_detections``: faces on a picture enlarged ``scale`` times, which shows smaller ones."""

    def detect(data: bytes, scale: int) -> int:
        found = patches(decode_grey_png(data) >= LIGHT)
        return sum((p[:, 2].max() - p[:, 1].min()) * scale >= FACE_WIDTH and is_face(p) for p in found)

    return detect
