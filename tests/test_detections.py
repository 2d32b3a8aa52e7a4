"""Batch detection over binary assets: largest count over scales, null for unreadable content."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from marquee.operators.detections import count_detections, looks_like_jpeg
from marquee.operators.faces import face_detector
from marquee.plans.catalog import poster_face_counts


def test_count_detections_takes_max_over_scales_and_nulls_unreadable(spark):
    def _toy_detector_factory():
        """A stand-in detector, made up for the test: counts 0x01 bytes, more of them at larger scales."""

        def detect(data: bytes, scale: int) -> int:
            if data[:2] != b"\xff\xd8":
                raise ValueError("not an image")
            return data.count(b"\x01") * (1 if scale == 1 else 2) - (3 if scale == 3 else 0)

        return detect

    rows = [
        ("a", bytearray(b"\xff\xd8\xff\x01\x01\x01\x01")),  # scale 1: 4, scale 3: 5
        ("b", bytearray(b"\xff\xd8\xff\x01")),  # scale 1: 1, scale 3: -1
        ("c", bytearray(b"")),  # empty file
        ("d", bytearray(b"GIF89a\x01")),  # not a JPEG stream
        ("e", None),
    ]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = dict(count_detections(df, "path", "content", _toy_detector_factory, (1, 3), "faces").collect())
    assert got == {"a": 5, "b": 1, "c": None, "d": None, "e": None}
    flags = dict(df.select("path", looks_like_jpeg("content")).collect())
    assert flags == {"a": True, "b": True, "c": False, "d": False, "e": False}


def _png(pixels: np.ndarray) -> bytes:
    parts = [(b"IHDR", struct.pack(">II5B", *pixels.shape[::-1], 8, 0, 0, 0, 0)), (b"IDAT", zlib.compress(np.pad(pixels, ((0, 0), (1, 0))).tobytes())), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(struct.pack(">I", len(d)) + k + d + struct.pack(">I", zlib.crc32(k + d)) for k, d in parts)


def _oval(picture: np.ndarray, left: int, top: int, width: int, spots: str) -> None:
    """Draws a light oval with the dark spots named: l and r for the eyes, m for the mouth, c for spots at the cheeks."""
    height = width * 6 // 5
    y, x = np.mgrid[:height, :width]
    picture[top : top + height, left : left + width][((x + 0.5) / width - 0.5) ** 2 + ((y + 0.5) / height - 0.5) ** 2 < 0.25] = 220
    places = {"l": [(0.3, 0.35)], "r": [(0.7, 0.35)], "m": [(0.48, 0.7)], "c": [(0.3, 0.7), (0.7, 0.7)]}
    for at_x, at_y in (p for s in spots for p in places[s]):
        size = max(1, width // 10)
        picture[top + int(at_y * height) :, left + int(at_x * width) :][:size, :size] = 30


def test_faces_are_told_from_other_shapes():
    picture = np.full((120, 160), 40, np.uint8)
    for i, spots in enumerate(["lrm", "lr", "m", "", "lrc"]):
        _oval(picture, 2 + 31 * i, 5, 28, spots)
    _oval(picture, 10, 60, 10, "lrm")
    picture[100:106, 10:90] = 230
    detect = face_detector()
    assert (detect(_png(picture), 1), detect(_png(picture), 3)) == (1, 2)
    assert detect(_png(np.full((9, 9), 40, np.uint8)), 3) == 0


def test_poster_faces_are_counted_and_joined_to_titles(spark, small_root):
    rows = poster_face_counts(spark, small_root).collect()
    assert len(rows) == spark.read.parquet(f"{small_root}/poster_images.parquet").count()
    assert {r.faces for r in rows if r.readable} > {0, 1, 2} and all((r.faces is None) != r.readable for r in rows)
    assert sum(r.readable for r in rows) >= 0.8 * len(rows) and all(r.movie_id for r in rows if r.record_id)
    titles = {r.movie.strip().replace("/", "-") for r in spark.read.parquet(f"{small_root}/film_details.parquet").select("movie").collect()}
    known = [r for r in rows if r.asset_key in titles]
    assert known and all(r.record_id is not None for r in known)
