"""Tables as CSV and binary files come back as they were written."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions import split_list
from marquee.sources.tables import asset_file_key, read_csv, scan_assets, write_csv


def test_csv_round_trip(spark, tmp_path):
    rows = [(1, 'He said "no", twice', 1.5), (2, "Été, à Łódź", None), (3, None, -0.25)]
    df = spark.createDataFrame(rows, "i int, title string, x double")
    path = write_csv(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == rows
    assert read_csv(spark, path, df.schema, drop_index="i").columns == ["title", "x"]


def test_scan_assets(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    for name, content in {"a/One.v2.jpg": b"123", "a/b/Two.jpg": b"4", "a/Empty.jpg": b"", "a/notes.txt": b"x"}.items():
        (tmp_path / name).write_bytes(content)
    found = scan_assets(spark, str(tmp_path)).select(asset_file_key().alias("key"), "length", "content").collect()
    assert {r["key"]: (r["length"], bytes(r["content"])) for r in found} == {"One.v2": (3, b"123"), "Two": (1, b"4")}


def test_split_list(spark):
    df = spark.createDataFrame([("a, b",), ("a",), (None,)], "t string")
    assert [r["l"] for r in df.select(split_list(F.col("t")).alias("l")).collect()] == [["a", "b"], ["a"], None]
