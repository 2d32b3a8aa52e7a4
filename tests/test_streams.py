"""Streaming jobs: the result does not depend on arrival order or batch split, and a restart counts nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd

from marquee.streaming.upserts import batches_merged, dedupe_ledger, keyword_day_counts, target_parts, upsert_details

T0 = dt.datetime(2017, 6, 1, 10, 0, 0)


def _ledger_rows() -> pd.DataFrame:
    rows = [
        ("A", 1, "Alpha", "$1,000", T0),
        ("A", 1, "Alpha", "$1,000", T0 + dt.timedelta(days=3)),  # refetched later
        ("A", 2, "Beta", "$0", T0),
        ("A", 2, "Beta", "$0", T0),  # same fetch time twice
        ("A", 2, "BETA", "$5", T0),  # same time, other text: smallest text kept
        ("B", 1, "Gamma", "", T0 + dt.timedelta(hours=1)),
        ("0", 7, "", "0", T0 - dt.timedelta(days=1)),
        ("B", 1, "Gamma", "$9", T0),
    ]
    return pd.DataFrame(rows, columns=["page_letter", "row_no", "movie", "domestic_box_office", "fetched_at"])


def _write_parts(spark, pdf: pd.DataFrame, folder: str, parts: list[list[int]]) -> None:
    for i, idx in enumerate(parts):
        spark.createDataFrame(pdf.iloc[idx]).coalesce(1).write.parquet(f"{folder}/part{i}")
    # flatten: the stream source reads Parquet files directly in the folder
    for i in range(len(parts)):
        sub = f"{folder}/part{i}"
        for f in os.listdir(sub):
            if f.endswith(".parquet"):
                os.rename(os.path.join(sub, f), os.path.join(folder, f"p{i}-{f}"))


def _expected_ledger(pdf: pd.DataFrame) -> list[tuple]:
    s = pdf.sort_values(["fetched_at", "movie", "domestic_box_office"])
    first = s.groupby(["page_letter", "row_no"], as_index=False).first()
    copies = pdf.groupby(["page_letter", "row_no"]).size().rename("copies").reset_index()
    m = first.merge(copies, on=["page_letter", "row_no"])
    return sorted(
        (r.page_letter, int(r.row_no), r.movie, r.domestic_box_office, r.fetched_at.to_pydatetime(), int(r.copies))
        for r in m.itertuples()
    )


def _got(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_dedupe_ledger_any_order_and_restart(spark):
    pdf = _ledger_rows()
    want = _expected_ledger(pdf)
    base = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")

    src1 = f"{base}/src1"
    os.makedirs(src1)
    _write_parts(spark, pdf, src1, [[0, 1, 2], [3, 4], [5, 6, 7]])
    got1 = _got(dedupe_ledger(spark, src1, f"{base}/out1", max_files_per_trigger=1))
    assert got1 == want

    src2 = f"{base}/src2"
    os.makedirs(src2)
    _write_parts(spark, pdf, src2, [[7, 6, 5, 4], [3, 2, 1, 0]])
    got2 = _got(dedupe_ledger(spark, src2, f"{base}/out2"))
    assert got2 == want

    # restart: a first run sees part of the data, a second run on the same output folder sees the rest
    src3 = f"{base}/src3"
    os.makedirs(src3)
    _write_parts(spark, pdf.iloc[[1, 3, 5]].reset_index(drop=True), src3, [[0, 1, 2]])
    dedupe_ledger(spark, src3, f"{base}/out3")
    more = f"{base}/more"
    os.makedirs(more)
    _write_parts(spark, pdf.iloc[[0, 2, 4, 6, 7]].reset_index(drop=True), more, [[0, 1, 2, 3, 4]])
    for f in os.listdir(more):
        if f.endswith(".parquet"):
            os.rename(os.path.join(more, f), os.path.join(src3, "later-" + f))
    got3 = _got(dedupe_ledger(spark, src3, f"{base}/out3"))
    assert got3 == want
    # running again with nothing new changes nothing
    assert _got(dedupe_ledger(spark, src3, f"{base}/out3")) == want


def test_keyword_day_counts_match_brute_force(spark):
    rows = [
        ("m1", 0, "independent-film", T0),
        ("m1", 0, "independent-film", T0),  # repeated row counts twice
        ("m2", 3, "independent-film", T0 + dt.timedelta(hours=5)),
        ("m2", 1, "Time-Travel", T0),
        ("m3", 1, "time-travel", T0),  # case variants stay apart
        ("m1", 2, "independent-film", T0 + dt.timedelta(days=1)),
    ]
    pdf = pd.DataFrame(rows, columns=["movie_id", "pos", "keyword", "fetched_at"])
    base = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    src = f"{base}/src"
    os.makedirs(src)
    _write_parts(spark, pdf, src, [[5, 4], [0], [3, 2, 1]])
    got = _got(keyword_day_counts(spark, src, f"{base}/out", max_files_per_trigger=1))
    pdf["day"] = pdf["fetched_at"].dt.date
    g = pdf.groupby(["keyword", "day"]).agg(rows=("movie_id", "size"), titles=("movie_id", "nunique")).reset_index()
    want = sorted((r.keyword, r.day, int(r.rows), int(r.titles)) for r in g.itertuples())
    assert got == want


def test_upsert_details_keeps_latest_fetch(spark):
    rows = [
        (1, "tt1", "Old title", T0),
        (2, "tt1", "New title", T0 + dt.timedelta(days=2)),
        (3, "tt2", "Only", T0),
        (5, "tt3", "Tie high id", T0),
        (4, "tt3", "Tie low id", T0),
    ]
    pdf = pd.DataFrame(rows, columns=["record_id", "movie_id", "movie", "fetched_at"])
    base = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    src = f"{base}/src"
    os.makedirs(src)
    _write_parts(spark, pdf, src, [[1, 4], [0, 2, 3]])
    got = upsert_details(spark, src, f"{base}/out", 1)
    assert got.columns == ["movie_id", "record_id", "movie", "fetched_at", "versions"]
    want = {"tt1": ("New title", 2), "tt2": ("Only", 1), "tt3": ("Tie high id", 2)}
    assert {r["movie_id"]: (r["movie"], r["versions"]) for r in got.collect()} == want

    # A restart without new files changes nothing.
    again = upsert_details(spark, src, f"{base}/out", 1)
    assert {r["movie_id"]: (r["movie"], r["versions"]) for r in again.collect()} == want

    # A batch whose completion was not recorded runs again; its records do not count twice.
    commits = f"{base}/out/checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for f in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{f}"):
            os.remove(f"{commits}/{f}")
    replayed = upsert_details(spark, src, f"{base}/out", 1)
    assert {r["movie_id"]: (r["movie"], r["versions"]) for r in replayed.collect()} == want


def test_target_parts_hold_every_batch_once():
    for last in range(300):
        held = [b for p in target_parts(last) for b in range(p - batches_merged(p) + 1, p + 1)]
        assert sorted(held) == list(range(last + 1))
        assert len(target_parts(last)) <= 15


def test_upsert_details_over_many_batches(spark):
    """Six batches, of which the fourth merges the parts before it."""
    rows = [(i, f"tt{i % 3}", f"Title {i}", T0 + dt.timedelta(days=(i * 5) % 12)) for i in range(12)]
    pdf = pd.DataFrame(rows, columns=["record_id", "movie_id", "movie", "fetched_at"])
    base = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    os.makedirs(f"{base}/src")
    _write_parts(spark, pdf, f"{base}/src", [[i, i + 6] for i in range(6)])
    got = upsert_details(spark, f"{base}/src", f"{base}/out", 1)
    latest = pdf.sort_values(["fetched_at", "record_id"]).groupby("movie_id").last()
    assert {r["movie_id"]: (r["record_id"], r["versions"]) for r in got.collect()} == {m: (r.record_id, 4) for m, r in latest.iterrows()}
    assert len([f for f in os.listdir(f"{base}/out/target") if f.startswith("batch_id=")]) == 6
