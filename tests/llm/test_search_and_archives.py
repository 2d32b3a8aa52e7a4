"""Vector search against brute force, and the links between archive records."""

from __future__ import annotations

import gzip
import time
import zlib

import numpy as np

from marquee.llm import vector_search
from marquee.llm.vector_search import nearest_vectors
from marquee.llm.warc import derive, derive_records, digest, read_page, read_records, read_response, response_record


def test_vector_search(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[700:760] = x[700]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found: dict = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for q, got in found.items():
        scores = (x * x[q]).sum(axis=1)
        scores[q] = -np.inf
        got.sort()
        assert [rank for rank, _, _ in got] == list(range(1, 11)) and all(abs(scores[i] - s) < 1e-12 for _, i, s in got)
        assert got == sorted(got, key=lambda g: (-g[2], g[1]))
        hits += len({i for _, i, _ in got} & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 10 * len(found)
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_every_query_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(1)
    few = rng.normal(size=(15, 16))
    tight = rng.normal(size=16) + 0.01 * rng.normal(size=(2000, 16))
    stray = np.vstack([-tight[:10], rng.normal(size=(30, 16))])
    for points, asked, first in ((few, few, 0), (tight, stray, 10_000)):
        vectors, queries = (
            spark.createDataFrame([(i + n, v.tolist()) for i, v in enumerate(x)] * 2, "vec_id long, embedding array<double>") for x, n in ((points, 0), (asked, first))
        )
        found: dict = {}
        for r in nearest_vectors(vectors, queries).collect():
            found.setdefault(r.query_id - first, {})[r["rank"]] = r.vec_id
        assert set(found) == set(range(len(asked)))
        for q, got in found.items():
            scores = points @ asked[q]
            best = [i for i in np.argsort(-scores, kind="stable").tolist() if i != q + first][:20]
            assert sorted(got) == list(range(1, len(best) + 1))
            if first == 0 or q < 10:  # opposite to the cluster, where hashing finds nothing
                assert [got[n] for n in sorted(got)] == best


def test_a_query_is_copied_for_blocks_not_for_buckets(spark, monkeypatch):
    row, block, buckets = vector_search._by_block(np.array([[5, 0, 1, 9], [7, 6, 5, 4]]), 4)
    assert (row.tolist(), block.tolist(), buckets.to_pylist()) == ([0, 0, 0, 1], [0, 1, 2, 1], [[0, 1], [5], [9], [4, 5, 6, 7]])
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 2)  # many buckets, as a large table has
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 40)
    x = np.random.default_rng(3).normal(size=(2000, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()}
    scores = x[::20] @ x.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    best = {(20 * q, i) for q, row in enumerate(scores) for i in np.argsort(-row)[:10].tolist()}
    assert len(found) == 1000 and len(found & best) >= 900


PAGE = "<html><head><title>A &amp; B</title><script>var x='<p>no</p>'</script></head><body><p>One  <b>two</b><br>3 &lt; 4<a href='/x'>link</a></body>"


def plain_text(markup: str) -> str:
    return read_page(markup)[2]


def test_derived_records_refer_to_their_source(spark):
    source = response_record("<urn:x:1>", "http://a.example/", "2024-05-01T00:00:00Z", PAGE.encode())
    rows = spark.createDataFrame([(source, "x"), (None, "x"), (b"", "x"), (source.replace(b"WARC-Type: response", b"WARC-Type: request"), "x")], "content binary, text string")
    records = {r.record_type: r for r in derive_records(rows).collect()}
    assert set(records) == {"metadata", "conversion"} and records["conversion"].text == "One two\n3 < 4link"
    assert "title: A & B" in records["metadata"].text and "outlinks: 1" in records["metadata"].text
    for kind, r in records.items():
        [(headers, block)] = read_records(bytes(r.record))
        assert (headers["warc-type"], headers["warc-refers-to"], headers["warc-target-uri"]) == (kind, "<urn:x:1>", "http://a.example/")
        assert headers["warc-block-digest"] == digest(block) and headers["warc-date"] == "2024-05-01T00:00:00Z"
        assert r.source_digest == digest(PAGE.encode())
    assert [r["record_id"] for r in derive(*next(read_records(source)))] == [records[k].record_id for k in ("metadata", "conversion")]
    assert derive_records(rows.limit(0)).count() == 0


def record(http: str, body: bytes, names=str, colon: str = ": ") -> bytes:
    """A response record whose header names and colons are spelled as asked."""
    block = http.encode() + b"\r\n\r\n" + body
    fields = {"WARC-Type": "response", "WARC-Record-ID": "<urn:x:2>", "WARC-Target-URI": "http://a.example/é", "Content-Length": str(len(block))}
    return b"WARC/1.0\r\n" + "".join(f"{names(k)}{colon}{v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def chunked(body: bytes, size: int = 7) -> bytes:
    parts = [body[i : i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def derived(archive: bytes) -> list[tuple[str, str]]:
    return [(r["record_type"], r["text"]) for found in read_records(archive) for r in derive(*found)]


def test_spellings_codings_and_types_of_responses():
    page = "<p>Été\r\n0\r\n\r\n<p>two"
    html = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset="
    text = "Été 0\ntwo"
    utf8, latin, packed = page.encode(), page.encode("latin-1"), gzip.compress(page.encode())
    archives = [
        record(html + "utf-8", utf8, str.lower), record(html + "utf-8", utf8, colon=":"), record(html + "iso-8859-1", latin), record(html + "no-such", utf8),
        record(html.removesuffix("; charset="), latin), record(html + "utf-8\r\ncontent-encoding:gzip", packed),
        record(html + "utf-8\r\nTransfer-Encoding: chunked", chunked(utf8)), record(html + "utf-8\r\nTransfer-Encoding: chunked", utf8),
        record(html + "utf-8\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(packed)),
        record(html + "utf-8\r\nContent-Encoding: deflate", zlib.compress(utf8)),
    ]
    for archive in archives:
        assert derived(archive)[1] == ("conversion", text), archive
    assert derived(record("HTTP/1.1 200 OK\r\nContent-Type: text/plain", b"a <b> c"))[1] == ("conversion", "a <b> c")
    assert derived(record("HTTP/1.1 204 No Content\r\nContent-Type: text/html", b""))[1] == ("conversion", "")
    for only in ("Content-Type: image/png", "Content-Type: text/html\r\nContent-Encoding: br"):
        assert [kind for kind, _ in derived(record("HTTP/1.1 200 OK\r\n" + only, b"\x89PNG<p>"))] == ["metadata"]
    # whole archives: plain, one gzip member per record, one member for all, and cut short
    assert len(derived(b"".join(archives))) == len(derived(b"".join(map(gzip.compress, archives)))) == len(derived(gzip.compress(b"".join(archives)))) == 20
    cut = derived(b"".join(archives)[:-20])
    assert len(cut) == 20 and "source-truncated" in cut[-2][1] and "source-truncated" not in cut[0][1]
    assert 16 <= len(derived(b"".join(map(gzip.compress, archives))[:-120])) < 20


def test_payloads_of_stored_archives_have_the_digests_they_state(spark, small_root):
    files = spark.read.parquet(f"{small_root}/archives.parquet")
    stated = [(h, read_response(b)[2]) for f in files.collect() for h, b in read_records(bytes(f.content)) if h["warc-type"] == "response"]
    assert stated and all(digest(payload) == h["warc-payload-digest"] for h, payload in stated)
    kinds = [r.record_type for r in derive_records(files).select("record_type").collect()]
    assert kinds.count("metadata") == len(stated) >= kinds.count("conversion") > 0


def test_broken_pages_take_linear_time():
    start = time.monotonic()
    for piece in ("<title>", "<a ", "<!--", "<head><title>", "<script>", "<head><script></head>", "<p", "&#99999999"):
        read_page(piece * (5_000_000 // len(piece)))
    read_page("&#" + "9" * 5_000_000)
    assert time.monotonic() - start < 45


def test_plain_text_of_broken_markup():
    assert plain_text("one\ntwo<pre>three\n four</pre>five\nsix") == "one two\nthree\nfour\nfive six"
    assert plain_text("a<!-- b") == "a" and plain_text("") == "" and plain_text("1 < 2 &nbsp; x<script>never closed") == "1 < 2 x"


def test_plain_text_without_the_end_of_the_head():
    head = "<html><head lang=en>\n<meta charset=utf-8><title>T &lt; <b></title><!-- <p>no</p> --><script>'<p>no</p>'</script><link href=x>"
    for body in ("<body class=a><p>One</p>two", "<p>One</p>two", "One<br>two", "<header>One</header><style>p {}</style>two", "</head><body>One<p>two"):
        assert plain_text(head + body) == "One\ntwo"
    assert plain_text("<head><title>never closed<body>One<p>two") == "One\ntwo"
    assert plain_text("<head><script>never closed</head><body>One<script>x</script><p>two") == "One\ntwo"
    assert plain_text("<head><p>One<pre>&lt;head></head>two") == "One\n<head>two"
    assert plain_text(head) == ""
