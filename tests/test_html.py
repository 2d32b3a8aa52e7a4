"""Extraction from stored pages, on small pages written for the tests (markup is made up)."""

from __future__ import annotations

from marquee.sources.html import extract_facet_count, extract_fields, extract_links, extract_table_rows

TITLE_PAGE = (
    "<html><head><script>var s = '<a href=\"/name/nm9/\">fake</a> Budget: 1';</script></head><body>"
    '<meta itemprop="contentRating" content="PG-13">'
    '<div><h4>Director:</h4> <a href="/name/nm1/?ref_=x">D One</a> <a href="fullcredits">See full cast</a></div>'
    '<div><h4>Stars:</h4> <a href="/name/nm2/">S Two</a> | <a href="/name/nm3/">S Three</a> <a href="fullcredits">See full cast</a></div>'
    '<div><h4>Production Co:</h4><a href="/company/co5?ref_=y">Studio</a>, </div>'
    "<div><h4>Budget:</h4> $1,000,000 <span>(est)</span></div>"
    '<a href="/title/tt1/keywords?ref_=kw">See All</a>'
)
NO_BLOCKS = "<html><body><p>Nothing here <b>unclosed</body></html>"


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_title_fields_each_independent(spark):
    df = pages(spark, [(1, "https://t.example/title/tt1/", TITLE_PAGE), (2, "https://t.example/title/tt2/", NO_BLOCKS)])
    got = {r.page_id: r for r in extract_fields(df).collect()}
    a = got[1]
    assert a.director_ids == ["nm1"] and a.actor_ids == ["nm2", "nm3"] and a.studio_ids == ["co5"]
    assert a.budget_text == "$1,000,000" and a.gross_text is None and a.rating == "PG-13"
    assert a.keywords_href == "/title/tt1/keywords"
    b = got[2]
    assert b.director_ids == [] and b.actor_ids == [] and b.budget_text is None and b.rating is None


def test_table_rows_skip_headers_and_blank_cells(spark):
    html = (
        "<table><tr><th>h</th><th>h</th></tr><tr><td>1</td><td>&nbsp;</td></tr>"
        "<tr><td>2</td><td><b>L&#39;été</b> </td><tr><td>3</td></table>"
    )
    rows = extract_table_rows(pages(spark, [(7, "u", html)]), 2).orderBy("row_pos").collect()
    assert [(r.row_pos, r.cells) for r in rows] == [(1, ["1", None]), (2, ["2", "L'été"])]


def test_search_links_and_trailing_year(spark):
    html = '<td><a href="/title/tt2/?r=1">X</a> (2013) </td><td><a href="/title/tt3/?r=2">X</a> (2012)</td>'
    rows = extract_links(pages(spark, [(3, "u", html)]), r"/title/").orderBy("pos").collect()
    assert [(r.pos, r.href, r.after) for r in rows] == [(1, "/title/tt2/?r=1", "(2013)"), (2, "/title/tt3/?r=2", "(2012)")]


def test_facet_count(spark):
    html = '<ul><li><a>Clip</a> (8)</li><li><a>Trailer</a> (3)</li><li><a>Trailer</a> (9)</li></ul>'
    rows = extract_facet_count(pages(spark, [(1, "u", html), (2, "u", "<ul><li><a>Clip</a> (2)</li></ul>")])).collect()
    assert sorted((r.page_id, r["count"]) for r in rows) == [(1, 3), (2, 0)]
