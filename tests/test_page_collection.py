"""Film records and open fetches found by following stored pages. Pages and titles are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.plans.pages import collect_films_from_pages, pages_to_fetch

SITE = "https://titles.example.org"


def search(title: str) -> str:
    return f"{SITE}/find?q={title.replace(' ', '+')}&s=tt"


def hits(*found: tuple[str, int]) -> str:
    return "".join(f'<td><a href="/title/{i}/?r=1">x</a> ({year}) </td>' for i, year in found)


def title_page(director: str, film: str) -> str:
    return (
        f'<script>"<a href=/title/no/keywords>"</script><div><h4>Director:</h4> <a href="/name/{director}/">D</a></div>'
        f'<a href="/title/{film}/keywords?r=1">All</a> <a href="videogallery">V</a> <a href="/keywords-help">no</a>'
    )


def row(date: str, movie: str, gross: str) -> str:
    return "<tr>" + "".join(f"<td>{c}</td>" for c in ("1", date, movie, "Drama", "$5", gross)) + "</tr>"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("collection"))
    day = lambda n: dt.datetime(2017, 1, n)
    index = row("Jul 7, 2010", "Two Moons", "$1,200") + row("", "Two Moons", "7") + row("Jul 7, 2010", "Lost", "$9") + row("Jul 7, 2010", "Two Moons", "$0") + row("Unknown", "Empty", "5")
    pages = [
        (1, "index", 200, f"{SITE}/index", index, day(1)),
        (2, "search", 200, search("Two Moons"), hits(("old", 2010)), day(1)),
        (3, "search", 200, search("Two Moons"), hits(("tt1", 1990), ("tt2", 2010), ("tt3", 2010)), day(2)),
        (4, "search", 404, search("Two Moons"), "", day(3)),
        (5, "search", 200, search("Empty"), hits(("tt9", 2000)), day(1)),
        (6, "search", 200, search("Empty"), "no results", day(1)),  # as late, larger id
        (7, "title", 200, f"{SITE}/title/tt2/", title_page("nm2", "tt2"), day(2)),
        (8, "title", 200, f"{SITE}/title/tt2/", title_page("nm1", "tt2"), day(1)),
        (9, "title", 404, f"{SITE}/title/tt1/", "", day(1)),
        (10, "title", 404, f"{SITE}/title/tt1/", "", day(2)),
        (11, "videos", 200, f"{SITE}/title/tt2/videogallery", "<ul><li><a>Trailer</a> (3)</li></ul>", day(1)),
        (12, "search", 404, search("Lost"), "", day(1)),
    ]
    spark.createDataFrame(pages, "page_id long, kind string, status int, url string, html string, fetched_at timestamp").write.parquet(f"{root}/title_pages.parquet")
    words = [("tt2", 1, "moon", f"{SITE}/k", day(1)), ("tt2", 0, "two", f"{SITE}/k", day(1)), ("tt2", 0, "two", f"{SITE}/k", day(2))]
    spark.createDataFrame(words, "movie_id string, pos int, keyword string, page_url string, fetched_at timestamp").write.parquet(f"{root}/plot_keywords.parquet")
    ledger = [("Two Moons ", "$5", 2010), ("Lost", "$5", 2010), ("Lost", "$5", 2010), ("New One", "$5", 2010), ("No Gross", "$0", 2010)]
    entries = [("A", i, m, "", "Jul 7, 2010", "", g, y, day(1)) for i, (m, g, y) in enumerate(ledger)]
    columns = "page_letter string, row_no int, movie string, genre string, release_date string, production_budget string, domestic_box_office string, year int, fetched_at timestamp"
    spark.createDataFrame(entries, columns).write.parquet(f"{root}/ledger_entries.parquet")
    return root


def test_films_follow_the_latest_page_at_every_step(spark, stored):
    found = {r.row_pos: r for r in collect_films_from_pages(spark, stored).collect()}
    assert sorted(found) == [1, 2, 3, 5]
    same_year, first = found[1], found[2]
    assert (same_year.movie, same_year.year, same_year.gross, same_year.movie_id) == ("Two Moons", 2010, 1200, "tt2")
    assert (same_year.director_ids, same_year.keywords, same_year.trailers) == (["nm2"], ["two", "moon"], 3)
    assert (first.year, first.movie_id, first.director_ids, first.keywords, first.trailers) == (None, "tt1", None, None, None)
    assert found[3].movie_id is None and found[3].gross == 9 and found[5].movie_id is None


def test_pages_to_fetch(spark, stored):
    found = sorted(map(tuple, pages_to_fetch(spark, stored).collect()))
    assert found == sorted(
        [
            (search("Lost"), "search", 1),
            (search("New One"), "search", 0),
            (f"{SITE}/title/old/", "title", 0),
            (f"{SITE}/title/tt9/", "title", 0),
            (f"{SITE}/title/tt2/keywords", "keywords", 0),
        ]
    )


def test_every_ledger_row_of_stored_pages_stays(spark, small_root):
    films = collect_films_from_pages(spark, small_root)
    assert films.count() == films.select("page_id", "row_pos").distinct().count() > 0
    assert films.filter("movie_id is not null and director_ids is not null and keywords is not null and trailers is not null").count() > 0
