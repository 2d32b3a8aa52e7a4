"""Jobs over stored web pages: ledger tables, title facts, search hits, trailers.

Pages are filtered on kind and status before parsing, so the Parquet scan
only delivers the pages a job parses; parsing is a narrow per-task map and
the joins that follow are equi-joins on ids and URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import LEDGER_DATE, id_from_url, parse_date, strip_blanks
from marquee.operators.ranking import keep_last
from marquee.plans.catalog import SEARCH_URL_PREFIX, SEARCH_URL_SUFFIX, build_urls, keyword_lists
from marquee.plans.common import ledger_parsed, table
from marquee.session import new_output_dir
from marquee.sources.html import extract_facet_count, extract_fields, extract_links, extract_table_rows

# Ledger index tables have six cells: rank, release date, title, genre, budget, gross.
LEDGER_ROW_WIDTH = 6

TITLE_URL_PREFIX = "https://titles.example.org/title/"
#: Child pages of a title page that are collected, by the end of their path.
CHILD_PAGES = {"videos": "/videogallery", "keywords": "/keywords"}


def pages_of(spark: SparkSession, root: str, kind: str, status: int = 200) -> DataFrame:
    """Stored pages of one kind and HTTP status."""
    return table(spark, root, "title_pages").filter((F.col("kind") == kind) & (F.col("status") == status))


def extract_ledger_from_index_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows rebuilt from stored index pages: six-cell table rows, header rows skipped."""
    rows = extract_table_rows(pages_of(spark, root, "index"), LEDGER_ROW_WIDTH)
    c = F.col("cells")
    return rows.select(
        "page_id",
        "row_pos",
        c[1].alias("release_text"),
        c[2].alias("movie"),
        c[3].alias("genre"),
        c[4].alias("budget_text"),
        c[5].alias("gross_text"),
    )


def extract_title_facts(spark: SparkSession, root: str) -> DataFrame:
    """Credits, studios, budget, gross and rating of each stored title page, field by field."""
    pages = pages_of(spark, root, "title")
    facts = extract_fields(pages)
    ids = pages.select("page_id", id_from_url("url").alias("movie_id"))
    return ids.join(facts, ["page_id"], "inner").select(
        "page_id", "movie_id", "director_ids", "actor_ids", "studio_ids", "budget_text", "gross_text", "rating"
    )


def search_hits(pages: DataFrame) -> DataFrame:
    """Result anchors of search pages: (page_id, rank, href, title, year)."""
    links = extract_links(pages, r"/title/")
    return links.select(
        "page_id",
        F.col("pos").alias("rank"),
        "href",
        F.col("text").alias("title"),
        F.regexp_extract(F.coalesce("after", F.lit("")), r"\((\d{4})", 1).try_cast("int").alias("year"),
    )


def best_candidate(hits: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per page, the first hit whose year is the wanted year, else the first hit.

    ``hits``: (page_id, rank, href, year); ``wanted``: (page_id, wanted_year).
    """
    h = hits.join(wanted, ["page_id"], "left")
    match_rank = F.min(F.when(F.col("year") == F.col("wanted_year"), F.col("rank")))
    chosen = h.groupBy("page_id").agg(F.coalesce(match_rank, F.min("rank")).alias("chosen_rank"))
    return chosen.join(hits.select("page_id", F.col("rank").alias("chosen_rank"), "href"), ["page_id", "chosen_rank"], "inner")


def path_id(href_col) -> F.Column:
    """Second-last token of a link's path (query string removed)."""
    return F.try_element_at(F.split(F.regexp_replace(href_col, r"\?.*$", ""), "/"), F.lit(-2))


def resolve_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Best title id per stored search page: first hit of the wanted year, else the first hit."""
    pages = pages_of(spark, root, "search")
    query = F.replace(F.regexp_extract("url", r"[?&]q=([^&]*)", 1), F.lit("+"), F.lit(" "))
    queries = pages.select("page_id", query.alias("query"))
    ledger_years = (
        table(spark, root, "ledger_entries")
        .select(strip_blanks("movie").alias("query"), "year")
        .groupBy("query")
        .agg(F.min("year").alias("wanted_year"))
    )
    wanted = queries.join(ledger_years, ["query"], "inner").select("page_id", "wanted_year")
    hits = search_hits(pages)
    chosen = best_candidate(hits, wanted)
    out = queries.join(chosen, ["page_id"], "left")
    return out.select(
        "page_id", "query", path_id(F.col("href")).alias("chosen_id"), F.col("chosen_rank").cast("int").alias("chosen_rank")
    )


def trailer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trailer count of each stored video gallery page, with its title id."""
    pages = pages_of(spark, root, "videos")
    counts = extract_facet_count(pages, "Trailer", 0)
    ids = pages.select("page_id", id_from_url("url").alias("movie_id"))
    return ids.join(counts, ["page_id"], "inner").select("page_id", "movie_id", F.col("count").cast("int").alias("trailers"))


def attach_keyword_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each title page with its keyword count and trailer count, found by following its links."""
    pages = pages_of(spark, root, "title")
    facts = extract_fields(pages).select("page_id", "keywords_href")
    host = F.regexp_extract("url", r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]+)", 1)
    kw_url = F.when(
        F.col("keywords_href").rlike("^[a-zA-Z][a-zA-Z0-9+.-]*://"), F.col("keywords_href")
    ).when(F.col("keywords_href").isNotNull(), F.concat(host, F.col("keywords_href")))
    base = pages.select("page_id", "url", id_from_url("url").alias("movie_id")).join(facts, ["page_id"], "inner")
    base = base.withColumn("keywords_url", kw_url)
    kw = table(spark, root, "plot_keywords").select("page_url", "pos", "keyword").distinct()
    kw_counts = kw.groupBy(F.col("page_url").alias("keywords_url")).agg(F.count(F.lit(1)).alias("n_keywords"))
    videos = pages_of(spark, root, "videos")
    latest_videos = keep_last(videos.select("url", "fetched_at", "page_id"), ["url"], ["fetched_at", "page_id"])
    v_counts = extract_facet_count(videos, "Trailer", 0).join(latest_videos.select("page_id", F.col("url").alias("video_url")), ["page_id"], "inner")
    out = (
        base.withColumn("video_url", F.concat(F.col("url"), F.lit("videogallery")))
        .join(kw_counts, ["keywords_url"], "left")
        .join(v_counts.select("video_url", F.col("count").alias("trailers")), ["video_url"], "left")
    )
    return out.select(
        "page_id",
        "movie_id",
        "keywords_url",
        F.coalesce(F.col("n_keywords"), F.lit(0)).cast("int").alias("n_keywords"),
        F.col("trailers").cast("int").alias("trailers"),
    )


# --------------------------------------------------------------------------
# collect_films_from_pages


def search_results(pages: DataFrame) -> DataFrame:
    """The latest fetch of every search URL, with its hits (rank, year, movie_id) in rank order; null if it has none."""
    latest = keep_last(pages.select("url", "fetched_at", "page_id"), ["url"], ["fetched_at", "page_id"])
    hit = F.struct("rank", "year", path_id(F.col("href")).alias("movie_id"))
    hits = search_hits(pages).groupBy("page_id").agg(F.sort_array(F.collect_list(hit)).alias("hits"))
    return latest.join(hits, ["page_id"], "left").select("url", "hits")


def latest_of_title(pages: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts read from pages (by page_id), one row per title id in the URLs: those of its latest fetch."""
    ids = pages.select(id_from_url("url").alias("film"), "fetched_at", "page_id")
    return keep_last(ids, ["film"], ["fetched_at", "page_id"]).join(facts, ["page_id"], "inner").drop("page_id", "fetched_at")


def collect_films_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """One film record per ledger row with a known gross, assembled from stored pages alone and written as a table.

    A ledger row leads to the search page of its title, whose hit of the same
    year, or else the first hit, leads to the title page, the keyword list and
    the video page. At every step the latest fetch counts. What is not stored
    is null, and the row stays.
    """
    gross = F.regexp_replace("gross_text", "[$,]", "")
    ledger = extract_ledger_from_index_pages(spark, root).select(
        "page_id",
        "row_pos",
        "movie",
        F.year(parse_date("release_text", LEDGER_DATE)).alias("year"),
        F.when(gross.rlike("^[0-9]+$"), gross.try_cast("bigint")).alias("gross"),
    )
    ledger = ledger.filter(F.col("gross") > 0)
    urls = build_urls(ledger.select("movie").distinct(), "movie", SEARCH_URL_PREFIX, SEARCH_URL_SUFFIX)
    found = ledger.join(urls.join(search_results(pages_of(spark, root, "search")), ["url"], "inner"), ["movie"], "left")
    same_year = F.filter("hits", lambda hit: hit["year"] == F.col("year"))
    found = found.withColumn("movie_id", F.coalesce(F.get(same_year, F.lit(0)), F.get("hits", F.lit(0)))["movie_id"]).drop("url", "hits")
    # rows without a title id get keys of their own, so that they do not all meet in one task
    found = found.withColumn("film", F.coalesce("movie_id", F.concat_ws(" ", "page_id", "row_pos")))

    titles, videos = pages_of(spark, root, "title"), pages_of(spark, root, "videos")
    facts = latest_of_title(titles, extract_fields(titles).select("page_id", "director_ids", "actor_ids", "studio_ids", "budget_text", "rating"))
    trailers = latest_of_title(videos, extract_facet_count(videos, "Trailer", 0).withColumnRenamed("count", "trailers"))
    keywords = keyword_lists(table(spark, root, "plot_keywords")).select(F.col("movie_id").alias("film"), "keywords")
    films = found.join(facts, ["film"], "left").join(keywords, ["film"], "left").join(trailers, ["film"], "left")
    path = f"{new_output_dir(spark, 'films-from-pages')}/films"
    films.select(
        "page_id", "row_pos", "movie", F.col("year").cast("int").alias("year"), "gross", "movie_id",
        "director_ids", "actor_ids", "studio_ids", "budget_text", "rating", "keywords", F.col("trailers").cast("int").alias("trailers"),
    ).write.parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# pages_to_fetch


def absolute_url(href: F.Column, page_url: F.Column) -> F.Column:
    """A link of a page as an absolute URL, without query string and fragment."""
    link, page = (F.regexp_replace(c, r"(?s)[?#].*$", "") for c in (href, page_url))
    scheme, host = (F.regexp_extract(page, r"^([a-zA-Z][a-zA-Z0-9+.-]*:)(//[^/]*)", i) for i in (1, 2))
    return (
        F.when(link.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(scheme, host, link))
        .otherwise(F.concat(F.regexp_replace(page, "[^/]*$", ""), link))
    )


def pages_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Pages that the collection needs and does not have yet, with the number of failed fetches of each.

    Needed are the search page of every ledger title with a known gross, the
    title page of every chosen search hit, and the video and keyword pages that
    stored title pages link to. Keyword pages also count as stored when their
    keywords are.
    """
    ledger = ledger_parsed(table(spark, root, "ledger_entries")).filter(F.col("gross").isNotNull())
    searches = build_urls(ledger.select(strip_blanks("movie").alias("movie")).distinct(), "movie", SEARCH_URL_PREFIX, SEARCH_URL_SUFFIX)
    chosen = resolve_search_hits(spark, root).filter(F.col("chosen_id").isNotNull())
    titles = pages_of(spark, root, "title")
    links = extract_links(titles, "|".join(end.strip("/") for end in CHILD_PAGES.values())).select("page_id", "href")
    links = links.join(titles.select("page_id", "url"), ["page_id"], "inner").select(absolute_url(F.col("href"), F.col("url")).alias("url"))
    wanted = searches.select("url", F.lit("search").alias("kind")).unionByName(
        chosen.select(F.concat(F.lit(TITLE_URL_PREFIX), "chosen_id", F.lit("/")).alias("url"), F.lit("title").alias("kind"))
    )
    for kind, end in CHILD_PAGES.items():
        wanted = wanted.unionByName(links.filter(F.col("url").endswith(end)).select("url", F.lit(kind).alias("kind")))
    wanted = wanted.groupBy("url").agg(F.min("kind").alias("kind"))

    fetches = table(spark, root, "title_pages").groupBy("url").agg(
        F.count_if(F.col("status") == 200).alias("stored"), F.count_if(F.col("status") != 200).alias("failed")
    )
    keyword_pages = table(spark, root, "plot_keywords").select(F.col("page_url").alias("url"), F.lit("keywords").alias("kind")).distinct()
    missing = wanted.join(fetches, ["url"], "left").filter(F.coalesce("stored", F.lit(0)) == 0)
    return missing.join(keyword_pages, ["url", "kind"], "left_anti").select("url", "kind", F.coalesce("failed", F.lit(0)).alias("failed"))
