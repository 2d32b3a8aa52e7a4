"""Extraction of fields from stored HTML pages.

Pages are rows ``(page_id, url, html)``. Each extractor runs Python's
event-based ``html.parser`` once per page inside ``mapInPandas`` (Arrow
batches, one parser per task), so extraction is a narrow map over however
many partitions the page table has. Script and style bodies are never read
as content, and unclosed cells, rows and blocks are closed by the next one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_RAW_TEXT = {"script", "style"}


def _clean(text: str | None) -> str | None:
    """Trim white space (no-break spaces included); blank gives None."""
    if text is None:
        return None
    t = text.strip()
    return t if t else None


class PageParser(HTMLParser):
    """One pass over a page collecting tables, anchors, labels and meta attributes.

    * ``rows``: table rows as ``(has_header_cell, [cell text, ...])``
    * ``anchors``: ``dict(href, text, label, li, after)`` in page order, where
      ``label`` is the innermost credit label (text ending with ':' in a
      heading) whose block holds the anchor, ``li`` the list-item number, and
      ``after`` the text between the anchor's end and the next tag
    * ``label_text``: label to the text right after the label's heading
    * ``metas``: ``(attrs dict)`` of every meta element
    * ``li_texts``: full text of each list item, by number
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple[bool, list[str | None]]] = []
        self.anchors: list[dict] = []
        self.label_text: dict[str, str | None] = {}
        self.metas: list[dict] = []
        self.li_texts: dict[int, str] = {}
        self._raw = 0
        self._row: list[str | None] | None = None
        self._row_th = False
        self._cell: list[str] | None = None
        self._a: dict | None = None
        self._after: dict | None = None
        self._heading: list[str] | None = None
        self._label: str | None = None
        self._label_depth = -1
        self._pending_label: str | None = None
        self._div_depth = 0
        self._li = -1
        self._in_li = False

    # -- structure helpers -------------------------------------------------
    def _close_cell(self) -> None:
        if self._cell is not None and self._row is not None:
            self._row.append(_clean("".join(self._cell)))
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None:
            self.rows.append((self._row_th, self._row))
        self._row = None
        self._row_th = False

    def _close_anchor(self) -> None:
        if self._a is not None:
            self._a["text"] = _clean("".join(self._a["text"]))
            self.anchors.append(self._a)
            self._after = self._a
            self._a = None

    # -- events --------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in _RAW_TEXT:
            self._raw += 1
            return
        self._after = None
        self._pending_label = None
        a = dict(attrs)
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            if self._row is None:
                self._row = []
            self._close_cell()
            self._cell = []
            if tag == "th":
                self._row_th = True
        elif tag == "a":
            self._close_anchor()
            self._a = {"href": a.get("href"), "text": [], "label": self._label, "li": self._li if self._in_li else -1, "after": None}
        elif tag == "meta":
            self.metas.append(a)
        elif tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
            self._heading = []
        elif tag == "div":
            self._div_depth += 1
        elif tag == "li":
            self._li += 1
            self._in_li = True
            self.li_texts[self._li] = ""

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT:
            self._raw = max(0, self._raw - 1)
            return
        self._after = None
        self._pending_label = None
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "table":
            self._close_row()
        elif tag == "a":
            self._close_anchor()
        elif tag in ("h1", "h2", "h3", "h4", "h5", "h6") and self._heading is not None:
            text = _clean("".join(self._heading))
            self._heading = None
            if text and text.endswith(":"):
                self._label = text
                self._label_depth = self._div_depth
                self._pending_label = text
                self.label_text.setdefault(text, None)
        elif tag == "div":
            if self._label is not None and self._div_depth == self._label_depth:
                self._label = None
                self._label_depth = -1
            self._div_depth = max(0, self._div_depth - 1)
        elif tag == "li":
            self._in_li = False

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in ("meta",):
            self.handle_endtag(tag)

    def handle_data(self, data):
        if self._raw:
            return
        if self._cell is not None:
            self._cell.append(data)
        if self._a is not None:
            self._a["text"].append(data)
        if self._heading is not None:
            self._heading.append(data)
        if self._in_li and self._li >= 0:
            self.li_texts[self._li] += data
        if self._after is not None:
            self._after["after"] = (self._after["after"] or "") + data
        if self._pending_label is not None and self.label_text.get(self._pending_label) is None:
            self.label_text[self._pending_label] = _clean(data)

    def close(self):
        super().close()
        self._close_anchor()
        self._close_row()


def parse_page(html: str | None) -> PageParser:
    p = PageParser()
    if html:
        try:
            p.feed(html)
            p.close()
        except Exception:
            p._close_anchor()
            p._close_row()
    return p


def _map_pages(pages: DataFrame, fn, schema: T.StructType) -> DataFrame:
    """Run ``fn(page_id, url, html) -> list of output tuples`` on every page."""
    cols = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for pid, url, html in zip(b["page_id"], b["url"], b["html"]):
                out.extend(fn(pid, url, html))
            yield pd.DataFrame(out, columns=cols)

    return pages.select("page_id", "url", "html").mapInPandas(run, schema)


# -- table rows ----------------------------------------------------------------

TABLE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def extract_table_rows(pages: DataFrame, width: int) -> DataFrame:
    """Table rows with exactly ``width`` data cells, numbered from 1 per page.

    Header rows (holding a ``th`` cell) are skipped. Cell text has tags
    removed, entities decoded and edges trimmed; a blank cell is null.
    """

    def fn(pid, url, html):
        p = parse_page(html)
        out, pos = [], 0
        for has_th, cells in p.rows:
            if has_th or len(cells) != width:
                continue
            pos += 1
            out.append((int(pid), pos, cells))
        return out

    return _map_pages(pages, fn, TABLE_ROW_SCHEMA)


# -- anchors -------------------------------------------------------------------

ANCHOR_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("href", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("li", T.IntegerType()),
        T.StructField("after", T.StringType()),
    ]
)


def extract_links(pages: DataFrame, href_pattern: str | None = None) -> DataFrame:
    """Anchors in page order (``pos`` from 1) with text, enclosing label and trailing text.

    ``href_pattern`` (a Python regex searched in the href) keeps only matching
    anchors; positions count the kept anchors.
    """
    rx = re.compile(href_pattern) if href_pattern else None

    def fn(pid, url, html):
        p = parse_page(html)
        out, pos = [], 0
        for a in p.anchors:
            href = a["href"]
            if rx is not None and (href is None or not rx.search(href)):
                continue
            pos += 1
            out.append((int(pid), pos, href, a["text"], a["label"], int(a["li"]), _clean(a["after"])))
        return out

    return _map_pages(pages, fn, ANCHOR_SCHEMA)


# -- title page facts ----------------------------------------------------------

FACT_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("director_ids", T.ArrayType(T.StringType())),
        T.StructField("actor_ids", T.ArrayType(T.StringType())),
        T.StructField("studio_ids", T.ArrayType(T.StringType())),
        T.StructField("budget_text", T.StringType()),
        T.StructField("gross_text", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("keywords_href", T.StringType()),
    ]
)

_NAME_ID = re.compile(r"/name/([^/?#]+)")
_COMPANY_ID = re.compile(r"^/company/([^/?#]+)")


def _link_id(href: str | None, rx: re.Pattern) -> str | None:
    if not href:
        return None
    m = rx.search(href)
    return m.group(1) if m else None


def extract_fields(
    pages: DataFrame,
    director_label: str = "Director:",
    stars_label: str = "Stars:",
    budget_label: str = "Budget:",
    gross_label: str = "Gross:",
    rating_prop: str = "contentRating",
    keywords_suffix: str = "/keywords",
) -> DataFrame:
    """Credits, studios, money labels, rating and keyword link of title pages.

    Each field is read on its own: a missing block gives null (or an empty
    list) without affecting the others.
    """

    def fn(pid, url, html):
        p = parse_page(html)
        directors = [
            i for a in p.anchors if a["label"] == director_label for i in [_link_id(a["href"], _NAME_ID)] if i
        ]
        stars = [a for a in p.anchors if a["label"] == stars_label][:-1]
        actors = [i for a in stars for i in [_link_id(a["href"], _NAME_ID)] if i]
        studios = [i for a in p.anchors for i in [_link_id(a["href"], _COMPANY_ID)] if i]
        rating = None
        for m in p.metas:
            if m.get("itemprop") == rating_prop:
                rating = m.get("content")
                break
        kw = None
        for a in p.anchors:
            h = a["href"]
            if h and h.split("?", 1)[0].endswith(keywords_suffix):
                kw = h.split("?", 1)[0]
                break
        return [
            (
                int(pid),
                directors,
                actors,
                studios,
                p.label_text.get(budget_label),
                p.label_text.get(gross_label),
                rating,
                kw,
            )
        ]

    return _map_pages(pages, fn, FACT_SCHEMA)


# -- list-item facets ----------------------------------------------------------

FACET_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("count", T.IntegerType()),
    ]
)

_BRACKET_NUMBER = re.compile(r"\((\d+)\)")


def extract_facet_count(pages: DataFrame, label: str = "Trailer", default: int | None = 0) -> DataFrame:
    """The bracketed number of the first list item whose link text is exactly ``label``."""

    def fn(pid, url, html):
        p = parse_page(html)
        for a in p.anchors:
            if a["li"] >= 0 and a["text"] == label:
                m = _BRACKET_NUMBER.search(p.li_texts.get(a["li"], ""))
                return [(int(pid), int(m.group(1)) if m else default)]
        return [(int(pid), default)]

    return _map_pages(pages, fn, FACET_SCHEMA)
