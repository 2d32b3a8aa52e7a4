"""Feature jobs: wide vocabularies and pruned scans."""

from __future__ import annotations

import contextlib
import io

from marquee.plans.features import multi_hot_long, random_split, vocabulary


def test_any_number_of_genres(spark):
    films = spark.createDataFrame([(f"tt{i}", [f"Genre {i}", "Drama"]) for i in range(300)], "movie_id string, genre array<string>")
    rows = multi_hot_long(films, "movie_id", "genre", vocabulary(films, "genre"), "genre")
    assert rows.count() == 300 * 301 and rows.where("flag = 1").count() == 600


def test_split_reads_only_what_it_needs(spark, small_root):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        random_split(spark, small_root).explain()
    assert "plot_summary" not in text.getvalue() and "box_office_usd_2" in text.getvalue()
