"""The exported modelling table holds no gaps and agrees with the jobs that its columns come from."""

from __future__ import annotations

import numpy as np

from marquee.plans import cast, catalog, combinations, feature_table


def test_build_feature_table(spark, odd_root):
    films = feature_table.build_feature_table(spark, odd_root).toPandas()
    assert len(films) and films["movie_id"].is_unique
    assert films.drop(columns="gross_2017").notna().all(axis=None)
    linked = catalog.link_catalog_frames(spark, odd_root)["by_id"].select("movie_id", "gross").toPandas().set_index("movie_id")
    films = films.set_index("movie_id")
    assert (films["gross"] == linked["gross"].reindex(films.index)).all()

    flags = combinations.combination_flags(spark, odd_root).toPandas().set_index("movie_id")[feature_table.COMBINATION_FLAGS]
    assert (films[feature_table.COMBINATION_FLAGS] == flags.reindex(films.index).fillna(0)).all(axis=None)
    assert films["genre_best"].any()
    record = cast.cast_track_record(spark, odd_root).toPandas()
    actors = record[record["role"] == "actor"].set_index("movie_id")["avg_experience"].reindex(films.index).dropna()
    assert np.allclose(films.loc[actors.index, "actor_past_films"], actors)
