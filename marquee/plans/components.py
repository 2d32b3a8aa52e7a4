"""The wide modelling table, with an indicator per genre, country, combination and keyword, and its principal components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import RUNTIME_EDGES, bin_right_closed, clean_list, combination_key, flag
from marquee.operators.wide import project, scaled_components, wide_moments
from marquee.plans.combinations import COMBINED, RARE_MAX_RECORDS, category_frequencies, combination_stats, rank_combinations
from marquee.plans.common import report, table
from marquee.plans.features import FEATURE_SOURCES, film_features, film_set, impute_means, split_column, vocabulary
from marquee.plans.keywords import keyword_rows, mean_terms
from marquee.plans.reference import RATING_INDICATORS, fold_rating
from marquee.session import cut_lineage
from marquee.sources.tables import write_table

# Number of principal components that the forecast models take.
COMPONENTS = 150
LISTED = ("genre", "country", "age_restrictions")


def _values(df: DataFrame, col: str) -> list[str]:
    """The distinct values of a vocabulary, sorted."""
    return sorted(r[col] for r in df.select(col).distinct().collect())


def wide_features(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, str]]:
    """One row per film with its split and hundreds of features; and what each feature column stands for.

    Vocabularies are small: genres, countries on more than ``RARE_MAX_RECORDS``
    records (the others share one column), the best and worst combinations of
    the training films, and the keywords that weigh most over all genres.
    """
    films = film_features(spark, root, film_set(spark, root, *FEATURE_SOURCES, "age_restrictions"), *LISTED)
    films = cut_lineage(films)
    rows = impute_means(films, *LISTED).withColumn("split", split_column("movie_id"))
    terms = cut_lineage(mean_terms(spark, root).select(F.col("term").alias("keyword")))
    listed = keyword_rows(spark, root).join(terms, "keyword").groupBy("movie_id").agg(F.collect_set("keyword").alias("keywords"))
    rows = cut_lineage(rows.join(listed, "movie_id", "left"))

    frequent = category_frequencies(table(spark, root, "film_details"), "record_id", ["country"]).filter(F.col("records") > RARE_MAX_RECORDS)
    countries = _values(frequent, "value")
    runtime = bin_right_closed("runtime", RUNTIME_EDGES)
    columns: dict[str, tuple[str, Column]] = {
        "lb": ("log of the budget", F.log1p(F.col("budget_usd").cast("double"))),
        **{c: (c, F.col(c)) for c in ("trailers", "weekend", "actors_exp")},
        "short_flag": ("short film", flag(runtime == 0)),
        "medium_flag": ("film of medium length", flag(runtime == 1)),
        **{name: (f"rated {rating}", flag(F.col("rating") == rating)) for name, rating in RATING_INDICATORS.items()},
    }
    holds = [("genre", "genres", _values(vocabulary(films, "genre"), "value")), ("country", "countries", countries),
             ("keyword", "keywords", _values(terms, "keyword"))]
    for kind, lists, values in holds:
        columns |= {f"{kind}_{i}": (f"{kind} {v}", flag(F.array_contains(lists, v))) for i, v in enumerate(values)}
    rare = F.exists("countries", lambda c: ~c.isin(countries)) if countries else F.size("countries") > 0
    columns["country_other"] = ("a rare country", flag(rare))
    train = rows.filter(F.col("split") == "train")
    for kind, in_order in COMBINED.items():
        ranked = _values(rank_combinations(combination_stats(train, kind, in_order)), "combo")
        columns |= {f"{kind}_combo_{i}": (f"{kind} combination {v}", flag(F.col(f"{kind}_combo") == v)) for i, v in enumerate(ranked)}

    prepared = rows.select(
        "*", clean_list("genre").alias("genres"), clean_list("country").alias("countries"), fold_rating("age_restrictions").alias("rating"),
        *[F.when(F.size(clean_list(c)) > 0, combination_key(c, s)).alias(f"{c}_combo") for c, s in COMBINED.items()],
    )
    wide = prepared.select("movie_id", "split", *[F.coalesce(e, F.lit(0)).alias(name) for name, (_, e) in columns.items()])
    return wide, {name: meaning for name, (meaning, _) in columns.items()}


def modelling_table_components(spark: SparkSession, root: str, most: int = COMPONENTS) -> DataFrame:
    """Every film's place on the first principal components of the wide modelling table, fitted on training films.

    Writes the wide table, the meaning of its columns and each component's
    share of the variance. Features are scaled to the range of the training films.
    """
    wide, meanings = wide_features(spark, root)
    columns = list(meanings)
    wide = spark.read.parquet(write_table(wide, "modelling_table", "films"))
    write_table(spark.createDataFrame(list(meanings.items()), "feature string, meaning string"), "modelling_table", "features")
    found = scaled_components(wide_moments(wide, "movie_id", columns, F.col("split") == "train"), columns, most)
    shares = [(i + 1, float(s)) for i, s in enumerate(found.share)]
    write_table(spark.createDataFrame(shares, "component int, share double"), "modelling_table", "shares")
    report(spark, "modelling_table_components", features=len(columns), used=len(found.columns), components=len(shares),
           share=float(found.share.sum()))
    return project(wide, found, "movie_id", "split")
