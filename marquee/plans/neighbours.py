"""Neighbour jobs over the scaled film features, restricted to the film's gross band.

Index: training films; queries: test films (or training films themselves
for oversampling). All searches go through the blocked operators in
``marquee.operators.neighbours``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.neighbours import hyperplanes, knn_exact, knn_lsh, places_of_hashed
from marquee.operators.ranking import row_number_by
from marquee.plans.features import SCALED_FEATURES, scaled_features
from marquee.session import cut_lineage

K = 5
# Hashing settings compared by the agreement report: tables by bits per table.
LSH_TABLES = (2, 4, 8, 16)
LSH_BITS = (2, 3, 4, 5, 6)


def vectors(spark: SparkSession, root: str) -> DataFrame:
    """(id, band, split, gross, vec) with the five scaled features as the vector."""
    sc = scaled_features(spark, root)
    return sc.select(
        F.col("movie_id").alias("id"), "band", "split", "gross", F.array(*[F.col(c).cast("double") for c in SCALED_FEATURES]).alias("vec")
    )


def _sides(spark, root):
    v = cut_lineage(vectors(spark, root))
    index = v.filter(F.col("split") == "train").select("band", "id", "vec")
    queries = v.filter(F.col("split") == "test").select("band", "id", "vec")
    return v, index, queries


def _present(nn: DataFrame) -> DataFrame:
    return nn.select("query_id", "rank", "neighbour_id", F.col("score").alias("similarity"))


def exact_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five most cosine-similar training films of each test film within its band."""
    _, index, queries = _sides(spark, root)
    return _present(knn_exact(index, queries, ["band"], K, "cosine"))


def approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Approximate five nearest training films by hashing, re-ranked by true cosine within the band."""
    _, index, queries = _sides(spark, root)
    nn = knn_lsh(index, queries, ["band"], K, len(SCALED_FEATURES))
    return _present(nn)


def neighbour_gross_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each test film's gross forecast as the mean gross of its nearest training films in its band."""
    v, index, queries = _sides(spark, root)
    nn = knn_exact(index, queries, ["band"], K, "cosine")
    g = v.select(F.col("id").alias("neighbour_id"), F.col("gross").alias("ng"))
    per = nn.join(g, ["neighbour_id"], "inner").groupBy("query_id").agg(
        F.avg("ng").alias("predicted"), F.count(F.lit(1)).cast("int").alias("neighbours")
    )
    actual = v.select(F.col("id").alias("query_id"), F.col("gross").alias("actual"))
    return per.join(actual, ["query_id"], "inner").select(F.col("query_id").alias("movie_id"), "actual", "predicted", "neighbours")


def lsh_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement (same neighbour at the same rank) and recall of hashing against exact search, per setting.

    All settings are read off one exact ranking. The chosen setting is the
    last one with the best agreement.
    """
    _, index, queries = _sides(spark, root)
    settings = {f"{t}x{b}": hyperplanes(len(SCALED_FEATURES), t, b, 1991 + 100 * t + b) for t in LSH_TABLES for b in LSH_BITS}
    setting_rows = spark.createDataFrame([(f"{t}x{b}", t, b) for t in LSH_TABLES for b in LSH_BITS], "setting string, tables int, bits int")
    exact, places = places_of_hashed(index, queries, ["band"], K, settings)
    n_exact = exact.count()
    counts = places.groupBy("setting").agg(
        F.sum(F.size(F.filter("places", lambda place, i: place == i + 1))).alias("same_rank"),
        F.sum(F.size(F.filter("places", lambda place: place.between(1, K)))).alias("found"),
    )
    out = setting_rows.join(counts, ["setting"], "left").select(
        "tables", "bits",
        (F.coalesce("same_rank", F.lit(0)) / F.lit(max(n_exact, 1))).alias("agreement"),
        (F.coalesce("found", F.lit(0)) / F.lit(max(n_exact, 1))).alias("recall"),
    )
    rows = out.orderBy("tables", "bits").collect()
    best = max(rows, key=lambda r: r["agreement"]) if rows else None
    last_best = [r for r in rows if best is not None and r["agreement"] == best["agreement"]][-1] if rows else None
    data = [(r["tables"], r["bits"], float(r["agreement"]), float(r["recall"]), r is last_best) for r in rows]
    return spark.createDataFrame(data, "tables int, bits int, agreement double, recall double, chosen boolean")


# --------------------------------------------------------------------------
# smote_oversample


def smote(rows: DataFrame, k: int = K, seed: str = "1991") -> DataFrame:
    """Grow every band to the size of the largest with points on segments to same-band neighbours.

    ``rows``: (id, band, vec). Each real row originates an equal share of its
    band's synthetic rows (numbered skew-safely within the band); each
    synthetic row is ``x + u * (y - x)`` with ``y`` one of ``x``'s ``k``
    nearest same-band neighbours (Euclidean) and ``u`` in [0, 1], both drawn
    from a hash of the synthetic row's id. Real rows come back unchanged.
    """
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    need = sizes.withColumn("m", F.lit(largest) - F.col("n"))
    growing = rows.join(need.where("m > 0").select("band"), ["band"], "left_semi").select("band", "id", "vec")
    nn = knn_exact(growing, growing, ["band"], k, "euclidean", exclude_self=True)
    numbered = row_number_by(rows, ["band"], ["id"], "_r").join(need, ["band"], "inner")
    per_row = (F.floor(F.col("m") / F.col("n")) + F.when(F.col("_r") <= F.pmod(F.col("m"), F.col("n")), 1).otherwise(0)).cast("int")
    origin = numbered.filter(per_row > 0).select(
        "band", "id", "vec", "n", F.explode(F.sequence(F.lit(0), per_row - 1)).alias("j")
    )
    syn = origin.withColumn("row_id", F.concat_ws("#", "id", F.col("j").cast("string")))
    n_nb = F.least(F.lit(k), F.col("n") - 1)
    syn = syn.withColumn("nb_rank", F.when(n_nb > 0, F.pmod(F.xxhash64(F.lit(seed), "row_id"), n_nb) + 1))
    nbv = rows.select(F.col("id").alias("neighbour_id"), F.col("vec").alias("nvec"))
    links = nn.select(F.col("query_id").alias("id"), F.col("rank").alias("nb_rank"), "neighbour_id")
    syn = syn.join(links, ["id", "nb_rank"], "left").join(nbv, ["neighbour_id"], "left")
    u = (F.pmod(F.xxhash64(F.lit(seed + "u"), "row_id"), F.lit(1_000_001)) / F.lit(1_000_000.0))
    feat = F.when(F.col("nvec").isNull(), F.col("vec")).otherwise(F.zip_with("vec", "nvec", lambda a, b: a + u * (b - a)))
    synthetic = syn.select("row_id", "band", F.lit(True).alias("synthetic"), feat.alias("features"))
    real = rows.select(F.col("id").alias("row_id"), "band", F.lit(False).alias("synthetic"), F.col("vec").alias("features"))
    return real.unionByName(synthetic)


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Training films with every gross band grown to the largest band by same-band interpolation."""
    v = vectors(spark, root).filter(F.col("split") == "train").select("id", "band", "vec")
    return smote(v)
