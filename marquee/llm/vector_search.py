"""Approximate nearest neighbours by cross-polytope hashing.

Unit vectors are rotated pseudo-randomly (three rounds of random signs and a
fast Hadamard transform) and hashed to the nearest signed axis. Several tables
with rotations of their own, each probed at a query's nearest axes, collect the
candidates, which are ranked by their exact inner products. Queries for which
they collect too few are compared with every vector.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.sources.tables import write_table

#: Vectors per bucket that the number of buckets aims at.
BUCKET_ROWS = 400

#: Vectors that one task ranks at a time, about, and the queries that it ranks them for, at most.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 100_000

#: Numbers in a matrix of scores that a task holds, at most.
PAIRS_AT_ONCE = 2_000_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


@lru_cache(maxsize=64)
def _rotation(table: int, level: int, width: int, axes: int) -> np.ndarray:
    """The first ``axes`` columns of a pseudo-random rotation, as a matrix that many vectors are multiplied with."""
    rng, x = np.random.default_rng([table, level]), np.eye(width)
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], width))
    return np.ascontiguousarray(x[:, :axes])


def axis_scores(x: np.ndarray, table: int, level: int, axes: int) -> np.ndarray:
    """For each row, its rotated coordinates along 2 * ``axes`` signed axes."""
    x = x @ _rotation(table, level, x.shape[1], axes)
    return np.hstack([x, -x])


def _buckets(x: np.ndarray, table: int, second_axes: int, take: int) -> np.ndarray:
    """The ``take`` best buckets of every row; with ``second_axes``, buckets are pairs of axes of two rotations."""
    scores = axis_scores(x, table, 0, x.shape[1])
    second = axis_scores(x, table, 1, second_axes) if second_axes else np.zeros((len(x), 1))
    if take == 1:
        return (scores.argmax(axis=1) * second.shape[1] + second.argmax(axis=1))[:, None]
    scores = (scores[:, :, None] + second[:, None, :]).reshape(len(x), -1)
    if take >= scores.shape[1]:
        return np.tile(np.arange(scores.shape[1]), (len(x), 1))
    return np.argpartition(-scores, take - 1, axis=1)[:, :take]


def _by_block(bucket: np.ndarray, per_block: int) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Each row once for every block of ``per_block`` buckets that it has buckets in: row, block and these buckets."""
    bucket = np.sort(bucket, axis=1)
    block = bucket // per_block
    first = np.flatnonzero(np.diff(block, axis=1, prepend=-1))
    return first // bucket.shape[1], block.ravel()[first], pa.ListArray.from_arrays(np.append(first, bucket.size).astype("i4"), bucket.ravel())


def _lifted(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Unit vectors whose inner products order candidates as the original ones do.

    Candidates get one more coordinate that fills them up to the longest length.
    """
    width = 1 << int(np.ceil(np.log2(vectors.shape[1] + 1)))
    out = np.zeros((len(vectors), width))
    norm = np.linalg.norm(vectors, axis=1)
    out[:, : vectors.shape[1]] = vectors / (norm[:, None] if query else longest)
    if not query:
        out[:, vectors.shape[1]] = np.sqrt(np.maximum(0, 1 - (norm / longest) ** 2))
    return out


def _best(columns: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of the pairs (query, id, score), the ``k`` best of every query; ties to the smaller id."""
    order = np.lexsort((columns[1], -columns[2], columns[0]))
    columns = [c[order] for c in columns]
    first = np.flatnonzero(np.diff(columns[0], prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return [c[place < k] for c in columns]


def _rank(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, points: np.ndarray, k: int, floor: np.ndarray | None = None) -> list[np.ndarray]:
    """For each query, its ``k`` best other vectors that reach its floor: row of the query, id and exact score; ties to the smaller id."""
    found = [[np.zeros(0, int), np.zeros(0, int), np.zeros(0)]]
    step = max(1, PAIRS_AT_ONCE // max(1, len(ids)))
    for start in range(0, len(queries), step):
        own = points[start : start + step]
        rough = own @ vectors.T
        rough[queries[start : start + step, None] == ids] = -np.inf
        least = np.full(len(own), -np.inf) if floor is None else floor[start : start + step]
        if len(ids) > k:
            least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k])
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        row, near = np.nonzero((rough >= (least - slack)[:, None]) & np.isfinite(rough))
        exact = [(vectors[near[i : i + 50_000]] * own[row[i : i + 50_000]]).sum(axis=1) for i in range(0, len(row), 50_000)]
        if exact:
            found.append(_best([row + start, ids[near], np.concatenate(exact)], k))
    return [np.concatenate(c) for c in zip(*found)]


def _pairs(columns: tuple | list) -> pa.Table:
    return pa.table({"query_id": columns[0].astype("i8"), "id": columns[1].astype("i8"), "score": columns[2].astype("f8")})


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the found pairs for every query, with their ``rank``."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = pairs.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _compare_all(points: DataFrame, n_points: int, asked: DataFrame, n_asked: int, k: int) -> DataFrame:
    """Pairs that hold the ``k`` best vectors of every query, from blocks of vectors that each meet all blocks of queries."""
    blocks, parts = (max(1, -(-n // BLOCK_ROWS)) for n in (n_points, n_asked))

    def dealt(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def everywhere(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    mine = points.select(dealt(blocks).alias("block"), everywhere(parts).alias("part"), "id", "v", F.lit(False).alias("asks"))
    theirs = asked.select(everywhere(blocks).alias("block"), dealt(parts).alias("part"), "id", "v", F.lit(True).alias("asks"))

    def search(group: pa.Table) -> pa.Table:
        ids, asks = (np.asarray(group.column(c)) for c in ("id", "asks"))
        data = np.asarray(pc.list_flatten(group.column("v"))).reshape(len(ids), -1)
        repeats = np.unique(ids[~asks], return_counts=True)[1].max(initial=1)  # rows of one id must not crowd out others
        row, near, score = _rank(ids[~asks], data[~asks], ids[asks], data[asks], int(min(k * repeats, (~asks).sum())))
        return _pairs([ids[asks][row], near, score])

    return mine.unionByName(theirs).groupBy("block", "part").applyInArrow(search, "query_id bigint, id bigint, score double")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 16, probes: int = 12, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors of largest inner product found for every query.

    Both inputs hold an integer id and an array of numbers of one length. A
    query is never its own candidate. Ids or vectors that are null, and vectors
    that are zero or hold null or non-finite components, take no part. Rows that
    repeat an id count once. Returns ``query_id``, ``rank`` from 1, the id and
    ``score``; ties go to the smaller id. More ``tables`` and ``probes`` find
    more of the true neighbours. Large buckets are cut into blocks that are
    ranked separately, so copies of one vector never meet in one task.

    Every query gets ``k`` rows, or all other vectors if there are fewer. What
    hashing finds is written to the session's shared work folder; queries with
    less than ``k`` rows there get their exact neighbours instead. The first
    table gives most queries a floor, the ``k``-th best score in it; from the
    other tables only pairs that reach the floor return.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        rows = df.select(F.col(id_col).cast("bigint").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & F.col("v").isNotNull())
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("v", lambda x: x != 0))

    points, asked = usable(vectors).withColumn("floor", F.lit(float("-inf"))), usable(queries)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    facts = points.agg(F.max(norm).alias("longest"), F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("width")).first()
    width = 1 << int(np.ceil(np.log2((facts.width or 1) + 1)))
    second = int(min(width, facts.n // (2 * width * BUCKET_ROWS)))  # further axes only once the first ones give large buckets
    longest = facts.longest or 1.0
    buckets = 2 * width * max(1, 2 * second)
    per_block = max(1, BLOCK_ROWS * buckets // max(1, facts.n))  # neighbouring buckets of a table share a block
    parts = -(-asked.count() // BLOCK_QUERIES) or 1
    step = max(1, PAIRS_AT_ONCE // buckets)

    def hashed(df: DataFrame, some: range, schema: str, take: int, rows_of) -> DataFrame:
        """Rows that ``rows_of(table, rows, their vectors, their buckets)`` gives for a few vectors and one table at a time."""
        arrow = to_arrow_schema(StructType.fromDDL(schema))

        def run(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, step):
                    rows = batch.slice(start, step)
                    flat = np.asarray(pc.list_flatten(rows.column("v"))).reshape(rows.num_rows, -1)
                    lifted = _lifted(flat, longest, take > 1)
                    for table in some:
                        yield pa.RecordBatch.from_pydict(rows_of(table, rows, flat, _buckets(lifted, table, second, take)), schema=arrow)

        return df.mapInArrow(run, schema)

    def block_sizes(table, rows, flat, bucket):
        block, n = np.unique(bucket // per_block, return_counts=True)
        return {"tab": np.full(len(n), table), "block": block, "n": n}

    def placed(table, rows, flat, bucket):
        row, block, lists = _by_block(bucket, per_block)
        ids, floor = (rows.column(c).take(pa.array(row)) for c in ("id", "floor"))
        return {"tab": np.full(len(row), table), "block": block, "id": ids, "floor": floor, "buckets": lists, "v": [flat[i].tobytes() for i in row]}

    def searched(asked: DataFrame, some: range) -> DataFrame:
        """Pairs that the given tables find; ``asked`` has the floor of each query."""
        schema = "tab int, block bigint, id bigint, floor double, buckets array<bigint>, v binary"
        sizes = hashed(points, some, "tab int, block bigint, n bigint", 1, block_sizes).groupBy("tab", "block").agg(F.sum("n").alias("n"))
        cuts = F.broadcast(sizes.select("tab", "block", F.ceil(F.col("n") / BLOCK_ROWS).alias("cuts")))  # one row for many vectors

        def dealt(n) -> Column:
            return F.pmod(F.xxhash64("id"), n)

        def everywhere(n) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))

        mine = hashed(points, some, schema, 1, placed).join(cuts, ["tab", "block"])
        mine = mine.withColumn("cut", dealt(F.col("cuts"))).withColumn("part", everywhere(F.lit(parts)))
        theirs = hashed(asked, some, schema, max(2, probes * max(1, second)), placed).join(cuts, ["tab", "block"])
        theirs = theirs.withColumn("part", dealt(F.lit(parts))).withColumn("cut", everywhere(F.col("cuts")))
        names = ["tab", "block", "cut", "part", "id", "floor", "buckets", "v"]
        both = mine.select(*names, F.lit(False).alias("asks")).unionByName(theirs.select(*names, F.lit(True).alias("asks")))
        return both.groupBy("tab", "block", "cut", "part").applyInArrow(search, "query_id bigint, id bigint, score double")

    def search(group: pa.Table) -> pa.Table:
        ids, asks, floor = (np.asarray(group.column(c)) for c in ("id", "asks", "floor"))
        data = np.frombuffer(b"".join(group.column("v").to_pylist())).reshape(len(ids), -1)
        lists = group.column("buckets")
        row, bucket = np.repeat(np.arange(len(ids)), np.asarray(pc.list_value_length(lists))), np.asarray(pc.list_flatten(lists))
        order = np.argsort(bucket, kind="stable")
        found = [[np.zeros(0, int), np.zeros(0, int), np.zeros(0)]]
        for rows in np.split(row[order], np.flatnonzero(np.diff(bucket[order])) + 1):
            q, p = rows[asks[rows]], rows[~asks[rows]]
            if len(q) and len(p):
                own, near, score = _rank(ids[p], data[p], ids[q], data[q], k, floor[q])
                found.append([q[own], near, score])
        own, near, score = _best([np.concatenate(c) for c in zip(*found)], k)  # a query may meet several buckets of the block
        return _pairs([ids[own], near, score])

    def saved(df: DataFrame, name: str) -> DataFrame:
        return vectors.sparkSession.read.parquet(write_table(df, "vector_search", name))

    first = saved(_ranked(searched(asked.withColumn("floor", F.lit(float("-inf"))), range(1)), k), "first")
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    floored = asked.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    found = first.drop("rank").unionByName(searched(floored, range(1, tables)))
    result = saved(_ranked(found, k), "found")
    full = result.where(F.col("rank") == k).select("query_id")
    short = asked.join(full, F.col("id") == F.col("query_id"), "left_anti")
    if n_short := short.count():
        exact = _ranked(_compare_all(points, facts.n, short, n_short, k), k)
        result = result.join(full, "query_id", "left_semi").unionByName(exact)
    return result.withColumnRenamed("id", id_col)
