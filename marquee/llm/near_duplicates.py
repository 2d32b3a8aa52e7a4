"""Links between texts whose sets of word n-grams are similar by Jaccard.

Every text becomes a point: its n-grams are hashed into groups, and the sizes
of the groups are the coordinates. The sum of the smaller coordinates of two
points bounds their overlap, so an R-tree over the points finds the pairs that
may be similar, and only those are compared exactly.

An R-tree of a whole corpus would not stay on one machine. Texts are therefore
brought together first by groups of equal content: sets that are similar differ
in at most ``d`` n-grams, so of ``d + 1`` groups at least one is the same in
both. No link is lost by this, and equal sets are treated as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.llm.batches import BoundedCache, map_columns
from marquee.llm.components import connected_components
from marquee.sources.tables import write_table

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(0x9E3779B97F4A7C15))
_SHIFT = np.uint64(33)

#: Texts that an R-tree holds at most; larger sets of candidates are cut into blocks.
TREE_ROWS = 4000

#: Entries of a node of the R-tree.
NODE_ROWS = 32


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * _MIX[0]
    x = (x ^ (x >> _SHIFT)) * _MIX[1]
    return x ^ (x >> _SHIFT)


class Shingler:
    """Sorted distinct 64-bit hashes of the n-grams of a text's words.

    Words are parted by blanks and ASCII control spaces; only A-Z is folded. A
    text of fewer words than ``width`` has its whole sequence as one n-gram.
    """

    def __init__(self, width: int):
        self.width, self.words = width, BoundedCache(xxhash.xxh64_intdigest)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        self.words.trim()
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        count = len(words) - width + 1 if words else 0
        mixed = np.full(count, width, dtype=np.uint64)
        for i in range(width):
            mixed = mixed * _MIX[2] + hashes[i : i + count]
        return np.unique(_mix(mixed))


class Similarity:
    """The condition ``100 * overlap >= percent * union`` and what follows from it."""

    def __init__(self, percent: int):
        self.percent = percent
        self.floors = [1]  # sizes are cut into bands; similar sets lie in one band or in two neighbouring ones
        while self.floors[-1] < 1 << 40:
            self.floors.append(max(self.floors[-1] + 1, -(-self.floors[-1] * 100 // percent)))

    def holds(self, overlap, size_a, size_b):
        return (100 + self.percent) * overlap >= self.percent * (size_a + size_b)

    def content_keys(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of groups of the set, one of which at least is shared with every similar, different set.

        The groups are equal ranges of the hash space. An empty group is a poor
        key that many sets share. There are more groups than needed, so that
        even without its empty groups a set keeps one in common; a set with
        more empty groups than that gives them too.
        """
        band = int(np.searchsorted(self.floors, len(grams), side="right")) - 1
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(grams ^ _MIX[0]))])
        keys = [np.zeros(0, np.uint64)]
        for smaller in (band - 1, band):  # the band of the smaller set of a pair
            largest = self.floors[smaller + 1] - 1 if smaller >= 0 else 0
            differing = largest * (100 - self.percent) // self.percent
            if differing:
                spare = int(2 * differing * np.exp(-self.floors[smaller] / (differing + 1))) + 3
                groups = differing + 1 + spare
                inner = (np.arange(1, groups) * (2.0**64 / groups)).astype(np.uint64)
                ends = np.concatenate([[0], np.searchsorted(grams, inner), [len(grams)]])
                content = total[ends[1:]] - total[ends[:-1]]
                own = _mix(content + _mix(np.arange(groups, dtype=np.uint64) * _MIX[2] + np.uint64(smaller)))
                filled = ends[1:] > ends[:-1]
                keys.append(own[filled] if groups - filled.sum() <= spare else own)
        return np.concatenate(keys)


def group_counts(grams: np.ndarray) -> np.ndarray:
    """The point of a set: how many of its hashes lie in each of 16 to 4096 equal ranges, four in each on average."""
    bits = int(np.clip(np.ceil(np.log2(max(len(grams), 1) / 4)), 4, 12))
    return np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype("<u4")


def _coarser(point: np.ndarray, width: int) -> np.ndarray:
    return point.reshape(width, -1).sum(axis=1)


class CountTree:
    """A packed R-tree over points of counts, asked for those that may be similar to a given one."""

    def __init__(self, points: np.ndarray, similar: Similarity):
        self.similar, sizes = similar, points.sum(axis=1)
        self.order = np.lexsort((points.argmax(axis=1), sizes))
        self.levels = [(points[self.order], sizes[self.order])]  # upper corner and least size of each entry
        while len(self.levels[-1][0]) > NODE_ROWS:
            upper, least = self.levels[-1]
            starts = np.arange(0, len(upper), NODE_ROWS)
            self.levels.append((np.maximum.reduceat(upper, starts), np.minimum.reduceat(least, starts)))

    def search(self, point: np.ndarray) -> np.ndarray:
        """Places of the points whose overlap with ``point``, bounded by the smaller counts, may suffice."""
        size, found = point.sum(), np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            upper, least = self.levels[depth]
            found = found[self.similar.holds(np.minimum(upper[found], point).sum(axis=1), least[found], size)]
            if depth:
                found = (found[:, None] * NODE_ROWS + np.arange(NODE_ROWS)).ravel()
                found = found[found < len(self.levels[depth - 1][0])]
        return self.order[found]


def _set_id(grams: np.ndarray) -> int:
    """A 64-bit name of a set of hashes; among 10**9 different sets, two share one with probability 0.03."""
    return int(_mix(_mix(grams ^ _MIX[1]).sum(keepdims=True) + np.uint64(len(grams))).astype(np.int64)[0])


def _profiles(docs: DataFrame, width: int, similar: Similarity) -> DataFrame:
    """Per text: size and name of its set and, where the task has not had the set yet, its keys."""

    def make():
        shingles, seen = Shingler(width), set()

        def apply(batch):
            out: dict = {"id": batch.column("id"), "n": [], "set_id": [], "keys": []}
            for text in batch.column("text"):
                grams = shingles(text.as_py())
                name = _set_id(grams) if len(grams) else None
                out["n"].append(len(grams))
                out["set_id"].append(name)
                out["keys"].append(None if name is None or name in seen else similar.content_keys(grams).astype(np.int64))
                if len(seen) < 1_000_000:
                    seen.add(name)
            return out

        return apply

    return map_columns(docs, make, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, set_id bigint, keys array<bigint>")


def _stars(keyed: DataFrame) -> DataFrame:
    """Rows (hub, set_id): the sets that share a key, each with the least of them.

    Rows come sorted by key and are streamed, so a key of any number of sets takes no memory.
    """
    schema = "hub bigint, set_id bigint"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_hub = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, sets = (np.asarray(batch.column(c)) for c in ("key", "set_id"))
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            hubs = sets[starts].copy()
            if keys[0] == last_key:
                hubs[0] = last_hub
            last_key, last_hub = keys[-1], hubs[-1]
            hub = np.repeat(hubs, np.diff(starts, append=len(keys)))
            pairs = np.unique(np.stack([hub, sets])[:, hub != sets], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], schema=arrow)

    return keyed.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(run, schema).distinct()


def _overlap_may_suffice(p: np.ndarray, q: np.ndarray, similar: Similarity) -> bool:
    width = min(len(p), len(q))
    return bool(similar.holds(int(np.minimum(_coarser(p, width), _coarser(q, width)).sum()), int(p.sum()), int(q.sum())))


def _overlap_suffices(a: np.ndarray, b: np.ndarray, similar: Similarity) -> bool:
    return bool(similar.holds(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)))


def _where_both(pairs: DataFrame, sets: DataFrame, column: str, dtype: str, test: Callable[[np.ndarray, np.ndarray], bool]) -> DataFrame:
    """The pairs (a, b) of sets whose values of a binary column pass a test."""
    values = sets.select("set_id", column)
    wide = pairs.join(values.toDF("a", "value_a"), "a").join(values.toDF("b", "value_b"), "b")

    def make():
        def apply(batch):
            both = zip(batch.column("value_a"), batch.column("value_b"))
            kept = [test(*(np.frombuffer(x.as_buffer(), dtype) for x in pair)) for pair in both]
            return {"a": batch.column("a"), "b": batch.column("b"), "kept": kept}

        return apply

    return map_columns(wide, make, "a bigint, b bigint, kept boolean").where("kept").select("a", "b")


def _links_across(members: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """Links (a, b) within the stars between sets that no link connects yet.

    ``members`` has hub, set_id, component and the hub's component; the hubs
    themselves are no members, since each was compared with all of its star.
    Only sets outside the hub's component ask; the others are only found. Of the
    pairs that the R-tree leaves over, those are compared whose sets are still
    apart, so a star gives fewer links than it has sets, however many are similar.
    Stars are cut into blocks, both those who ask and those who are found, and
    the hashes are fetched last, for the sets of stars that need a search.
    """
    asks = F.expr("component <> hub_component")
    size = members.groupBy("hub").agg(
        F.ceil(F.count(F.lit(1)) / TREE_ROWS).alias("cuts"), F.ceil(F.count_if(asks) / TREE_ROWS).alias("parts"), F.min("component").alias("x"), F.max("component").alias("y")
    )
    rows = members.join(size.where("x <> y").select("hub", "cuts", "parts"), "hub")
    names = ["hub", "cut", "part", "set_id", "component", "asks", "held"]

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), blocks)

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))

    # In a star of one block, those who ask are held as well; they are marked instead of copied.
    held = rows.withColumn("cut", own("cuts")).withColumn("part", every("parts")).withColumn("asks", asks & (F.col("cuts") == 1))
    asking = rows.where(asks & (F.col("cuts") > 1)).withColumn("part", own("parts")).withColumn("cut", every("cuts")).withColumn("asks", F.lit(True))
    placed = held.withColumn("held", F.lit(True)).select(names).unionByName(asking.withColumn("held", F.lit(False)).select(names))

    def search(group: pa.Table) -> pa.Table:
        ids, label, asks, held = (np.asarray(group.column(c)) for c in ("set_id", "component", "asks", "held"))
        grams = [np.frombuffer(g, np.uint64) for g in group.column("grams").to_pylist()]
        points = [group_counts(g) for g in grams]
        width = min(map(len, points))
        points = np.stack([_coarser(p, width) for p in points]).astype(np.int64)
        vocabulary, codes = np.unique(np.concatenate(grams), return_inverse=True)
        codes = np.split(codes, np.cumsum([len(g) for g in grams])[:-1])
        held, links, label = np.flatnonzero(held), [], label.copy()
        tree = CountTree(points[held], similar) if len(held) else None
        present = np.zeros(len(vocabulary), dtype=bool)
        for i in np.flatnonzero(asks) if tree else ():
            present[codes[i]] = True
            for j in held[tree.search(points[i])]:
                if label[i] != label[j] and similar.holds(int(np.count_nonzero(present[codes[j]])), len(codes[i]), len(codes[j])):
                    links.append((int(ids[i]), int(ids[j])))
                    label[label == label[j]] = label[i]
            present[codes[i]] = False
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return placed.join(sets.select("set_id", "grams"), "set_id").groupBy("hub", "cut", "part").applyInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked, directly or through others.

    Two texts are linked if their sets of ``width``-word n-grams have at least
    ``percent`` % of their union in common. Texts without words are linked with
    nothing. Returns per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links reach from it, its own
    included. Rows with a null id link with nothing and have a null component;
    rows that repeat an id belong to the groups of their own texts. Other
    columns of ``docs`` are ignored.
    """
    spark, similar = docs.sparkSession, Similarity(percent)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def saved(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, "near_duplicates", name))

    profiles = saved(_profiles(texts, width, similar), "profiles")
    stars = saved(_stars(profiles.where("keys is not null").select(F.explode("keys").alias("key"), "set_id")), "stars")

    # The hashes are made anew for the sets that have a candidate, one text for each.
    candidates = stars.select("set_id").unionByName(stars.select(F.col("hub").alias("set_id"))).distinct()
    first = profiles.select("id", "set_id").join(candidates, "set_id").groupBy("set_id").agg(F.min("id").alias("id"))

    def make():
        shingles = Shingler(width)

        def apply(batch):
            grams = [shingles(t.as_py()) for t in batch.column("text")]
            right = [len(g) > 0 and _set_id(g) == s for g, s in zip(grams, batch.column("set_id").to_pylist())]
            return {"set_id": batch.column("set_id"), "right": right, "grams": [g.tobytes() for g in grams], "point": [group_counts(g).tobytes() for g in grams]}

        return apply

    sets = map_columns(texts.join(first, "id"), make, "set_id bigint, right boolean, grams binary, point binary")
    sets = saved(sets.where("right").dropDuplicates(["set_id"]), "sets")

    # Points are far smaller than sets and rule out most pairs; only for the others are the hashes moved.
    pairs = stars.select(F.col("hub").alias("a"), F.col("set_id").alias("b"))
    close = saved(_where_both(pairs, sets, "point", "<u4", lambda p, q: _overlap_may_suffice(p, q, similar)), "close")
    compared = sets.join(close.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id", "left_semi")
    links = saved(_where_both(close, compared, "grams", "<u8", lambda a, b: _overlap_suffices(a, b, similar)), "links")
    joined = connected_components(links)

    def component(df: DataFrame, node: str, name: str) -> DataFrame:
        """Add the component of the set in column ``node``: the set itself if it has no link."""
        found = df.join(joined.toDF(node, "_component"), node, "left")
        return found.withColumn(name, F.coalesce("_component", node)).drop("_component")

    members = component(component(stars, "set_id", "component"), "hub", "hub_component")
    joined = connected_components(links.unionByName(_links_across(members, sets, similar)))

    ids = component(profiles.where("id is not null and set_id is not null").groupBy("set_id").agg(F.min("id").alias("least")), "set_id", "component")
    least = ids.join(joined.select(F.col("component")).distinct(), "component").groupBy("component").agg(F.min("least").alias("over_all"))
    named = ids.join(least, "component", "left").select("set_id", F.coalesce("over_all", "least").alias("component_id"))
    return profiles.select("id", "n", "set_id").join(named, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )
