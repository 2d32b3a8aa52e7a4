"""Structured Streaming jobs over fetches arriving as files.

Each job keeps an exact running aggregate per key in Spark's state store and
runs in update mode: every micro-batch emits the keys whose aggregate changed.
``foreachBatch`` writes those rows into a folder named after the batch id,
overwriting it, so a batch replayed after a restart replaces its own output
instead of adding to it. The current answer is, per key, the row of the
latest batch. Together with the checkpoint (source offsets and state) this
gives exactly-once results: restarting never counts a row twice, and the
aggregates do not depend on arrival order or on how files are split into
batches.

Paths are arguments: ``source`` is a Parquet file or folder (new files in a
folder are picked up), ``out_dir`` holds ``checkpoint/`` and ``updates/``.
Running a job again on the same ``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def _stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over ``source``: a folder of Parquet files, or one file (watched in its folder by name)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(path):
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def run_update_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    aggregate: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run ``aggregate`` over everything available in ``source``, then stop (resumable).

    ``derive`` turns the changed rows of a batch into those that are written.
    It must use them once only, since every use would update the state again.
    """
    updates = f"{out_dir.rstrip('/')}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = derive(batch) if derive else batch
        rows.write.mode("overwrite").parquet(f"{updates}/{BATCH_COL}={batch_id}")

    query = (
        aggregate(_stream(spark, source, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_state(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Per key, the aggregate row written by the latest batch."""
    updates = spark.read.parquet(f"{out_dir.rstrip('/')}/updates")
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return updates.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", BATCH_COL)


# --------------------------------------------------------------------------
# ledger rows, each emitted once

LEDGER_KEY = ["page_letter", "row_no"]


def earliest_copy(rows: DataFrame) -> DataFrame:
    """Per (page_letter, row_no): the copy with the earliest fetch, and the number of copies seen.

    Equal fetch times are ordered by title and gross text, so the kept copy is
    the same whatever the arrival order.
    """
    first = F.min(F.struct("fetched_at", "movie", "domestic_box_office")).alias("first")
    return rows.groupBy(*LEDGER_KEY).agg(first, F.count(F.lit(1)).alias("copies"))


def dedupe_ledger(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ledger deduplication stream and return one row per ledger identity."""
    run_update_stream(spark, source, out_dir, earliest_copy, max_files_per_trigger)
    s = current_state(spark, out_dir, LEDGER_KEY)
    return s.select(
        *LEDGER_KEY, "first.movie", "first.domestic_box_office", "first.fetched_at", F.col("copies").cast("bigint")
    )


# --------------------------------------------------------------------------
# keyword counts per fetch day

KEYWORD_KEY = ["keyword", "day", "movie_id"]


def keyword_title_counts(rows: DataFrame) -> DataFrame:
    """Rows per (keyword, fetch day, title); keywords compared exactly."""
    return rows.select("keyword", F.to_date("fetched_at").alias("day"), "movie_id").groupBy(*KEYWORD_KEY).agg(
        F.count(F.lit(1)).alias("n")
    )


def keyword_day_counts(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the keyword counting stream; returns (keyword, day, rows, titles).

    The stream keeps exact counts per (keyword, day, title), so distinct titles
    stay exact; the roll-up to (keyword, day) is a batch aggregation whose
    partial sums are combined before the shuffle, which keeps a keyword
    carrying a large share of all rows from loading one task.
    """
    run_update_stream(spark, source, out_dir, keyword_title_counts, max_files_per_trigger)
    s = current_state(spark, out_dir, KEYWORD_KEY)
    return s.groupBy("keyword", "day").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("titles")
    )


# --------------------------------------------------------------------------
# latest detail record per title id

RECORD_COLUMNS = ["record_id", "movie", "fetched_at"]
# Parts of the target that are merged into one.
MERGED_PARTS = 4


def merge_records(parts: DataFrame) -> DataFrame:
    """Per movie_id, the record with the latest fetch (ties to the larger record_id) and the sum of ``versions``."""
    latest = F.max_by(F.struct(*RECORD_COLUMNS), F.struct("fetched_at", "record_id")).alias("latest")
    return parts.groupBy("movie_id").agg(latest, F.sum("versions").alias("versions")).select("movie_id", "latest.*", "versions")


def batches_merged(batch_id: int) -> int:
    """How many batches, itself included, a batch merges into its part of the target.

    Every ``MERGED_PARTS``-th batch merges the parts before it, every square of
    that the larger ones, and so on. A record is thus rewritten a few times in
    all, however many batches follow.
    """
    merged = 1
    while (batch_id + 1) % (merged * MERGED_PARTS) == 0:
        merged *= MERGED_PARTS
    return merged


def target_parts(last: int) -> list[int]:
    """The parts that hold the target as it is after batch ``last``, each named by its batch."""
    parts = []
    while last >= 0:
        parts.append(last)
        last -= batches_merged(last)
    return parts


def upsert_details(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge newly arrived detail fetches into the target table, then return it.

    Returns one row per movie_id: the latest record and ``versions``, the number
    of records seen. Every batch writes one part of the target, named by its
    number, from its own records and sometimes earlier parts, which never change.
    So a batch that is repeated after a failure replaces its own result, and no
    record counts twice.
    """
    target = f"{out_dir.rstrip('/')}/target"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("movie_id", *RECORD_COLUMNS, F.lit(1).cast("bigint").alias("versions"))
        earlier = [p for p in target_parts(batch_id - 1) if p > batch_id - batches_merged(batch_id)]
        if earlier:
            arrived = arrived.unionByName(batch.sparkSession.read.parquet(*[f"{target}/{BATCH_COL}={p}" for p in earlier]))
        merge_records(arrived).write.mode("overwrite").parquet(f"{target}/{BATCH_COL}={batch_id}")

    stream = _stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    stream.foreachBatch(merge_batch).trigger(availableNow=True).start().awaitTermination()
    parts = spark.read.parquet(target)
    last = parts.agg(F.max(BATCH_COL)).first()[0]
    return merge_records(parts.where(F.col(BATCH_COL).isin(target_parts(-1 if last is None else last))))
