"""Readers and writers for tables: Parquet, CSV, keyed JSON documents, assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import new_output_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, drop_index: str | None = None) -> DataFrame:
    """Headered UTF-8 CSV with a declared schema; drops a saved index column if named."""
    df = spark.read.csv(path, header=True, schema=schema, escape='"', encoding="UTF-8")
    return df.drop(drop_index) if drop_index else df


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> str:
    """Headered CSV without an index column."""
    df.write.mode("errorifexists").csv(path, header=True, quoteAll=quote_all, escape='"')
    return path


def write_table(df: DataFrame, job: str, name: str) -> str:
    """Write a result as Parquet under a fresh folder of the shared work folder."""
    path = f"{new_output_dir(df.sparkSession, job)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def shard_count(rows: int, per_shard: int = 50_000) -> int:
    """Number of shards so that each holds at most about ``per_shard`` records."""
    return max(1, -(-rows // per_shard))


def write_keyed_json(df: DataFrame, key: str, path: str, shards: int) -> str:
    """Write rows as JSON documents, one object per shard mapping key to record.

    Rows are hash-sharded on the key, so each key lands in exactly one shard
    and each shard's object is built by one task from that shard's rows only.
    Nulls are written as JSON null and dates as ISO text.
    """
    others = [c for c in df.columns if c != key]
    rec = F.to_json(F.struct(*[F.col(c) for c in others]), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    entries = df.select(
        F.pmod(F.xxhash64(F.col(key)), F.lit(shards)).alias("shard"),
        F.col(key).cast("string").alias("k"),
        rec.alias("r"),
    )
    grouped = entries.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("k", "r"))).alias("e"))
    # Build "key": record pairs: to_json of a one-element array gives a quoted, escaped key.
    docs = grouped.select(
        "shard",
        F.concat(
            F.lit("{"),
            F.array_join(
                F.transform(
                    "e",
                    lambda x: F.concat(
                        F.regexp_replace(F.to_json(F.array(x["k"])), r"^\[|\]$", ""), F.lit(":"), x["r"]
                    ),
                ),
                ",",
            ),
            F.lit("}"),
        ).alias("value"),
    )
    docs.repartition("shard").write.mode("errorifexists").partitionBy("shard").text(path)
    return path


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read keyed JSON documents back as rows of (key, record JSON text).

    Each file is one object; files are parsed in parallel and exploded.
    """
    raw = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
    m = F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType()))
    return raw.select(F.explode(m).alias("key", "record"))


def scan_assets(spark: SparkSession, path: str, glob: str = "*.jpg") -> DataFrame:
    """List binary asset files (path, modificationTime, length, content); Spark leaves out empty ones."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)


def asset_file_key(path_col: str = "path", ext: str = ".jpg"):
    """File name without the folder and without only its final extension."""
    import re

    name = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    return F.regexp_replace(name, re.escape(ext) + "$", "")
