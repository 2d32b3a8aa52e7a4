"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and is written as Parquet before
the next begins, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, jobs, language, near_duplicates, packing, toxicity
from marquee.sources.tables import read_table, write_table

#: A document stays if its best language is at least this probable.
MIN_LANGUAGE_SCORE = 0.5


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Every row as its own id, so that a decision on a text needs no join to take effect."""
    return docs.select(F.struct("*").alias("row"), "text")


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those of no clear language."""
    found = language.identify_language(_whole_rows(docs), language.train_language_model(docs), id_col="row")
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def toxicity_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    known = toxicity.sample_labelled(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(_whole_rows(docs), toxicity.train_toxicity_model(known), id_col="row").where("score < 0.5").select("row.*")


def exact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of similar texts: five-word n-grams, similarity 0.8 or more.

    Equal texts are gone by now, so the id and a hash of the text tell all rows
    apart, also those that repeat an id or have none.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates.near_duplicates(docs.select(key.alias("key"), "text"), id_col="key")
    dropped = groups.where("key <> component_id").select("key.*").toDF("dropped_id", "dropped_hash")
    same = docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (F.xxhash64(docs["text"]) == dropped["dropped_hash"])
    return docs.join(dropped, same, "left_anti")


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of 2048."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language", language_stage),
    ("toxicity", toxicity_stage),
    ("exact duplicates", exact_stage),
    ("near duplicates", near_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_table(stage(spark, docs, sf_dir), "corpus", name.replace(" ", "_")))
    return docs
