"""The operators applied to a folder of tables.

Each job takes the session and the folder, and returns its full result. The
tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding). Tokenizer files are read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_bpe, collocations, exact_dedup, fill_middle, language, line_dedup, near_duplicates, packing, repeated_spans, toxicity, vector_search
from marquee.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file; local folders are made explicit for Spark."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path if "://" in path else f"file://{path}"


def lines_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Texts without the lines that ten or more different texts on ten or more sources share."""
    return line_dedup.remove_boilerplate_lines(read_table(spark, root, "documents"))


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays, the one of largest id."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"), keep="largest")


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return byte_bpe.encode_texts(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_ids=False)


def toxic_texts(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs, held_out = read_table(spark, root, "documents"), language.fold("doc_id", 5) == 0
    known = toxicity.sample_labelled(docs, read_table(spark, root, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(known))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, held_out = read_table(spark, root, "documents"), language.fold("doc_id", 4) == 2
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 2048."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def neighbours_of_sample(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = read_table(spark, root, "embeddings")
    found = vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
    return found.select("query_id", "rank", "vec_id", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams with another of the group."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), width=4, percent=85)


def rearranged_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text restored from that."""
    return fill_middle.fill_in_middle_digests(read_table(spark, root, "documents"))


def phrases_of_languages(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, among those that occur 30 times or more."""
    return collocations.collocations(read_table(spark, root, "documents"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere too."""
    found = repeated_spans.remove_repeated_spans(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
