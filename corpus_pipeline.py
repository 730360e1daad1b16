"""A training corpus from raw documents: every stage takes the documents that the one before it kept.

``run(spark, data_dir)`` applies STAGES to ``documents``. Each stage is a function of (spark, docs,
data_dir); its result is written to the shared work folder and read again, so a lost executor never
repeats earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.llm import bpe, decontaminate, linededup, neardup, toxicity
from galeforce.llm.jobs import TOXIC, TOXICITY_CHAIN, table, tokenizer_file
from galeforce.session import work_path


def row_key() -> Column:
    """What tells documents apart: an id can be missing, or shared by different texts."""
    return F.xxhash64("doc_id", "text")


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` for an operator that decides about rows, with the key of each row as its doc_id."""
    return docs.select(row_key().alias("doc_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is a doc_id of ``rejected``."""
    gone = rejected.select(F.col("doc_id").alias("key")).distinct()
    return docs.join(gone, row_key() == F.col("key"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't call toxic."""
    chain = toxicity.fit(docs, table(spark, data_dir, "labels"), TOXICITY_CHAIN)
    scored = toxicity.score(docs, chain, TOXICITY_CHAIN, keep=docs.columns)
    return scored.where(F.col("p_toxic") < TOXIC).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without any text go."""
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    found = linededup.drop_repeated_lines(docs, [*others, "n_chars"])
    found = found.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return found.withColumn("n_chars", length.cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id. Repeated rows are copies too."""
    ids = docs.select(row_key().alias("key"), F.col("doc_id").alias("id"))
    found = neardup.near_duplicates(keyed(docs)).select(F.col("doc_id").alias("key"), "component_id").distinct()
    groups = found.join(ids, "key").groupBy("component_id").agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    copies = found.join(groups.where("n > 1"), "component_id").where(F.col("key") != F.col("first.key"))
    left = without(docs, copies.select(F.col("key").alias("doc_id")))
    return left.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = decontaminate.find_items(keyed(docs), table(spark, data_dir, "benchmark"))
    return without(docs, found.where(decontaminate.contaminated()))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, token ids and the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    return bpe.decode(bpe.encode(docs, path), path)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the cleaned corpus."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
