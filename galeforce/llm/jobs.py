"""The operators applied to the standard tables: each job takes (spark, data_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.llm import alignment, bpe, decontaminate, langid, licenses, linededup, neardup, personal, secrets, tokenstore, topk, toxicity
from galeforce.session import work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare tokenizations."""
    path = tokenizer_file("word_bpe_49k.json")
    tokens = bpe.decode(bpe.encode(table(spark, data_dir, "documents"), path), path)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and report, from the files, where each document lies."""
    folder = work_path(spark, "token_files", uuid.uuid4().hex)
    path = tokenizer_file("byte_bpe_50k.json")
    tokenstore.write_token_files(table(spark, data_dir, "documents"), path, folder, end_id=0)
    return tokenstore.read_token_files(spark, folder).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets, so they can be masked."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.listing(base), 256).alias("base_sha256"),
        secrets.listing(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, to keep test questions out of training data."""
    found = decontaminate.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and the one of each group to keep."""
    found = neardup.near_duplicates(table(spark, data_dir, "documents"), size=2, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings most similar to every fiftieth one, by inner product of whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = table(spark, data_dir, "embeddings").where(sound).select("vec_id", whole.alias("vector"))
    return topk.top_products(vectors, "vec_id % 50 = 0", 5).withColumn("score", F.col("score").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    found = langid.identify(docs, langid.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


# Quality comes first: what it says about a text helps to judge the tone.
TOXICITY_CHAIN = ["quality", "toxic"]
TOXIC = 0.4


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents."""
    docs = table(spark, data_dir, "documents")
    chain = toxicity.fit(docs, table(spark, data_dir, "labels"), TOXICITY_CHAIN)
    return toxicity.score(docs, chain, TOXICITY_CHAIN).withColumn("toxic", F.col("p_toxic") >= TOXIC)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, to sort out texts whose terms forbid their use."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document, or an earlier line, already has."""
    return linededup.drop_repeated_lines(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or words that give it away, so it can be sanitised."""
    found = personal.find_personal_data(table(spark, data_dir, "documents"))
    base = F.filter("findings", lambda f: f["kind"] < 4)
    return found.select(
        "doc_id",
        *(personal.count_of(F.col("findings"), kind).alias(f"n_{name}") for kind, name in enumerate(personal.KINDS[:4])),
        F.sha2(personal.listing(base), 256).alias("base_sha256"),
        personal.listing(F.col("findings")).alias("spans"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, to carry token weights from one to the other."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = alignment.align(table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), *alignment.NUMBERS, digest.alias("groups_sha256"))
