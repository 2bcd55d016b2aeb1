"""Corpus jobs: each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.llm import (masked_lm, mixing, phrases, pieces, simhash, token_counts, toxicity, url_rules, vector_links, warc)
from flowforge.llm.digest_index import DigestIndex
from flowforge.session import run_dir
from flowforge.sources.tables import read_table

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's words are given their neighbours, under a network trained on all documents."""
    return masked_lm.score(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword piece ids of each document, and whether they decode to its exact text."""
    model = pieces.PieceModel(tokenizer_file("piece_bpe_32k.model"))
    return pieces.encode(read_table(spark, data_dir, "documents"), model)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return vector_links.near_vectors(read_table(spark, data_dir, "embeddings"), 0.93)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=4, distance=4)
    return found.withColumn("fingerprint", simhash.hexadecimal(F.col("fingerprint")))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text but for white space, from a new digest index."""
    index = DigestIndex(spark, run_dir(spark, "digest-index"))
    decided = index.add(read_table(spark, data_dir, "documents"))
    index.close()
    return decided


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from WARC archives written for all of them."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken when sources are mixed to weights 5, 2 and 1."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts of each document, and how much of it fits into 512 tokens."""
    counter = token_counts.PrefixCounter(tokenizer_file("byte_bpe_50k.json"))
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), counter, limit=512)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that occur most above chance."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), threshold=100, longest=5, top=2000)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, never teaches the toxicity model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return toxicity.train(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document from 0 to 1, and whether the model could have learnt from it."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity.toxicity(toxicity_model(spark, docs, data_dir))
    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
