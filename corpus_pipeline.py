"""Prepare a text corpus for training: drop toxic and duplicate documents, mix the sources, encode the texts.

Every stage takes ``(spark, docs, data_dir)``, works on all documents that the stage before it
kept, and returns a DataFrame; its result is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.llm import jobs, mixing, pieces, simhash, toxicity
from flowforge.llm.digest_index import DigestIndex
from flowforge.llm.storage import stored
from flowforge.session import run_dir
from flowforge.sources.tables import read_table

ROW = "__row_identity"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with an identity for each row that sorts by document id, so that missing and repeated ids are no trouble.

    A row of a Parquet file is known by the file and its position there; documents from elsewhere are written first.
    """
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        docs = stored(docs, "documents")
    place = docs.metadataColumn("_metadata")
    place = F.struct(place["file_path"].alias("file"), place["row_index"].alias("row"))
    return docs.withColumn(ROW, F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", place.alias("n")))


def _chosen(numbered: DataFrame, decisions: DataFrame, keep: Column) -> DataFrame:
    kept = decisions.where(keep).select(F.col("doc_id.n").alias("kept_n"))
    return numbered.alias("docs").join(kept.alias("kept"), F.col(f"docs.{ROW}.n") == F.col("kept.kept_n"),
                                       "left_semi").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones among them, scores below one half."""
    score = toxicity.toxicity(jobs.toxicity_model(spark, docs, data_dir))
    return docs.where(score("text") < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group with equal text."""
    numbered = _numbered(docs)
    index = DigestIndex(spark, run_dir(spark, "digest-index"), id_type=numbered.schema[ROW].dataType.simpleString())
    decisions = index.add(numbered, id_col=ROW)
    index.close()
    return _chosen(numbered, decisions, F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group with fingerprints within four bits."""
    numbered = _numbered(docs)
    decisions = simhash.near_duplicates(numbered, words=4, distance=4, id_col=ROW)
    return _chosen(numbered, decisions, F.col("doc_id") == F.col("component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources' words come to their target weights."""
    numbered = _numbered(docs)
    copies = (mixing.mix(numbered, id_col=ROW, draw_col="doc_id").where("copies > 0")
              .select(F.col("doc_id.n").alias("mixed_n"), F.explode(F.sequence(F.lit(1), "copies"))))
    joined = numbered.alias("docs").join(copies.alias("mix"), F.col(f"docs.{ROW}.n") == F.col("mix.mixed_n"))
    return joined.select("docs.*").drop(ROW)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    return pieces.encode(docs, pieces.PieceModel(jobs.tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
