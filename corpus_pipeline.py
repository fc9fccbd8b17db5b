"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack, stage by stage.

Each stage takes `(spark, docs, folder)`, works on everything its predecessor kept, and returns
a DataFrame that is written as Parquet before the next stage reads it. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.decontamination import contaminated_pairs
from tickframe.llm.jobs import default_tokenizer
from tickframe.llm.near_dedup import near_duplicate_groups
from tickframe.llm.packing import pack_documents
from tickframe.llm.staging import joinable, staged
from tickframe.llm.substring_dedup import remove_repeated_passages
from tickframe.llm.toxicity import fit_toxicity_model, score_toxicity
from tickframe.sources.tables import read_table

TOXIC_SCORE = 0.7
#: Similarity in percent from which documents count as near copies.
COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not reject."""
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels"))
    # Only ids leave the model's tasks; with the text's hash, rows without an id are told apart.
    scored = score_toxicity(docs, model, "doc_id", F.xxhash64("text").alias("print"))
    toxic = joinable(scored.where(F.col("score") >= TOXIC_SCORE).select(F.col("doc_id").alias("toxic_id"), F.col("print").alias("toxic_print")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("toxic_id")) & (F.xxhash64("text") == F.col("toxic_print"))
    return docs.join(toxic, same, "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; rows that share an id stay or go together."""
    judged = near_duplicate_groups(docs, COPY_PERCENT).where("doc_id is not null").groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    copies = joinable(judged.where("not kept").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that an earlier one holds; ones left empty go."""
    # Columns of the table that are named like the operator's own step aside.
    aside = {c: f"own_{c}" for c in ("n_words", "n_removed") if c in docs.columns}
    cleaned = remove_repeated_passages(docs.withColumnsRenamed(aside)).where("n_removed = 0 or n_removed < n_words")
    cleaned = cleaned.drop("n_words", "n_removed").withColumnsRenamed({own: c for c, own in aside.items()}).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = joinable(contaminated_pairs(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents in token sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs
