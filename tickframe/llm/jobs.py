"""Corpus jobs over a data folder: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.decontamination import contaminated_pairs
from tickframe.llm.language_id import fit_language_model, identify_language
from tickframe.llm.language_model import score_texts
from tickframe.llm.licences import fit_licence_model, licence_notices
from tickframe.llm.line_rules import clean_lines
from tickframe.llm.near_dedup import near_duplicate_groups
from tickframe.llm.packing import pack_documents
from tickframe.llm.quality_classifier import fit_quality_model, score_quality
from tickframe.llm.substring_dedup import remove_repeated_passages
from tickframe.llm.toxicity import fit_toxicity_model, score_toxicity
from tickframe.llm.web_archives import ID_PREFIX, read_archives, resolve_copies, write_archives
from tickframe.sources.tables import read_table
from tickframe.workspace import run_folder

_SPACES = r"[\x20\x09-\x0D]+"


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """A stable fold number per document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _words_digest(text: Column) -> Column:
    """SHA-256 of the words joined by one space; of nothing for a null text."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " ")), 256)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, how many lie in passages of an earlier document, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", _words_digest(F.col("text")).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in token sequences of 1024, with a checksum of each piece's ids."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer()).drop("token_ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the size of its shingle set and its group of near copies."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score per document, learned from two of three folds of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), _fold(3) == 1
    model = fit_toxicity_model(docs.where(~held_out), read_table(spark, folder, "labels"))
    scored = score_toxicity(docs, model, "doc_id", held_out.alias("held_out"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_matches")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, learned from four of five folds."""
    docs, held_out = read_table(spark, folder, "documents"), _fold(5) == 0
    return identify_language(docs, fit_language_model(docs.where(~held_out)), "doc_id", held_out.alias("held_out"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per document, learned from four of five folds of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), _fold(5) == 0
    model = fit_quality_model(docs.where(~held_out), read_table(spark, folder, "labels"))
    scored = score_quality(docs, model, "doc_id", held_out.alias("held_out"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability per document under a model of nine of ten folds."""
    held_out = _fold(10) == 0
    return score_texts(read_table(spark, folder, "documents"), held_out, "doc_id", held_out.alias("held_out"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    return contaminated_pairs(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of its text and whether line-first cleaning keeps it."""
    return clean_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents, one row per line and family."""
    docs = read_table(spark, folder, "documents")
    return licence_notices(docs, fit_licence_model(docs))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, equal ones once, and list what the archives hold of each page."""
    target = run_folder(spark, "page_archives")
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    write_archives(resolve_copies(pages), target)

    def page(name: str) -> Column:
        return F.substr(F.col(name), F.lit(len(ID_PREFIX) + 1)).try_cast("long")

    return read_archives(spark, target).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri")
