"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns one operator's report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.common import read_table
from starloom.llm.exact_dedup import exact_duplicates
from starloom.llm.license_scan import license_labels, scan_licenses
from starloom.llm.mixing import mix_sources
from starloom.llm.neighbours import nearest
from starloom.llm.ngram_join import similar_documents
from starloom.llm.packing import pack_documents
from starloom.llm.personal_data import count_personal_data, find_personal_data
from starloom.llm.quality import score_quality
from starloom.llm.repeated_bytes import remove_repeated_bytes
from starloom.llm.repeated_windows import remove_repeated_windows
from starloom.llm.token_alignment import align_tokenizers
from starloom.llm.toxicity import score_toxicity


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of another, and which copy stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to a mix of the sources weighted 5, 2, 1 in turn, and in which shards."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.draws")


def token_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents carry license notices, where, and how sure that is."""
    return license_labels(scan_licenses(read_table(spark, tables_dir, "documents")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of 20 words seen earlier, and what remains without them."""
    return remove_repeated_windows(read_table(spark, tables_dir, "documents")).drop("kept_text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones outside a held-out fifth."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document's text is, learned from heuristics that vote, without any labels."""
    return score_quality(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, tables_dir, "embeddings"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share at least 90 % of their three-word runs, directly or through others."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document belong to a string of 200 bytes that stands somewhere else too."""
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents")).drop("spans")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each other in each document."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds addresses, card, account, tax and phone numbers."""
    return count_personal_data(find_personal_data(read_table(spark, tables_dir, "documents")))
