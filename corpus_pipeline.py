"""From raw documents to packed training sequences: quality, exact and near duplicates, source mix, packing.

Every stage takes ``(spark, docs, tables_dir)`` and works on what its predecessor kept, reread from Parquet. All but
the last return the columns of ``docs``. Rows without an id are dropped by the first stage; of rows that repeat an
id, the duplicate stages keep one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import written
from starloom.llm.exact_dedup import exact_duplicates
from starloom.llm.mixing import mixed_documents
from starloom.llm.ngram_join import similar_documents
from starloom.llm.packing import pack_documents
from starloom.llm.quality import score_quality


def keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is among ``ids``."""
    return docs.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi").select(*docs.columns)


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep(docs, score_quality(docs).where("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep(docs, exact_duplicates(docs).where("kept")).dropDuplicates(["doc_id"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group connected by texts that share at least 80 % of their five-word runs."""
    found = similar_documents(docs, percent=80, words=5)
    return keep(docs, found.where("doc_id = component_id")).dropDuplicates(["doc_id"])


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources in their target shares; documents of scarce sources come up to twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all pieces of the tokenised documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_junk),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
