"""Turn a table of documents into packed training sequences.

Five stages, each working on all that the one before it kept: drop documents
that fail the quality rules, keep one document of each near-duplicate group,
replace personal data, mix the sources to their target weights, and pack the
texts' token ids into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotmix.llm.corpus import staged
from spotmix.llm.mixing import mixed_documents
from spotmix.llm.near_documents import without_near_duplicates
from spotmix.llm.packing import pack_documents
from spotmix.llm.personal import fit_personal, redacted
from spotmix.llm.quality import fit_quality, good_documents


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules, with a line model fitted on the
    labelled ones."""
    return good_documents(docs, fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs, percent=80)


def personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    clean = redacted(docs, fit_personal(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixed_documents(docs, weights=(5, 2, 1), share=1.5, max_epochs=2.0)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 token ids."""
    return pack_documents(docs, size=1024, end_id=0)


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``<tables>/documents.parquet``; each stage's result is
    written to the shared folder and read back by the next one."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
