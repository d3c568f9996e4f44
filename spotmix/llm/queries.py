"""Runnable jobs of the corpus operators: functions of (spark, tables_folder)
that apply an operator to its whole table and return one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group near-copies of documents: at least 85% of five-word shingles shared."""
    from spotmix.llm.near_documents import near_duplicates

    return near_duplicates(read(spark, root, "documents"), percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link embeddings of one label at cosine 0.93 or more and group them."""
    from spotmix.llm.near_vectors import near_vectors

    return near_vectors(read(spark, root, "embeddings"), cosine=0.93).select(
        F.col("id").alias("vec_id"), "n_links", "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as ORC files and summarise them as read back."""
    from spotmix.llm.token_files import read_token_files, token_summary, write_token_files
    from spotmix.session import shared_dir

    path = shared_dir(spark, "token-files")
    write_token_files(read(spark, root, "documents"), path, end_id=1)
    return token_summary(read_token_files(spark, path))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents' token ids into training sequences of 1024."""
    from spotmix.llm.packing import pack_documents

    return pack_documents(read(spark, root, "documents"), size=1024, end_id=0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of all documents and whether each is kept."""
    from spotmix.llm.quality import fit_quality, quality_rules

    docs = read(spark, root, "documents")
    return quality_rules(docs, fit_quality(docs, read(spark, root, "labels"))).withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in all documents."""
    from spotmix.llm.personal import find_personal_data, fit_personal

    docs = read(spark, root, "documents")
    return find_personal_data(docs, fit_personal(docs)).withColumnRenamed("id", "doc_id")


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    from spotmix.llm.page_text import extract_text

    return extract_text(read(spark, root, "pages").select("page_id", "url", "html"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all documents under a model that has not seen a seventh of them."""
    from spotmix.llm.language_model import score_texts

    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(read(spark, root, "documents"), training).withColumnRenamed("id", "doc_id")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence families stated in all documents."""
    from spotmix.llm.licenses import find_licenses

    return find_licenses(read(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix the documents' sources to target weights: words taken of each document."""
    from spotmix.llm.mixing import mix_sources

    mixed = mix_sources(read(spark, root, "documents"), weights=(5, 2, 1), share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "_mix.size", "_mix.source_size", "_mix.target",
                        (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"),
                        "source", F.col("_mix.copies").alias("copies"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    from spotmix.llm.exact_duplicates import exact_duplicates as groups

    return groups(read(spark, root, "documents")).withColumnRenamed("id", "doc_id")
