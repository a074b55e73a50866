"""The corpus operators as scheduled jobs over the stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.llm import (decontamination, language_id, licenses, near_duplicates, packing, phrases, quality, ranked_search, repeated_passages,
                          resharding, secrets, token_counts, token_shards)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decontamination.find_leaks(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_id.identify_languages(_documents(spark, tables_dir))


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resharding.reshard_table(spark, f"{tables_dir}/documents.parquet")


def repeated_passage_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_passages.passage_digest(_documents(spark, tables_dir))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates.near_duplicate_digest(_documents(spark, tables_dir))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licenses.scan_licenses(_documents(spark, tables_dir))


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_shards.training_order(_documents(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(_documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_counts.count_tokens(_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packing.pack_documents(_documents(spark, tables_dir))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phrases.collocations(_documents(spark, tables_dir))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranked_search.search(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return secrets.secret_digest(_documents(spark, tables_dir))
