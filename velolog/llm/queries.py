"""The corpus jobs as functions of ``(spark, data_dir)`` over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velolog.llm import (
    bpe,
    divergence,
    html_text,
    language,
    leaks,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeats,
    sharding,
)
from velolog.llm.storage import read_corpus


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words a mixture of all sources takes from each document."""
    return mixing.mixture_report(read_corpus(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_corpus(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in 40 shards of near-equal size."""
    return sharding.shard_documents(read_corpus(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predict_languages(read_corpus(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge(read_corpus(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's encoded and decoded text."""
    return bpe.encode_documents(read_corpus(spark, data_dir, "documents"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or granted in each document."""
    return licences.scan(read_corpus(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return neighbours.nearest_embeddings(read_corpus(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return near_duplicates.near_duplicates(read_corpus(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing long repeated strings takes from each document."""
    return repeats.repeat_report(read_corpus(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items in each document."""
    return leaks.leak_report(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each."""
    return divergence.divergences(read_corpus(spark, data_dir, "documents"))
