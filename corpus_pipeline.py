"""From raw documents to token ids for training.

``run`` applies the stages in turn to the table ``documents``. Each stage takes
all rows the one before it kept and, but for the last, returns the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolog.llm import bpe, language, mixing, near_duplicates, repeats
from velolog.llm.storage import read_corpus, stored


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the labelled languages; fill in missing labels."""
    # Names with spaces can't clash with a column of the documents.
    found = language.identify(docs, language.learn(docs), language="found language", score="its score")
    known = (F.col("found language") != language.UNKNOWN) & (F.col("its score") >= 0.25)
    return found.filter(known).withColumn("lang", F.coalesce("lang", "found language")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out long passages that occur more than once; documents left without text go."""
    cut = repeats.remove_repeats(docs).filter(F.col("text") != "")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.vocabulary_text())
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeats", without_repeats),
    ("mixture", mixture),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
