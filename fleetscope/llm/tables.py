"""Readers of the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.tables import table_path


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, tables_dir, name))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return read_corpus_table(spark, tables_dir, "documents")


def text_id(docs: DataFrame) -> Column:
    """``doc_id`` together with a hash of the text, for ids that are missing or stand for several texts.

    It is never null, so it equals itself in joins, and sorts by ``doc_id`` first.
    """
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
