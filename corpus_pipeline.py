"""From raw documents to token ids: filter, de-duplicate, mask secrets, mix sources, encode.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table. Every stage's result is
written to the shared work folder and read back, so that a lost executor costs at most
the stage at hand.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetscope.llm import language_id, mixing, near_duplicates, pieces, secrets
from fleetscope.llm.tables import read_documents, tokenizer_file
from fleetscope.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the labelled languages."""
    return language_id.keep_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, linked from 80% similarity on."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def masked_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Overwrite credentials in the texts with asterisks."""
    return secrets.mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice as often as those of the largest."""
    return mixing.repeat_documents(docs, max_repeats=2.0)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; ``ids`` and what they decode to."""
    return pieces.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("secrets", masked_secrets),
    ("mixture", mixed_sources),
    ("pieces", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the prepared corpus."""
    docs = read_documents(spark, tables_dir)
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
