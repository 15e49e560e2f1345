"""Turn raw documents into training tokens in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns; the last returns token ids.  ``run`` writes every
stage's result to shared storage and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.envelope import read_table
from tributary.llm import bpe, decontaminate, jobs, language, pii, simhash
from tributary.llm.common import shared_table


# Text that a task of the last stage holds at a time; the workers of the earlier stages still take memory then.
TOKEN_BLOCK_BYTES = 8_000_000


def _set_apart(docs: DataFrame) -> DataFrame:
    """The documents with a mark before every column name, so that no operator's output meets a column of theirs."""
    return docs.toDF(*[f"\0{c}" for c in docs.columns])


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[docs[f"\0{c}"].alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without letters, labelled documents or not."""
    known = language.predict(_set_apart(docs), language.fit(docs), text="\0text")
    return _restored(known.where("has_letters"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    # Documents without an id, or with a repeated one, are told apart by their text.
    key = F.struct(F.isnull("doc_id"), F.coalesce("doc_id", F.lit(0)), F.xxhash64("text")).alias("key")
    groups = simhash.near_duplicates(docs.select(key, "text"), doc_id="key")
    firsts = groups.where(F.col("key") == F.col("component_id")).select("key")
    rows = docs.select(key, F.struct("*").alias("row"))
    return rows.join(firsts, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.find_test_passages(_set_apart(docs), read_table(spark, data_dir, "benchmark"), text="\0text")
    return _restored(found.where("n_hit = 0"), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    masked = pii.mask(pii.find_spans(docs, output="\0spans"), spans="\0spans")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text they decode to."""
    return bpe.encode(docs, jobs.vocabulary_path(), decoded_digest=True, block_bytes=TOKEN_BLOCK_BYTES)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_copies),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
