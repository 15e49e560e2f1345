"""One job per text operation: ``(spark, data_dir) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.envelope import read_table
from tributary.llm import alignment, bpe, chat, decontaminate, language, neighbours, ngrams, phrases, pii, quality, simhash, tokencounts, urls


def remainder(key: str, parts: int) -> Column:
    """A fixed split of rows into ``parts`` by the CRC-32 of their key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the spans as text."""
    found = pii.find_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *pii.span_digests(found))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and digest what a reader gets back."""
    turns = conversations.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    return chat.read_back_digests(chat.format_conversations(turns))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark item, and which items occur."""
    found = decontaminate.find_test_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file, the word-level one by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary_path(), decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict for every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge(pages, urls.rule_table(spark)).drop("url")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 5) == 0
    model = language.fit(documents.where(~held_out))
    return language.predict(documents, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's section in its language."""
    documents = read_table(spark, data_dir, "documents")
    return quality.score_documents(documents, read_table(spark, data_dir, "labels"), documents["source"], documents["lang"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 7) == 2
    scored = ngrams.score_texts(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words stand together far more often than chance would have it."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed a context of 1,024 tokens."""
    counted = tokencounts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens of two tokenizers correspond, and how common their links are."""
    paths = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    return alignment.align(read_table(spark, data_dir, "documents"), *paths)
