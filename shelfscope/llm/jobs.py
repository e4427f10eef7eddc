"""Corpus jobs over the tables of a folder (documents, pages, labels,
benchmark); each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfscope.llm import (
    bpe, decontamination, divergence, exact_dedup, language_model, ngram_join, page_text, phrases, quality,
    substring_dedup, training_order, url_rules)
from shelfscope.session import run_dir
from shelfscope.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"

#: Site rules: host, start of the path, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _ranks(tokenizer_dir: str | None) -> dict[bytes, int]:
    return bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: its token count and digests
    of the ids and of the decoded bytes, to compare tokenised copies by."""
    ranks = _ranks(tokenizer_dir)
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The site rule that decides on each page, and its verdict."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"))


def grade_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> quality.GradeModel:
    """The grades that the folder's ratings teach."""
    labels = read_table(spark, folder, "labels")
    ratings = labels.select("doc_id", quality.safe_quality_grade(F.col("quality"), F.col("toxic")).alias("grade"))
    return quality.train_grades(read_table(spark, folder, "documents") if docs is None else docs, ratings, 3)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, and whether it is selected."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.grade_documents(docs, grade_model(spark, folder)).select(
        "doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("accepted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with its edit distance."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each fetched page and its length."""
    return page_text.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def training_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, key: int = 1,
                       target: str | None = None) -> DataFrame:
    """Write the corpus as token sequences in training order, in shards below
    ``target``, and read them back."""
    ranks = _ranks(tokenizer_dir)
    sequences = training_order.token_sequences(read_table(spark, folder, "documents"), ranks, bpe.SPLIT_PATTERN,
                                               end_id=len(ranks))
    path = f"{target or run_dir(spark, 'training_shards')}/shards"
    training_order.write_shards(training_order.training_order(sequences, key), path)
    return training_order.read_shards(spark, path)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that occurred before, and where."""
    return substring_dedup.repeated_passages(read_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the wording of each source differs from the other sources of its
    language, and by which terms."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a language model of four fifths
    of them; ``held_out`` marks the others."""
    fifth = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0))
    docs = read_table(spark, folder, "documents")
    model = language_model.train_model(docs.where(fifth != 1))
    return language_model.score_documents(docs, model).withColumn("held_out", fifth == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def strong_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that hold together most strongly in
    each language."""
    return phrases.collocations(read_table(spark, folder, "documents")).select(
        "lang", "rank", "phrase", F.col("uses").alias("a"), F.col("left_uses").alias("l"), F.col("right_uses").alias("r"),
        F.col("words").alias("n"), "score")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The good and harmless documents, as the folder's ratings teach."""
    return quality.keep_top_grade(docs, grade_model(spark, folder, docs))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    return ngram_join.keep_one_per_group(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no item of the folder's benchmark."""
    return decontamination.drop_leaking(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, token_ids) of every document."""
    return bpe.encode_documents(docs, _ranks(None))
