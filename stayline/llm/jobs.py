"""Corpus jobs over a data folder: each applies one operator to its whole ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import (
    best_fit_packing,
    byte_bpe,
    collocations,
    fingerprints,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    spelling_variants,
    token_counts,
    toxicity,
)
from .batches import read_documents, read_labels, tokenizer_file


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds 4,096 of them."""
    return token_counts.count_tokens(read_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))


def check_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rule verdict of every document."""
    return quality_rules.apply_quality_rules(read_documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85."""
    return near_duplicates.near_duplicates(read_documents(spark, data_dir))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.encode_texts(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def pack_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in windows of 2,048 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    return quality_classifier.score_quality(read_documents(spark, data_dir), read_labels(spark, data_dir))


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat earlier lines of the corpus."""
    return line_dedup.report_repeated_lines(read_documents(spark, data_dir))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    return toxicity.score_toxicity(read_documents(spark, data_dir), read_labels(spark, data_dir))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    return language_id.identify_languages(read_documents(spark, data_dir))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy."""
    return fingerprints.fingerprint_edits(read_documents(spark, data_dir))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.find_collocations(read_documents(spark, data_dir))


def pack_whole_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in as few windows of 2,048 tokens as best fit finds; only longer ones are cut."""
    return best_fit_packing.pack_best_fit(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word with the more frequent spelling it may be a variant of."""
    return spelling_variants.group_variants(read_documents(spark, data_dir))
