"""Each operator applied to its whole stored table, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from . import (alignment, decontaminate, language, line_dedup, main_text, mixing, pieces, quality, repeats, rules,
               simhash, token_counts)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document and whether it is kept."""
    return quality.grade_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and the verdict of limits and trees."""
    return rules.apply_rules(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, those dropped as repeats, and a digest of what is left."""
    return line_dedup.line_report(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned without the held-out third."""
    return language.identify_held_out(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix_documents(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_table(spark, root, "pages"))


def masked_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document before and after personal data is masked."""
    return token_counts.count_tokens_after_masking(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_byte_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, those removed as long repeats, and a digest of what is left."""
    return repeats.remove_repeats(read_table(spark, root, "documents")).drop("kept")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Groups of tokens of two tokenizers in every document, and how well their links are supported."""
    supported = alignment.link_support(read_table(spark, root, "documents"), alignment.group_digests)
    return supported.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                            F.col("described").alias("groups_sha256"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's pieces, and the digest of the text they decode to."""
    encoded = pieces.encode_texts(read_table(spark, root, "documents"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), pieces.packed_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(pieces.decode_texts(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))
