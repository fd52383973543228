"""The corpus operators applied to a folder of Parquet tables.

Each function takes (spark, data_dir), reads ``documents`` or ``pages`` whole and
returns one row per document, piece or page that shows what the operator did.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import (clustering, exact_dedup, line_dedup, main_text, mixing, packing, quality, simhash,
                           token_files, url_filter, vector_codes, warc)
from rentscope.session import scratch_folder

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
ARCHIVE_DATE = "2026-01-01T00:00:00Z"

# Host, start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts, base rule and verdict of every document, with the rules that it fails."""
    judged = quality.document_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "figures.n_words", "figures.word_chars", "figures.n_symbols", "figures.n_dup_lines",
                         "figures.n_repeat_words", "verdict.base_failed", "verdict.kept", "verdict.failed_rules")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_text.extract_main_text(table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that nearly repeat an earlier line of the corpus."""
    return line_dedup.line_report(table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document and whether it is the one that stays."""
    return exact_dedup.duplicate_groups(table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return mixing.mix_plan(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and list what the files hold of each."""
    path = scratch_folder(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file(), END_ID)
    return token_files.id_checksums(token_files.read_token_files(spark, path))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    names = ("host", "path", "verdict")
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(value).alias(name) for name, value in zip(names, rule)]) for rule in URL_RULES])))
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "url_rule.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    return packing.packed_documents(table(spark, data_dir, "documents"), tokenizer_file(), END_ID)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    folder = scratch_folder(spark, "archives")
    index = warc.write_bundles(table(spark, data_dir, "pages"), folder, ARCHIVE_DATE)
    return warc.read_records(index, folder, with_payload=False).drop("url")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding among 40, with distances and the final centroids' digests."""
    return clustering.cluster_vectors(table(spark, data_dir, "embeddings"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding and what it loses."""
    return vector_codes.compress_vectors(table(spark, data_dir, "embeddings"))
