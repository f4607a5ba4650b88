"""Corpus jobs over a folder that holds ``documents.parquet``; each returns its whole result.

Vocabulary files come from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickwell.llm import (bytebpe, fingerprints, language, licenses, mixing, packing, personal, quality, repeats, resampling,
                           sharding, similar)
from clickwell.session import read_table


def _vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of nearly equal size in bytes."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json", tokenizer_dir), 4096)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.rate_documents(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 85 % common four-word shingles."""
    return similar.similar_documents(read_table(spark, data_dir, "documents"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches by kind, their checksum, and all spans."""
    found = personal.find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(base) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of every document under a byte-level vocabulary."""
    return bytebpe.encode_documents(read_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir), with_ids=False)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that stand earlier in the corpus."""
    found = repeats.repeated_bytes(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[F.col(f"repeats.{c}") for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five per cent of documents whose wording is closest to that of the table ``benchmark``."""
    return resampling.resample_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mixture of one and a half times the corpus, with sources weighed 3, 1, 2."""
    mix = mixing.mix_documents(read_table(spark, data_dir, "documents"), weights=(3, 1, 2))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "repetitions")
