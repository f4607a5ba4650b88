"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. Its result is
written before the next stage reads it, so a lost executor or a stopped run
costs one stage at most. An empty table stays empty through all stages, and
columns beyond those of documents are kept until packing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwell.llm import language, packing, personal, repeats, similar
from clickwell.session import output_root, read_table


def _free(name: str, docs: DataFrame) -> str:
    """``name``, made longer while ``docs`` has a column of that name."""
    while name in docs.columns:
        name += "_"
    return name


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts and those without a letter go."""
    found = language.predicted_language(docs["text"], language.train_on(docs))
    return docs.where(found["lang_pred"] != language.UNKNOWN)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group linked by 80 % common five-word shingles.

    Ids can be missing or repeated, so each row is told by its place in the
    files too. Documents with an id come before those without one. Texts that
    are null or have no words stay.
    """
    row = _free("_row", docs)
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    keyed = docs.withColumn(row, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", place))
    groups = similar.similar_documents(keyed, percent=80, words=5, id_column=row)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return keyed.join(first, row, "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; characters cut in two go whole. Null texts stay."""
    aside = _free("repeats", docs)
    found = repeats.repeated_bytes(docs.withColumnRenamed("repeats", aside), whole_characters=True)
    text = F.when(F.col("repeats.n_removed") == 0, F.col("text")).otherwise(F.col("repeats.kept").cast("string"))
    return _with_text(docs, found.withColumn("text", text).drop("repeats").withColumnRenamed(aside, "repeats"), F.col("text"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind. Null texts stay."""
    return _with_text(docs, docs, personal.redacted(F.col("text"), personal.train_field(docs)))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens. A null text is packed as an empty one."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 4096)


def _with_text(docs: DataFrame, found: DataFrame, text) -> DataFrame:
    """``found`` with a new text and its length, in the columns of ``docs``."""
    changed = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; their results stay under the output folder, one new folder for each run."""
    folder = f"{output_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
