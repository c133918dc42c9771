"""Corpus jobs of (spark, path): each reads its table from a folder and runs one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from innsight.llm.collocations import collocations
from innsight.llm.context_tree import text_scores
from innsight.llm.decontamination import contamination
from innsight.llm.licences import licence_notices
from innsight.llm.mixing import mixture
from innsight.llm.near_duplicates import near_duplicate_groups
from innsight.llm.packing import packed
from innsight.llm.page_text import main_text
from innsight.llm.quality_rules import judged
from innsight.llm.repeated_lines import without_repeated_lines
from innsight.llm.secret_scan import secret_report


def _read(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """Documents that repeat ten or more consecutive words of a benchmark item."""
    return contamination(_read(spark, path, "documents"), _read(spark, path, "benchmark"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 percent or more."""
    return near_duplicate_groups(_read(spark, path, "documents"), words=5, percent=85)


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Documents without the passages that an earlier document already has."""
    return without_repeated_lines(_read(spark, path, "documents")).select("doc_id", "removed_lines", "text")


def source_mixture(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixture(_read(spark, path, "documents"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Word statistics of each document and whether the quality rules keep it."""
    return judged(_read(spark, path, "documents")).drop("text_hash")


def secrets(spark: SparkSession, path: str) -> DataFrame:
    """Passwords, keys and tokens in documents, with their places."""
    return secret_report(_read(spark, path, "documents"))


def language_scores(spark: SparkSession, path: str) -> DataFrame:
    """How probable each document is under models of the corpus."""
    return text_scores(_read(spark, path, "documents"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of each web page."""
    return main_text(_read(spark, path, "pages"))


def licences(spark: SparkSession, path: str) -> DataFrame:
    """Licence notices in documents."""
    return licence_notices(_read(spark, path, "documents"))


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens. The environment
    variable TOKENIZER_DIR names the folder of the vocabulary."""
    return packed(_read(spark, path, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def phrases(spark: SparkSession, path: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return collocations(_read(spark, path, "documents"))
