"""The corpus pipeline: from raw documents to a training mix.

STAGES lists (name, function). Each function takes (spark, docs, path of the
tables) and returns a DataFrame. run() writes each stage's rows as Parquet and
reads them back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.llm.decontamination import remove_contaminated
from innsight.llm.mixing import mixed_documents
from innsight.llm.near_duplicates import drop_near_duplicates
from innsight.llm.quality_rules import keep_sound
from innsight.llm.repeated_lines import drop_repeated_lines
from innsight.session import cut_lineage, release


def quality_rules(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that pass the fixed limits and resemble their language and source."""
    return keep_sound(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Later repeats of passages are cut out; documents of which nothing is left go."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return remove_contaminated(docs, spark.read.parquet(f"{path}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents in the mix, with the number of copies of each."""
    return mixed_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the documents table in ``path``."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in STAGES:
        done = cut_lineage(stage(spark, docs, path))
        release(docs)
        docs = done
    return docs
