"""Clean a document corpus and encode it for language-model training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame that is written as Parquet and read again for the next.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight.llm import bpe, decontaminate, language, lines, near_duplicates
from roadsight.llm.tables import documents, stored


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in some language, missing languages filled in; null texts and those without a letter go."""
    return language.keep_identified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the lines that repeat an earlier line of the corpus."""
    return lines.deduplicate_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that quote no item of ``benchmark``."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every text."""
    return bpe.encode(docs)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", deduplicate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", decontaminate_benchmark),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is stored in the shared checkpoint folder."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
