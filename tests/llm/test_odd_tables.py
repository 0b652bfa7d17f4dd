"""Every operator on odd tables: nulls, empty, repeated rows, very long texts, clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadsight.llm import bpe, decontaminate, language, license_scan, lines, near_duplicates, pseudonyms, quality, winnowing
from tests.conftest import data_dir

CLASHING = ["kept", "line", "words", "class_id", "n_lines", "row", "place", "window", "ids", "score", "digest", "node", "kept_doc_id"]
OPERATORS = {
    "near duplicates": near_duplicates.near_duplicates,
    "lines": lines.deduplicate_lines,
    "decontamination": lambda d: decontaminate.contaminated(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(1)),
    "encoding": bpe.encoding_digests,
    "languages": lambda d: language.identify(d, language.learn(d)),
    "quality": lambda d: quality.score_quality(d, quality.Network.random()),
    "pseudonyms": pseudonyms.pseudonymise,
    "licences": license_scan.scan_licenses,
    "fingerprints": lambda d: d.select("doc_id", winnowing.fingerprint(F.col("text")).alias("fingerprint")),
}


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, "Some text, made up."), (1, "Some text, made up."), (2, None), (3, ""), (4, "long words " * 30000), (5, "\n\n\n"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").where("doc_id is not null")
    return docs.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long"),
                             **{c: F.lit("x") for c in CLASHING}})


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, odd, name):
    rows = OPERATORS[name](odd).collect()
    assert name == "decontamination" or len(rows) == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_language_stage_judges_row_by_row(spark, odd):
    """Unlabelled tables keep all texts with letters; else missing languages are filled in from the text."""
    assert sorted((r.doc_id, r.lang) for r in language.keep_identified(odd).collect()) == [(1, None), (1, None), (4, None)]
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("lang is not null and n_chars > 100")
    hidden = F.col("doc_id") % 3 == 0
    twice = docs.where(hidden).limit(1).withColumn("text", F.lit(None).cast("string"))
    kept = language.keep_identified(docs.withColumn("lang", F.when(~hidden, F.col("lang"))).union(twice))
    assert kept.count() == docs.count() and kept.columns == docs.columns
    both = kept.join(docs.select("doc_id", F.col("lang").alias("true_lang")), "doc_id")
    assert both.where(hidden).agg(F.avg((F.col("lang") == F.col("true_lang")).cast("int"))).first()[0] > 0.98


def test_stages_keep_columns_and_the_pipeline_runs(spark, odd):
    docs = odd.select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, data_dir("sf0.001")).columns == docs.columns
    assert corpus_pipeline.run(spark, data_dir("odd")).count() > 500
