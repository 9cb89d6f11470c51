"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact, tokenize.

``STAGES`` names the steps in order. Each is a function of the session, the
documents so far and the folder with the other tables. Every step but the last
returns the columns it was given, and what it removes is gone for the steps
after it. Each row is judged by itself, also where ids are repeated or missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.bpe import tokenized
from tripwise.llm.contamination import contaminated
from tripwise.llm.language import document_evidence, fit_text_model, identified
from tripwise.llm.minhash import near_duplicates
from tripwise.llm.personal import fit_detector, redacted
from tripwise.llm.storage import new_folder, saved, table, without_rows


ROW = "row_in_stage"


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number per row, written once so that all later reads see the same ones."""
    path = new_folder(spark, "corpus-rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` but for those numbered in ``gone``, without their numbers."""
    return without_rows(rows, gone, ROW).drop(ROW)


def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language is recognised, such as texts without letters.

    Rows alike in text, language and source are judged alike, so a digest of these names them.
    """
    alike = [F.md5(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in ("text", "lang", "source")]
    rows = docs.withColumn(ROW, F.md5(F.concat(*alike)))
    # Written first: a filter pushed into the judgement would repeat its long formulas many times over.
    judged = saved(identified(document_evidence(rows.withColumn("doc_id", F.col(ROW))), fit_text_model(docs), ["doc_id"]))
    return without(rows, judged.where("not accepted").select(F.col("doc_id").alias(ROW)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    rows = numbered(spark, docs)
    groups = saved(near_duplicates(rows, id_col=ROW).select(ROW, "component_id"))
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW))[ROW].alias(ROW))
    return without(rows, groups.select(ROW).join(first.select(ROW), ROW, "left_anti"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    rows = numbered(spark, docs)
    found = contaminated(rows.withColumn("doc_id", F.col(ROW)), table(spark, root, "benchmark"))
    return without(rows, found.select(F.col("doc_id").alias(ROW)))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind, like ``[EMAIL]``, and count the characters anew."""
    clean = redacted(docs, fit_detector(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids, ready for training, and the texts they decode to."""
    return tokenized(docs)


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark_items),
    ("personal_data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
