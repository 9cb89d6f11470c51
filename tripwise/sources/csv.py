"""Headered raw trip CSV files: read with a declared all-text schema, and write."""

from __future__ import annotations

import csv
import io
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.sources.files import listed_files, opened
from tripwise.sources.tables import RAW_TRIP_SCHEMA

TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _headers(batches):
    """Each file's column names; those that trips lack, and repeated ones, are named by position."""
    for batch in batches:
        rows = []
        for path in batch["path"]:
            with opened(path) as stream:
                names = next(filter(None, csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline=""))), [])
            known = [n if n in RAW_TRIP_SCHEMA.names and n not in names[:i] else f"_{i}" for i, n in enumerate(names)]
            rows.append((path, known))
        yield pd.DataFrame(rows, columns=["path", "header"])


def read_trip_csv(spark: SparkSession, paths, multiline: bool = False) -> DataFrame:
    """Raw trips from headered CSV files, every value as text, columns matched by header name.

    One job reads the headers of all files, and files with the same header are
    then read together, so files may order their columns differently. A column
    that a file lacks is NULL there; one that trips do not have is left out.
    Folders are searched for ``*.csv``. Nothing is inferred or trimmed. Files
    stay splittable unless ``multiline`` (needed only when quoted values hold
    line breaks).
    """
    options = {**TEXT_OPTIONS, "multiLine": str(multiline).lower(), "mode": "FAILFAST"}
    headers = listed_files(spark, paths, "*.csv").mapInPandas(_headers, "path string, header array<string>")
    alike = headers.where(F.size("header") > 0).groupBy("header").agg(F.collect_list("path").alias("files")).collect()
    parts = [] if alike else [spark.createDataFrame([], RAW_TRIP_SCHEMA)]
    for header, files in alike:
        schema = T.StructType([T.StructField(name, T.StringType(), True) for name in header])
        rows = spark.read.schema(schema).options(**options).csv(files)
        parts.append(rows.select(*[F.col(f.name) if f.name in header else F.lit(None).cast("string").alias(f.name)
                                   for f in RAW_TRIP_SCHEMA]))
    return reduce(DataFrame.unionByName, parts)


def write_trip_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write trips as headered CSV files, quoting as needed so spaces, tabs and commas survive."""
    out = df.repartition(files) if files else df
    out.write.mode("errorifexists").options(**TEXT_OPTIONS).option("quoteAll", "true").csv(path)


def has_files(spark: SparkSession, folder: str, pattern: str) -> bool:
    """True when ``folder`` (recursively) holds a file matching the glob ``pattern``."""
    return not listed_files(spark, folder, pattern).isEmpty()


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Map empty text to NULL in every column (CSV does not tell them apart)."""
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
