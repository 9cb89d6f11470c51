"""Raw trip CSV members of zip archives, nested archives included, read without extracting.

One job lists the members of all archives. Each member is then a row of its
own, so the members of one large archive are read by several tasks. Archives
are opened as seekable streams: neither their size nor a member's is bounded
by memory, and nothing is written to local disk.
"""

from __future__ import annotations

import csv
import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tripwise.sources.csv import has_files, read_trip_csv
from tripwise.sources.files import listed_files, opened
from tripwise.sources.tables import RAW_TRIP_SCHEMA

COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]
CHUNK_ROWS = 50_000
MAX_TASKS = 10_000


def _csv_chunks(stream) -> "iter[pd.DataFrame]":
    text = io.TextIOWrapper(stream, encoding="utf-8", newline="")
    reader = csv.reader(text)
    header = next(reader, None)
    if header is None:
        return
    index = {name: i for i, name in enumerate(header)}
    picks = [index.get(c) for c in COLUMNS]
    rows = []
    for rec in reader:
        rows.append([rec[i] if i is not None and i < len(rec) else None for i in picks])
        if len(rows) >= CHUNK_ROWS:
            yield pd.DataFrame(rows, columns=COLUMNS, dtype=object)
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=COLUMNS, dtype=object)


def _members(archive: zipfile.ZipFile, above: tuple[int, ...] = ()):
    """Where each CSV member stands: its position in the archive, after those of the archives around it."""
    for i, info in enumerate(archive.infolist()):
        name = info.filename.lower()
        if info.is_dir() or name.rsplit("/", 1)[-1].startswith((".", "__macosx")):
            continue
        if name.endswith(".csv"):
            yield [*above, i]
        elif name.endswith(".zip"):
            with archive.open(info) as member, zipfile.ZipFile(member) as inner:
                yield from _members(inner, (*above, i))


def _list_members(batches):
    for batch in batches:
        for path in batch["path"]:
            with opened(path) as file, zipfile.ZipFile(file) as archive:
                yield pd.DataFrame([(path, at) for at in _members(archive)], columns=["path", "at"])


def _member_chunks(file, at):
    with zipfile.ZipFile(file) as archive, archive.open(archive.infolist()[at[0]]) as member:
        yield from _csv_chunks(member) if len(at) == 1 else _member_chunks(member, at[1:])


def _read_members(batches):
    for batch in batches:
        for path, at in zip(batch["path"], batch["at"]):
            with opened(path) as file:
                yield from _member_chunks(file, at)


def read_zipped_trip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV member of every zip archive below ``folder``, as raw trip text columns."""
    schema = "path string, at array<int>"
    members = listed_files(spark, folder, "*.zip").mapInPandas(_list_members, schema).collect()
    tasks = max(1, min(len(members), MAX_TASKS))
    return spark.createDataFrame(members, schema).repartition(tasks).mapInPandas(_read_members, RAW_TRIP_SCHEMA)


def read_raw_trip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Plain CSV files when the folder has any (archives then ignored), else zipped CSV.

    A folder holding neither is an error, never an empty result.
    """
    if has_files(spark, folder, "*.csv"):
        return read_trip_csv(spark, folder)
    if has_files(spark, folder, "*.zip"):
        return read_zipped_trip_csv(spark, folder)
    raise FileNotFoundError(f"no CSV file or zip archive in {folder}")
