"""Where the corpus jobs keep what they compute once and read several times."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.session import fresh_subdir, shared_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def _use_shared_folder(spark: SparkSession) -> None:
    """Make sure that checkpoints have a folder which all executors share.

    It comes from ``spark.checkpoint.dir``. A session on one machine that names
    none gets a new temporary folder; a cluster must name one.
    """
    try:
        shared_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local["):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's checkpoint folder, its lineage cut."""
    _use_shared_folder(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the checkpoint folder that no earlier run has used."""
    _use_shared_folder(spark)
    return fresh_subdir(spark, name)


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, picked by a hash of ``key``; all of them where there are fewer.

    For fitting models on a bounded part of the data: the pick is the same in
    every run and needs no sort and no shuffle.
    """
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)))


BROADCAST_ROWS = 1_000_000


def without_rows(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``df`` without the rows whose ``key`` is in ``ids``; rows with a null key stay.

    The ids are counted first: up to a million go to every executor, so ``df``
    stays where it is; more are joined by a shuffle.
    """
    ids = saved(ids.select(key).distinct())
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, key, "left_anti")
