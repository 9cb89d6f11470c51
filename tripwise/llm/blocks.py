"""Compare the members of groups of any size, a bounded block of rows at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(df: DataFrame, keys: list[str], row_id: str, block_rows: int) -> DataFrame:
    """Copy each row to every pair of blocks in which it must be compared.

    A group (rows alike in ``keys``) is cut into blocks of about ``block_rows``
    rows by a hash of ``row_id``. Rows grouped by ``keys``, ``left`` and
    ``right`` then hold two blocks (one where both are equal), and any two rows
    of a group meet in at least one such pair. ``block`` is the row's own block.
    """
    sizes = df.groupBy(*keys).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    return (df.join(sizes, keys)
            .withColumn("block", F.pmod(F.xxhash64(row_id), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("left", F.least("block", "other"))
            .withColumn("right", F.greatest("block", "other"))
            .drop("blocks", "other"))
