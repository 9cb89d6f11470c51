"""Which sources use other words than the rest of their language, and which words set them apart."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.storage import saved, table

# In UTF-8, letters outside ASCII consist of bytes from 0x80 on only.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_BREAK = re.compile(rb"[^a-z\x80-\xff]")
_PIECE_BYTES = 4 << 20
_HELD_TERMS = 1_000_000
_BLOCK_CELLS = 200_000
GROUP = ["lang", "source"]


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, some megabytes at a time."""
    text, first = text.lower(), 0
    while first < len(text):
        stop = _BREAK.search(text, first + _PIECE_BYTES)
        last = stop.start() if stop else len(text)
        yield _TERM.findall(text, first, last)
        first = last


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed over many documents."""
    times, spread, held = defaultdict(Counter), defaultdict(Counter), 0

    def summed():
        for (lang, source), terms in times.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()),
                pa.array(map(spread[lang, source].__getitem__, terms), pa.int64()),
            ], [*GROUP, "term", "n", "docs"])
        times.clear()
        spread.clear()

    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for group, text in zip(zip(langs, sources), batch.column(2).cast(pa.binary())):
            seen = set()
            for terms in _terms(text.as_py()):
                times[group].update(terms)
                seen.update(terms)
                held += len(terms)
            spread[group].update(seen)
            if held > _HELD_TERMS:
                yield from summed()
                held = 0
    yield from summed()


def _share(count: str, total: str) -> F.Column:
    """Smoothed share of a term in parts per billion, in exact decimal arithmetic."""
    return F.expr(f"1 + (cast({count} + 5 as decimal(20, 0)) * 1000000000BD) div cast({total} + 5 * terms as decimal(20, 0))")


def _ranked(df: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return df.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _distances(block: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources over one block of a language's terms.

    Rows without a term give each source's share of a term that it never uses.
    """
    rows = block.to_pandas()
    base = rows[rows["term"].isna()].sort_values("source")
    used = rows[rows["term"].notna()]
    names = base["source"].to_numpy()
    terms, codes = np.unique(used["term"].to_numpy(), return_inverse=True) if len(used) else ((), [])
    shares = np.repeat(base["share"].to_numpy()[:, None], len(terms), axis=1)
    shares[np.searchsorted(names, used["source"].to_numpy()), codes] = used["share"].to_numpy()
    sums = [np.abs(shares[k + 1:] - shares[k]).sum(axis=1) for k in range(len(names))]
    left = np.repeat(names, [len(s) for s in sums])
    right = np.concatenate([names[k + 1:] for k in range(len(names))])
    return pa.table({"lang": pa.array([rows["lang"].iloc[0]] * len(left), pa.string()), "source": pa.array(left, pa.string()),
                     "item": pa.array(right, pa.string()), "value": pa.array(np.concatenate(sums).astype(np.int64))})


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the vocabulary of every source with the other sources of its language.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty. Terms
    are runs of letters A-Z (in lower case) and of any characters outside
    ASCII. A language keeps the terms that at least ``min_docs`` of its
    documents hold. Each source gives a kept term a share in parts per
    billion, with 5 added to every count.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language, by the summed difference of all shares;
    * part ``term``: the ``top`` terms that the source uses more than its language does.

    Equal values are ranked by ``item`` in UTF-8 order. Repeated rows count as
    documents of their own; an empty table gives an empty result; other
    columns change nothing.

    For the terms, each source's terms are grouped into cells of equal counts
    in the source and in the language, so a difference is worked out once per
    cell. Only the cells that reach the first ``top`` ranks turn back into terms.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))
    counts = saved(docs.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
                   .groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    used = saved(counts.drop("docs").join(kept, ["lang", "term"]))

    groups = docs.select(*GROUP).distinct()
    langs = (groups.groupBy("lang").agg(F.count("*").alias("sources"))
             .join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")), "lang", "left")
             .na.fill(0, ["terms", "lang_total"]))
    totals = saved(groups.join(used.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
                   .na.fill(0, ["total"]).join(langs, "lang"))
    return _pairs(used, totals).unionByName(_own_terms(used, totals, top))


def _pairs(used: DataFrame, totals: DataFrame) -> DataFrame:
    blocks = F.ceil(F.greatest(F.col("terms"), F.lit(1)) * F.col("sources") / _BLOCK_CELLS).cast("int")
    totals = totals.withColumn("blocks", blocks)
    unused = totals.select(*GROUP, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                           F.lit(None).cast("string").alias("term"),
                           F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0).alias("share"))
    shares = used.join(totals, GROUP).select(
        *GROUP, F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "term", _share("n", "total").alias("share"))
    sums = (unused.union(shares).groupBy("lang", "block")
            .applyInArrow(_distances, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return _ranked(sums.select("lang", both.alias("p"), "value").select("lang", "p.*", "value"), "pair")


def _own_terms(used: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    cell = [*GROUP, "n", "lang_n"]
    cells = (used.groupBy(*cell).agg(F.count("*").alias("size")).join(totals, GROUP)
             .withColumn("value", _share("n", "total") - _share("lang_n", "lang_total"))
             .where("value > 0").select(*cell, "value", "size"))
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    reached = (cells.groupBy(*GROUP, "value").agg(F.sum("size").alias("size"))
               .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
               .withColumn("above", F.sum("size").over(by_value.rowsBetween(Window.unboundedPreceding, -1)))
               .where(F.coalesce("above", F.lit(0)) < top).select(*GROUP, "value"))
    terms = (used.join(cells.drop("size").join(reached, [*GROUP, "value"]), cell)
             .select(*GROUP, F.col("term").alias("item"), "value"))
    return _ranked(terms, "term").where(F.col("rank") <= top)


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, over all ``documents``."""
    return divergence(table(spark, root, "documents"))
