"""Near-duplicate documents: one-permutation MinHash, banded buckets, verified links."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.blocks import in_block_pairs
from tripwise.llm.components import connected_components
from tripwise.llm.storage import saved, table
from tripwise.llm.texts import mixed, shingle_sets, slices

BINS, ROWS = 256, 8
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One-permutation MinHash with optimal densification: one row of minima per set.

    The top bits of a shingle's hash name its bin and each bin keeps its
    smallest hash. An empty bin copies one of the set's filled bins, drawn by a
    hash of the bin and the attempt, so equal sets draw alike and the share of
    equal bins still estimates the sets' similarity. Sets may not be empty.
    """
    out = np.full((len(sets), BINS), _EMPTY)
    sizes = [len(s) for s in sets]
    hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    flat = np.repeat(np.arange(len(sets)), sizes) * BINS + (hashes >> np.uint64(56)).astype(np.int64)
    out.ravel()[flat[::-1]] = hashes[::-1]  # hashes ascend, so the smallest is written last
    filled = out != _EMPTY
    todo, attempt = np.flatnonzero(~filled.all(axis=1)), 0
    source = out.copy()
    bins = np.arange(BINS, dtype=np.uint64)
    while len(todo):
        attempt += 1
        drawn = (mixed(bins + np.uint64(attempt << 8)) & np.uint64(BINS - 1)).astype(np.int64)
        part = out[todo]
        take = (part == _EMPTY) & filled[todo][:, drawn]
        part[take] = source[todo][:, drawn][take]
        out[todo] = part
        todo = todo[(part == _EMPTY).any(axis=1)]
    return out


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One key per band of ``ROWS`` minima; sets that agree in a whole band share its key."""
    bands = minima.reshape(len(minima), BINS // ROWS, ROWS)
    keys = np.broadcast_to(np.arange(BINS // ROWS, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(ROWS):
        keys = mixed(keys * np.uint64(31) + bands[:, :, k])
    return keys.view(np.int64)


def _sketches(batches, least: int):
    for batch in batches:
        ids = batch.column(0)
        for first, raw, offsets in slices(batch.column(1)):
            sets = shingle_sets(raw, offsets)
            sizes = np.array([len(s) for s in sets], np.int64)
            digests = np.array([[int(s.sum(dtype=np.uint64)), int(mixed(s).sum(dtype=np.uint64))] for s in sets], np.uint64)
            banded = np.flatnonzero(sizes >= least)
            keys = band_keys(signatures([sets[i] for i in banded]))
            width = np.zeros(len(sets) + 1, np.int32)
            width[banded + 1] = BINS // ROWS
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, len(sets)), pa.array(sizes), pa.array(digests[:, 0].view(np.int64)),
                pa.array(digests[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.cumsum(width, dtype=np.int32)), pa.array(keys.ravel())),
            ], ["id", "n_shingles", "digest", "digest2", "bands"])


def _full_sets(batches):
    for batch in batches:
        for first, raw, offsets in slices(batch.column(1)):
            sets = shingle_sets(raw, offsets)
            ends = np.cumsum([0] + [len(s) for s in sets], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(sets)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64))),
            ], ["id", "shingles"])


def _links_between(percent: int):
    """A function for one pair of blocks: links between documents of different components."""
    def find(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids, comps = rows["id"].to_numpy(), rows["component"].to_numpy()
        own = rows["block"].to_numpy()
        sets = [np.asarray(s).view(np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        minima = (signatures([np.sort(s) for s in sets]) & np.uint64(255)).astype(np.uint8)
        found, joined = [], {}

        def root(c):
            while c in joined:
                c = joined[c]
            return c

        for i in range(len(ids)):
            later = np.arange(i + 1, len(ids))
            if key[-1] != key[-2]:
                later = later[own[later] != own[i]]
            later = later[(comps[later] != comps[i])
                          & (100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i]))]
            if not len(later):
                continue
            alike = (minima[later] == minima[i]).mean(axis=1)
            for j in later[alike >= percent / 100 - 0.15]:
                a, b = root(comps[i]), root(comps[j])
                if a == b:
                    continue
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    joined[max(a, b)] = min(a, b)
                    found.append((ids[i], ids[j]))
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")
    return find


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80, block_rows: int = 1000) -> DataFrame:
    """Group documents whose sets of 5-word shingles are at least ``percent`` % alike (Jaccard).

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is the document itself).

    Documents with equal sets form one class, and only its smallest id goes on.
    32 bands of 8 minima each deal the classes into buckets: a pair at 85 %
    misses all of them once in 26,000, at 80 % once in 330. Within a bucket,
    every class is first checked against the smallest id alone (a star), so
    candidates grow with the documents, not with the square of a bucket. Where
    a bucket still holds several components, their members are then compared
    in blocks of ``block_rows``, so a link that avoids the star is found too.
    All links are confirmed on the full sets.

    Null or empty texts, or texts of white space only, have an empty set and
    stay alone. A document with a null id is dropped; repeated ids count as one
    document per text and share a component. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    least = next(n for n in range(1, 100) if 100 * n >= percent * (n + 1))  # smaller sets link only with equal ones
    sketches = saved(source.mapInArrow(lambda b: _sketches(b, least),
                                       "id long, n_shingles long, digest long, digest2 long, bands array<long>"))
    alike = ["digest", "digest2", "n_shingles"]
    classes = saved(sketches.where("n_shingles > 0").groupBy(*alike)
                    .agg(F.min("id").alias("rep"), F.min_by("bands", "id").alias("bands")))
    entries = classes.where(F.size("bands") > 0).select("rep", "n_shingles", F.explode("bands").alias("bucket"))
    centres = (entries.groupBy("bucket").agg(F.min(F.struct("rep", "n_shingles")).alias("centre"), F.count("*").alias("n"))
               .where("n > 1").select("bucket", "centre"))
    members = saved(entries.join(centres, "bucket"))
    wanted = members.select(F.col("rep").alias("id")).distinct()
    sets = saved(source.join(wanted, "id", "left_semi").mapInArrow(_full_sets, "id long, shingles array<long>")
                 .groupBy("id").agg(F.max("shingles").alias("shingles")))

    a, b = F.col("n_shingles"), F.col("centre.n_shingles")
    pairs = (members.where((F.col("rep") != F.col("centre.rep")) & (100 * F.least(a, b) >= percent * F.greatest(a, b)))
             .select(F.col("rep").alias("src"), F.col("centre.rep").alias("dst")).distinct())
    both = F.size(F.array_intersect("x", "y"))
    stars = saved(pairs.join(sets.toDF("src", "x"), "src").join(sets.toDF("dst", "y"), "dst")
                  .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("src", "dst"))
    reached = connected_components(stars)

    placed = (members.select("rep", "bucket").join(reached, F.col("rep") == F.col("node"), "left")
              .select(F.col("rep").alias("id"), "bucket", F.coalesce("component", "rep").alias("component")))
    open_buckets = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low < high").select("bucket"))
    unsettled = placed.join(open_buckets, "bucket").join(sets, "id")
    others = saved(in_block_pairs(unsettled, ["bucket"], "id", block_rows)
                   .groupBy("bucket", "left", "right").applyInPandas(_links_between(percent), "src long, dst long"))
    final = connected_components(stars.union(others))
    labels = (classes.join(final, F.col("rep") == F.col("node"), "left")
              .select(*alike, F.coalesce("component", "rep").alias("label")))
    return (sketches.join(labels, alike, "left")
            .withColumn("component_id", F.coalesce("label", "id"))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))


def documents_grouped_by_similarity(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their group of near copies, at a similarity of 85 % or more."""
    return near_duplicates(table(spark, root, "documents"), percent=85)
