"""Near-duplicate vectors by an inverted multi-index."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.components import connected_components
from tripwise.llm.storage import hashed_sample, saved, table

MAX_TRAINING_VECTORS = 20_000
CELL_ROWS = 1000
MAX_CENTRES = 1000
#: Cells of vectors of one length are numbered from this times the length.
CELLS = MAX_CENTRES ** 2


class MultiIndex:
    """Two codebooks, one per half of the vectors; each pair of centres names a cell of a grid."""

    def __init__(self, sample: np.ndarray, centres: int, rounds: int = 12):
        self.half = sample.shape[1] // 2 if sample.size else 0
        self.books = [self._centres(part, centres, rounds) for part in self._halves(sample)]

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :self.half], x[:, self.half:]

    @staticmethod
    def _centres(x: np.ndarray, k: int, rounds: int) -> np.ndarray:
        """Plain k-means from evenly spaced sample rows; an empty centre stays where it was."""
        book = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
        for _ in range(rounds):
            near = ((book ** 2).sum(1) - 2 * x @ book.T).argmin(1)
            count = np.bincount(near, minlength=len(book))
            sums = np.zeros_like(book)
            np.add.at(sums, near, x)
            book[count > 0] = sums[count > 0] / count[count > 0, None]
        return np.unique(book, axis=0)

    def visit(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each vector's own cell, and the cells to search, nearest first.

        A centre's distance is how far the vector would have to move, in that
        half, to fall to this centre. Both halves' centres are sorted by it, and
        the two sequences are walked together in order of the summed squares
        until these exceed ``reach`` squared. Only cells not before the own one
        are listed: the other cells' vectors look from their side.
        """
        moves, near = [], []
        for part, book in zip(self._halves(x), self.books):
            far = (part ** 2).sum(1)[:, None] + (book ** 2).sum(1) - 2 * part @ book.T
            own = far.argmin(1)
            gap = np.sqrt(np.maximum(((book[own][:, None] - book[None]) ** 2).sum(2), 1e-30))
            move = np.maximum(far - far[np.arange(len(x)), own][:, None], 0) / (2 * gap)
            move[np.arange(len(x)), own] = 0
            moves.append(move)
            near.append(own)
        width = len(self.books[1])
        cells = near[0] * width + near[1]
        found = []
        for a, b, own in zip(moves[0] ** 2, moves[1] ** 2, cells):
            left, right = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
            ends = np.searchsorted(b[right], reach ** 2 - a[left], "right")
            picked = [(i, right[:end]) for i, end in zip(left, ends) if end]
            at = np.concatenate([i * width + js for i, js in picked])
            cost = np.concatenate([a[i] + b[js] for i, js in picked])
            at = at[np.argsort(cost, kind="stable")]
            found.append(at[at >= own])
        return cells, found


def _unit(rows: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in rows])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _compare(least: float):
    """Links between the searching and the stored vectors of one part of a cell."""
    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ask, hold = rows[rows["asks"]], rows[~rows["asks"]]
        if ask.empty or hold.empty:
            return pd.DataFrame({"id": [], "other": [], "n": []}).astype("int64")
        a, b = _unit(ask["embedding"]), _unit(hold["embedding"])
        ids, others = ask["id"].to_numpy(), hold["id"].to_numpy()
        own = ask["own"].to_numpy()
        seen, weight = hold["copies"].to_numpy(), ask["copies"].to_numpy()
        total_a, total_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        edges = []
        for first in range(0, len(a), 512):
            part = slice(first, first + 512)
            near = a[part] @ b.T >= least
            near &= (own[part][:, None] != key[0]) | (ids[part][:, None] < others[None])  # once per pair in the own cell
            total_a[part] += near @ seen
            total_b += weight[part] @ near
            edges += _forest(ids[part], others, near)
        out = pd.DataFrame({"id": np.concatenate((ids, others)), "other": np.concatenate((ids, others)),
                            "n": np.concatenate((total_a, total_b))})
        out = out[out["n"] > 0]
        return pd.concat([out, pd.DataFrame(edges, columns=["id", "other"], dtype="int64").assign(n=0)])
    return links


def _forest(rows: np.ndarray, columns: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
    """Few links that connect what all links in ``near`` connect: no more than there are vectors."""
    edges, hub = [], np.full(len(columns), -1)
    for i in np.flatnonzero(near.any(axis=1)):
        at = np.flatnonzero(near[i])
        fresh = at[hub[at] < 0]
        edges += [(int(rows[i]), int(columns[j])) for j in fresh]
        for h in np.unique(hub[at[hub[at] >= 0]]):
            edges.append((int(rows[i]), int(columns[at[hub[at] == h][0]])))
        hub[at] = i
    return edges


def near_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.99999) -> DataFrame:
    """Link vectors with a cosine of at least ``least`` and group what is linked.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is
    the vector itself).

    Equal vectors are compared once and counted as often as they occur. Vectors
    of each length have a grid of their own. Its codebooks are fitted on about
    20,000 vectors, and it has about one cell per 1,000 vectors. A vector searches the nearest cells until those left
    would hold less than 1 - ``recall`` of its links, if these differ from it in
    a random direction. Every candidate is verified by its cosine in double
    precision. Full cells are compared in parts.

    Null vectors, zero vectors, and those with null or non-finite components
    link with nothing, nor do vectors of different lengths. Other columns are
    ignored.
    """
    source = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.coalesce(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                       & F.exists("embedding", lambda v: v != 0), F.lit(False))
    source = source.select("id", F.when(sound, F.transform("embedding", lambda v: v + F.lit(0.0))).alias("embedding"))
    keyed = saved(source.withColumn("key", F.when(F.col("embedding").isNotNull(), F.sha2(F.to_json(F.struct("embedding")), 256))))
    classes = saved(keyed.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    indexes = {}
    for size, rows in classes.groupBy(F.size("embedding")).count().collect():
        centres = int(np.clip(np.sqrt(rows / CELL_ROWS), 1, MAX_CENTRES))
        if centres > 1:  # fewer vectors share one cell
            same = classes.where(F.size("embedding") == size)
            sample = hashed_sample(same, "id", MAX_TRAINING_VECTORS).select("id", "embedding").toPandas().sort_values("id")
            if sample.empty:
                sample = same.limit(1).toPandas()
            # A random step of this length moves so far along one axis, but for a share of 1 - recall.
            reach = float(min(1.0, np.sqrt(-2 * np.log(1 - recall) / size)) * np.sqrt(2 - 2 * least)) + 1e-9
            indexes[size] = MultiIndex(_unit(sample["embedding"]), centres), reach
    shared = vectors.sparkSession.sparkContext.broadcast(indexes)

    def place(batches):
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first:first + 1000]
                for size, same in part.groupby(part["embedding"].map(len)):
                    own, cells = np.zeros(len(same), np.int64), [np.zeros(1, np.int64)] * len(same)
                    if size in shared.value:
                        index, reach = shared.value[size]
                        own, cells = index.visit(_unit(same["embedding"]), reach)
                    yield same.assign(own=own + size * CELLS, cells=[c + size * CELLS for c in cells])

    placed = saved(classes.select("id", "copies", "embedding").mapInPandas(
        place, "id long, copies long, embedding array<double>, own long, cells array<long>"))
    stored = placed.select(F.col("own").alias("cell"), "id", "copies", "embedding", "own")
    asking = placed.select(F.explode("cells").alias("cell"), "id", "copies", "embedding", "own")
    parts = stored.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).cast("int").alias("parts"))
    asks = asking.groupBy("cell").agg(F.ceil(F.count("*") / (8 * CELL_ROWS)).cast("int").alias("turns"))
    shape = parts.join(asks, "cell")
    deal = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = stored.join(shape, "cell").withColumn("part", deal(F.col("parts"))).withColumn("turn", every("turns")).withColumn("asks", F.lit(False))
    sent = asking.join(shape, "cell").withColumn("turn", deal(F.col("turns"))).withColumn("part", every("parts")).withColumn("asks", F.lit(True))
    links = saved(held.unionByName(sent).groupBy("cell", "part", "turn").applyInPandas(_compare(least), "id long, other long, n long"))

    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(links.where("n = 0"), "id", "other")
    labels = (classes.select("key", "id", "copies").join(counts, "id", "left")
              .join(groups, F.col("id") == F.col("node"), "left")
              .select("key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("label")))
    return (keyed.select("id", "key").join(labels, "key", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("label", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def grouped_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings with their number of near copies and their group."""
    return near_vectors(table(spark, root, "embeddings"))
