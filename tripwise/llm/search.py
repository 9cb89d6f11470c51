"""The highest inner products of query vectors with all vectors, exactly."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.storage import hashed_sample, new_folder, saved, table

SCALE = 64.0
BLOCK_ROWS = 65_536
LEAST_ROWS = 4_096
HEAD_ROWS = 2_048
SAMPLE_ROWS = 5_000
_QUERIES, _VECTORS = 1_024, 2_048
_SPARSE = 0.02
_ROUNDING = 1e-9
_SPREAD = 1e-6
_EXACT = float(1 << 53)


def _matrix(codes: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.float64).reshape(len(codes), dims)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of paired rows; one beyond the range of a long becomes the nearest long."""
    if np.abs(queries).max(initial=0.0) * np.abs(vectors).max(initial=0.0) * queries.shape[1] >= _EXACT:
        sums = (sum(int(a) * int(b) for a, b in zip(q, v)) for q, v in zip(queries.tolist(), vectors.tolist()))
        return np.array([min(max(s, -(1 << 63)), (1 << 63) - 1) for s in sums], np.int64)
    return np.einsum("ij,ij->i", queries, vectors).astype(np.int64)


def _remaining(turned: np.ndarray) -> np.ndarray:
    """The length of what is left of each row from each component on."""
    left = np.zeros((len(turned), turned.shape[1] + 1))
    left[:, :-1] = np.sqrt(np.cumsum(turned[:, ::-1] ** 2, axis=1))[:, ::-1]
    return left


class BestMatches:
    """The ``k`` best vectors of some queries, found by going through vectors by falling length.

    Both sides are turned so that the first components carry most of their
    length. The products of the first components give a partial sum, and the
    lengths of the remaining parts bound the rest (Cauchy-Schwarz). Only pairs
    that can still reach the query's ``k``-th score are worked out exactly.
    """

    def __init__(self, queries: np.ndarray, least: np.ndarray, k: int, axes: np.ndarray):
        self.queries, self.least, self.k, self.axes = queries, least.astype(np.float64), k, axes
        self.turned = queries @ axes
        self.left = _remaining(self.turned)
        self.query, self.order, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def _open_pairs(self, turned: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dims, done = turned.shape[1], 0
        partial = np.zeros((len(self.turned), len(turned)))
        floor = self.least[:, None] - _ROUNDING * np.outer(self.left[:, 0], left[:, 0])
        while True:
            to = min(done + max(dims // 4, 1), dims)
            partial += self.turned[:, done:to] @ turned[:, done:to].T
            done = to
            can_reach = partial + np.outer(self.left[:, done], left[:, done]) >= floor
            if done == dims or np.count_nonzero(can_reach) <= _SPARSE * can_reach.size:
                return np.nonzero(can_reach)

    def add(self, vectors: np.ndarray, order: np.ndarray) -> None:
        """Go through ``vectors``, sorted by falling length or reach; of equal scores the lowest ``order`` wins."""
        for first in range(0, len(vectors), _VECTORS):
            part, places = vectors[first:first + _VECTORS], order[first:first + _VECTORS]
            turned = part @ self.axes
            left = _remaining(turned)
            if (self.left[:, 0] * left[0, 0] * (1 + 2 * _SPREAD) < self.least).all():
                return
            q, v = self._open_pairs(turned, left)
            for some in range(0, len(q), 1 << 16):
                a, b = q[some:some + (1 << 16)], v[some:some + (1 << 16)]
                self._keep(a, places[b], _scores(self.queries[a], part[b]))

    def _keep(self, query: np.ndarray, order: np.ndarray, score: np.ndarray) -> None:
        useful = score >= self.least[query]
        query = np.concatenate((self.query, query[useful]))
        order = np.concatenate((self.order, order[useful]))
        score = np.concatenate((self.score, score[useful]))
        by = np.lexsort((order, ~score, query))
        query, order, score = query[by], order[by], score[by]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last, kept = place == self.k - 1, place < self.k
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        self.query, self.order, self.score = query[kept], order[kept], score[kept]


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale and floor the components; leave out rows without an id or with null or non-finite components."""
    for batch in batches:
        ids, codes = [], []
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            if vec_id is not None and vector.is_valid and len(vector.values) and not vector.values.null_count:
                code = np.floor(SCALE * vector.values.to_numpy().astype(np.float64)) + 0.0
                if np.isfinite(code).all():
                    ids.append(vec_id)
                    codes.append(code.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(codes, pa.binary())], ["vec_id", "code"])


def _with_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's length, raised by up to a millionth so that vectors of equal length can be dealt out evenly."""
    for batch in batches:
        lengths = np.array([np.linalg.norm(np.frombuffer(c, np.float64)) for c in batch.column("code").to_pylist()])
        reach = lengths * (1 + _SPREAD * batch.column("spread").to_numpy()) + 1e-300
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(reach, pa.float64())], ["code", "ids", "dims", "reach"])


def _distinct(vectors: DataFrame, k: int) -> DataFrame:
    """One row per distinct vector with its lowest ``k + 1`` ids: copies share their scores, so no others can be needed."""
    place = F.dense_rank().over(Window.partitionBy("code").orderBy("vec_id"))
    rows = (vectors.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("code")
            .agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
            .select("code", "ids", (F.length("code") / 8).cast("int").alias("dims"),
                    (F.pmod(F.xxhash64("code"), F.lit(1 << 20)) / (1 << 20)).alias("spread")))
    folder = new_folder(vectors.sparkSession, "vectors")
    rows.mapInArrow(_with_reach, "code binary, ids array<long>, dims int, reach double").write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def _axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Singular vectors of a bounded sample. Any rotation keeps inner products; a good one rules pairs out sooner."""
    rows = _matrix(hashed_sample(vectors.select("code"), "code", SAMPLE_ROWS).toArrow()["code"], dims)
    return np.linalg.svd(rows.T @ rows / max(np.abs(rows).max(initial=0.0), 1.0) ** 2)[0]


def _matched(vectors: DataFrame, queries: DataFrame, dims: int, k: int) -> DataFrame:
    """Every query's best vectors of each block it visits, for vectors of one length."""
    n, asked = vectors.count(), queries.count()
    wanted = max(-(-n // BLOCK_ROWS), min(vectors.sparkSession.sparkContext.defaultParallelism, -(-n // LEAST_ROWS)))
    inner = [b / wanted for b in range(1, wanted)]
    cuts = np.unique(vectors.select(F.percentile_approx("reach", inner, 10_000)).first()[0] if inner else [])[::-1]
    head = _matrix(vectors.orderBy(F.desc("reach")).limit(HEAD_ROWS).select("code").toArrow()["code"], dims)
    longest = vectors.agg(F.max("reach")).first()[0]
    axes = _axes(vectors, dims)

    def visits(batches):
        """A first bound from the longest vectors of all, and the number of blocks long enough to reach it."""
        for batch in batches:
            for first in range(0, batch.num_rows, _QUERIES):
                part = batch.slice(first, _QUERIES)
                rows = _matrix(part.column("code"), dims)
                least = np.full(len(rows), -np.inf)
                if len(head) > k:
                    sums = np.partition(rows @ head.T, len(head) - k - 1, axis=1)[:, len(head) - k - 1]
                    least = np.minimum(sums - _ROUNDING * np.linalg.norm(rows, axis=1) * longest, 2.0 ** 63)
                reach = np.outer(np.linalg.norm(rows, axis=1) * (1 + _ROUNDING), [longest, *cuts])
                blocks = np.count_nonzero(reach >= least[:, None], axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(least), pa.array(blocks, pa.int32())],
                                                 ["vec_id", "code", "least", "blocks"])

    def dealt(batches):
        for batch in batches:
            block = np.searchsorted(-cuts, -batch.column("reach").to_numpy(), "left")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block, pa.int32())], [*batch.schema.names, "block"])

    def best(group: pa.Table) -> pa.Table:
        asks = pc.is_valid(group["least"])
        mine, theirs = group.filter(asks), group.filter(pc.invert(asks)).sort_by([("reach", "descending")])
        ids = {i[0]: i for i in theirs["ids"].to_pylist()}
        rows, order, found = _matrix(theirs["code"], dims), np.fromiter(ids, np.int64), []
        for first in range(0, len(mine), _QUERIES):
            part = mine.slice(first, _QUERIES)
            matches = BestMatches(_matrix(part["code"], dims), part["least"].to_numpy(), k + 1, axes)
            matches.add(rows, order)
            names = [i[0] for i in part["ids"].to_pylist()]
            found += [(names[q], v, s) for q, o, s in zip(matches.query.tolist(), matches.order.tolist(), matches.score.tolist())
                      for v in ids[o] if v != names[q]]
        columns = zip(*found) if found else ((), (), ())
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns)})

    queries = saved(queries.mapInArrow(visits, "vec_id long, code binary, least double, blocks int"))
    visited = queries.agg(F.max("blocks")).first()[0] or 0
    query_blocks = max(-(-asked // BLOCK_ROWS), 1)
    sent = (vectors.select("code", "ids", "reach").mapInArrow(dealt, "code binary, ids array<long>, reach double, block int")
            .where(F.col("block") < visited)
            .select("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"), "code", "ids", "reach",
                    F.lit(None).cast("double").alias("least")))
    asks = queries.where("blocks > 0").select(
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("part"), "code", F.array("vec_id").alias("ids"),
        F.lit(None).cast("double").alias("reach"), "least")
    return sent.union(asks).groupBy("block", "part").applyInArrow(best, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Both tables have ``id_col`` and ``vector_col``; ``queries`` are rows of
    ``vectors``, and none is compared with rows of its own id. Components become
    ``floor(64 * x)``, so scores are whole numbers and exact. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores are
    ranked by ``vec_id``, and a query with fewer partners returns them all. A
    score beyond the range of a long counts as the nearest long.

    Vectors that are null, empty or hold null or non-finite components, and
    rows without an id, take no part. Only vectors of equal length are
    compared. Repeated rows count once; other columns change nothing.

    Copies of a vector are compared once. Queries and vectors are cut into
    blocks of bounded size, vectors by falling length. The longest vectors of
    all give each query a first bound, and it visits only blocks whose vectors
    are long enough to reach that bound.
    """
    coded, asked = (df.select(F.col(id_col).cast("long"), vector_col).mapInArrow(_whole_numbers, "vec_id long, code binary")
                    for df in (vectors, queries))
    distinct, asked = _distinct(coded, k), saved(asked.distinct())
    lengths = [r[0] for r in asked.select((F.length("code") / 8).cast("int")).distinct().collect()]
    none = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    found = reduce(DataFrame.union, (_matched(distinct.where(F.col("dims") == d), asked.where(F.length("code") == 8 * d), d, k)
                                     for d in lengths), none)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best partners of every 20th vector of ``embeddings``, by id."""
    vectors = table(spark, root, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
