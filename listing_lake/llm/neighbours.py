"""Nearest neighbours by cosine, searched in a few stable projections.

Vectors are projected onto a few random Gaussian directions, where a kd-tree parts
them; its cells come from a bounded sample, and every vector is dealt to one.  A query
verifies vectors in full in the order of their projected distance.  The square of
projected over true distance follows a chi-square distribution, which tells when a
nearer vector is unlikely to be still ahead: then the search stops within a cell, and
only cells that may hold one are searched at all.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Projected dimensions; even, for the chi-square sum below.
PROJECTIONS = 16
# Chance that a neighbour nearer than those found has been passed already, from which a search stops.
CERTAINTY = 0.9
# Vectors of a cell and queries that one task holds, and vectors that the tree is fitted on.
CELL_VECTORS, BLOCK_QUERIES, SAMPLE_VECTORS = 8192, 8192, 1 << 16
# Vectors that a search verifies before its first test; later steps double.
FIRST_STEP = 128


def chi_square_below(values: np.ndarray) -> np.ndarray:
    """Chance that a chi-square variable of PROJECTIONS degrees of freedom is below each value."""
    half = np.minimum(values / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(PROJECTIONS // 2))


@functools.cache
def _directions(length: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((length, PROJECTIONS))


def project(vectors: np.ndarray) -> np.ndarray:
    """Projections of the vectors, scaled to length 1."""
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None] @ _directions(vectors.shape[1])


class Cells:
    """The leaves of a kd-tree over projected points: boxes that share out all space."""

    def __init__(self, points: np.ndarray, count: int):
        self.low, self.high = np.full((count, PROJECTIONS), -np.inf), np.full((count, PROJECTIONS), np.inf)
        self._splits: dict[tuple[int, int], tuple[int, float]] = {}
        todo = [(0, count, points)]
        while todo:
            first, last, own = todo.pop()
            if last - first == 1:
                continue
            middle = (first + last) // 2
            axis = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
            at = float(np.quantile(own[:, axis], (middle - first) / (last - first))) if len(own) else 0.0
            self._splits[first, last] = axis, at
            self.high[first:middle, axis], self.low[middle:last, axis] = at, at
            below = own[:, axis] < at
            todo += [(first, middle, own[below]), (middle, last, own[~below])]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point lies in."""
        cells, todo = np.zeros(len(points), np.int64), [(0, len(self.low), np.arange(len(points)))]
        while todo:
            first, last, rows = todo.pop()
            if last - first == 1 or not len(rows):
                cells[rows] = first
                continue
            axis, at = self._splits[first, last]
            below, middle = points[rows, axis] < at, (first + last) // 2
            todo += [(first, middle, rows[below]), (middle, last, rows[~below])]
        return cells

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance of a point from every cell."""
        outside = np.maximum(0, np.maximum(self.low - point, point - self.high))
        return (outside * outside).sum(axis=1)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a batch with vectors of equal length, and these vectors."""
    lengths = batch.column("length").to_numpy()
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, np.array(batch.column("vector").take(pa.array(rows)).flatten()).reshape(-1, length)


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, vectors in _by_length(batch):
            yield pa.RecordBatch.from_arrays([pa.array(list(project(vectors)), pa.list_(pa.float64()))], names=["point"])


def _dealt(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = np.zeros(batch.num_rows, np.int64)
        for rows, vectors in _by_length(batch):
            own[rows] = cells.of(project(vectors))
        yield batch.append_column("cell", pa.array(own))


def _further(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    """Copy each query to all cells but its own that may hold a nearer vector than the farthest found in its own."""
    for batch in batches:
        reach, home = batch.column("reach").to_numpy(), batch.column("cell").to_numpy()
        for rows, vectors in _by_length(batch):
            for row, point in zip(rows.tolist(), project(vectors)):
                ahead = chi_square_below(cells.distances(point) / max(reach[row], 1e-12)) < CERTAINTY
                ahead[home[row]] = False
                found = np.flatnonzero(ahead)
                copies = batch.slice(row, 1).take(pa.array(np.zeros(len(found), np.int64)))
                yield copies.set_column(copies.schema.get_field_index("cell"), "cell", pa.array(found))


def _search(block: pa.Table, count: int) -> pa.Table:
    ids, asks = block.column("vec_id").to_numpy(), block.column("asks").to_numpy(zero_copy_only=False)
    reach = block.column("reach").to_numpy()
    vectors = np.array(block.column("vector").combine_chunks().flatten()).reshape(len(ids), -1)
    norms, points = np.sqrt((vectors * vectors).sum(axis=1)), project(vectors)
    pool = np.flatnonzero(~asks)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    searched = 0
    for query in np.flatnonzero(asks).tolist():
        others = pool[ids[pool] != ids[query]]
        ahead = ((points[others] - points[query]) ** 2).sum(axis=1)
        rows, scores, step = np.zeros(0, np.int64), np.zeros(0), FIRST_STEP
        while len(others):
            nearest = np.argpartition(ahead, step - 1) if step < len(others) else np.arange(len(others))
            taken, rest = others[nearest[:step]], nearest[step:]
            searched += len(taken)
            cosines = (vectors[taken] * vectors[query]).sum(axis=1) / (norms[taken] * norms[query])
            rows, scores = np.concatenate([rows, taken]), np.concatenate([scores, cosines])
            best = np.lexsort((ids[rows], -scores))[:count]
            rows, scores = rows[best], scores[best]
            others, ahead, step = others[rest], ahead[rest], 2 * step
            # squared distance, of vectors of length 1, that a nearer one would have to be within
            within = min(reach[query], 2 - 2 * scores[-1] if len(rows) == count else math.inf)
            if len(others) and chi_square_below(ahead.min() / max(within, 1e-12)) >= CERTAINTY:
                break
        found.append((np.full(len(rows), ids[query]), ids[rows], scores))
    query_ids, vec_ids, scores = (np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0),) * 3
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()),
                     "score": pa.array(scores, pa.float64()),
                     "searched": pa.array([searched] + [0] * (len(scores) - 1) if len(scores) else [], pa.int64())})


def search_cells(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The nearest vectors found in each cell for each query there; ``searched`` counts the vectors verified."""
    cell = ["length", "cell"]
    # queries of a cell are dealt into blocks, and its vectors copied to these; cells without queries drop out
    blocks = queries.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
    columns = [*cell, "block", "vec_id", "vector", "asks", "reach"]
    asking = (queries.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
              .withColumn("asks", F.lit(True)).select(columns))
    asked = (vectors.join(blocks, cell).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("asks", F.lit(False)).withColumn("reach", F.lit(math.inf)).select(columns))

    def search(block: pa.Table) -> pa.Table:
        return _search(block, count)

    return (asked.unionByName(asking).groupBy(*cell, "block")
            .applyInArrow(search, "query_id long, vec_id long, score double, searched long"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest of ``vectors`` found for each of ``queries``, by cosine.

    Both have ``vec_id`` and ``vector``; other columns are ignored.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision; ties go to the
    smaller vec_id, and a row with the query's own id is no neighbour.  Vectors that are null,
    empty, zero or hold a null or non-finite component take no part, nor do rows without an id,
    and only vectors of equal length are compared.  Rows that repeat an id and its vector count
    once; an id with several vectors is several neighbours, and its queries are answered together.
    """
    found = neighbours_found(vectors, queries, count)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_found(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """What the searches of all cells found, before the nearest are chosen."""
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return (rows.where("vec_id is not null").select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
                .where(F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
                .distinct().withColumn("length", F.size("vector")))

    # of equal vectors the smallest ids are enough, so a very common one fills no cell; one more, as the query may be among them
    same = Window.partitionBy("vector").orderBy("vec_id")
    pool = usable(vectors).withColumn("number", F.row_number().over(same)).where(F.col("number") <= count + 1).drop("number").checkpoint()
    rows = pool.count()
    sample = pool.where(F.pmod(F.xxhash64("vec_id"), F.lit(rows // SAMPLE_VECTORS + 1)) == 0)
    points = sample.mapInArrow(_points, "point array<double>").toArrow().column("point").combine_chunks()
    cells = Cells(np.array(points.flatten()).reshape(-1, PROJECTIONS), max(1, -(-rows // CELL_VECTORS)))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(functools.partial(_dealt, cells=cells), "vec_id long, vector array<double>, length int, cell long")

    reach: Column = F.lit(math.inf)
    pool, asked = dealt(pool), dealt(usable(queries)).checkpoint()
    near = search_cells(pool, asked.withColumn("reach", reach), count).checkpoint()
    if len(cells.low) == 1:
        return near
    # the farthest of the vectors found at home bounds the search elsewhere, if there are enough
    farthest = near.groupBy("query_id").agg(F.when(F.count("*") >= count, 2 - 2 * F.min("score")).alias("reach"))
    further = (asked.join(farthest, asked["vec_id"] == farthest["query_id"], "left")
               .select("vec_id", "vector", "length", "cell", F.coalesce("reach", reach).alias("reach"))
               .mapInArrow(functools.partial(_further, cells=cells),
                           "vec_id long, vector array<double>, length int, cell long, reach double"))
    return near.unionByName(search_cells(pool, further.checkpoint(), count))
