"""Exact top-k search by inner product, as a Voronoi kNN join.

Pivots drawn from the data cut the space into cells.  Small summaries of the
cells (how far their queries reach, how near their nearest rows are) bound the
distance of every query's k-th match.  A row goes only to those groups of
queries that it could matter to, and each group is solved on its own.

Largest inner products become nearest neighbours by one more coordinate: a data
row gets the one that brings its length to that of the longest row, a query gets
zero.  Bounds use those distances, scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shared import Scratch

PACKED = "vec_id bigint, is_query boolean, square double, vector binary"
MATCHES = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class JoinSizes:
    """How the work is cut; none of these changes the result."""

    cells: int = 64
    queries_per_group: int = 16_384
    rows_per_slice: int = 1 << 22
    least_slices: int = 8
    block_scores: int = 1 << 21


def _pack(vectors: DataFrame, is_query: Column, scale: int, width: int) -> DataFrame:
    """Whole-number vectors of equal width; rows with a missing or non-finite part are left out."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, (1 << 22) // max(width, 1))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                lengths = pc.fill_null(pc.list_value_length(rows.column(2)), 0).to_numpy()
                owner = np.repeat(np.arange(len(lengths)), lengths)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                matrix = np.zeros((len(lengths), width))
                matrix[owner, place] = rows.column(2).flatten().to_numpy(zero_copy_only=False)
                with np.errstate(invalid="ignore", over="ignore"):
                    matrix = np.floor(scale * matrix)
                    square = (matrix * matrix).sum(axis=1)
                    usable = (square < 2.0 ** 62) & rows.column(2).is_valid().to_numpy(zero_copy_only=False)
                packed = [row.tobytes() for row in matrix[usable].astype("<i4")]
                keep = pa.array(usable)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).filter(keep), rows.column(1).filter(keep), pa.array(square[usable]),
                     pa.array(packed, pa.binary())], ["vec_id", "is_query", "square", "vector"])

    return vectors.select(F.col("vec_id").cast("bigint"), is_query.alias("is_query"),
                          F.col("embedding").cast("array<double>")).mapInArrow(work, PACKED)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_buffer() for v in column), "<i4").reshape(len(column), width)


@dataclass(frozen=True)
class Cells:
    """Pivots with the coordinate that makes all rows equally long."""

    pivots: np.ndarray
    longest: float

    def distances(self, vectors: np.ndarray, square: np.ndarray, is_query: bool) -> np.ndarray:
        """Distance of every vector, as a query or as a data row, from every pivot."""
        # All data rows, pivots included, have the same length; queries lack the last coordinate.
        rest = np.sqrt(self.longest - np.einsum("ij,ij->i", self.pivots, self.pivots))
        product = vectors.astype(np.float64) @ self.pivots.T
        if is_query:
            return np.sqrt(np.maximum(square[:, None] + self.longest - 2 * product, 0))
        product += np.sqrt(np.maximum(self.longest - square, 0))[:, None] * rest
        return np.sqrt(np.maximum(2 * self.longest - 2 * product, 0))

    def between(self) -> np.ndarray:
        return self.distances(self.pivots, np.einsum("ij,ij->i", self.pivots, self.pivots), is_query=False)


def _summaries(packed: DataFrame, cells: Cells, k: int, width: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each cell: its number of queries, how far they reach, and the distances of its k + 1 nearest rows."""
    n_cells = len(cells.pivots)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, reach = np.zeros(n_cells, np.int64), np.zeros(n_cells)
        nearest: list[np.ndarray] = [np.empty(0)] * n_cells
        for batch in batches:
            vectors, square = _matrix(batch.column(3), width), batch.column(2).to_numpy()
            away = cells.distances(vectors, square, is_query=False)
            cell = away.argmin(axis=1)
            for c in np.unique(cell):
                nearest[c] = np.sort(np.append(nearest[c], away[cell == c, c]))[:k + 1]
            asked = batch.column(1).to_numpy(zero_copy_only=False)
            away = cells.distances(vectors[asked], square[asked], is_query=True)
            cell = away.argmin(axis=1)
            queries += np.bincount(cell, minlength=n_cells)
            np.maximum.at(reach, cell, away.min(axis=1, initial=np.inf))
        yield pa.RecordBatch.from_pydict({
            "cell": np.concatenate([np.arange(n_cells), np.repeat(np.arange(n_cells), [len(n) for n in nearest])]),
            "queries": np.concatenate([queries, np.full(sum(map(len, nearest)), -1)]),
            "away": np.concatenate([reach, *nearest])})

    found = packed.mapInArrow(work, "cell bigint, queries bigint, away double")
    order = F.row_number().over(Window.partitionBy("cell").orderBy("away"))
    near = found.where("queries < 0").withColumn("place", order).where(F.col("place") <= k + 1)
    reach = found.where("queries >= 0").groupBy("cell").agg(F.sum("queries").alias("queries"), F.max("away").alias("away"))
    queries, radius, nearest = np.zeros(n_cells, np.int64), np.zeros(n_cells), [[] for _ in range(n_cells)]
    for cell, n, away in reach.union(near.select("cell", "queries", "away")).collect():
        if n < 0:
            nearest[cell].append(away)
        else:
            queries[cell], radius[cell] = n, away
    return queries, radius, [np.array(n) for n in nearest]


def _groups(queries: np.ndarray, between: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """First group and number of groups of each cell: neighbouring cells share one, large cells get several."""
    first, count = np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)
    left = set(np.flatnonzero(queries).tolist())
    group = filled = at = 0
    while left:
        at = min(left, key=lambda c: (between[at, c], c))
        left.remove(at)
        if filled and filled + queries[at] > size:
            group, filled = group + 1, 0
        first[at], count[at] = group, -(-queries[at] // size)
        group, filled = group + count[at] - 1, filled + queries[at] if count[at] == 1 else size
    return first, count, int(group) + 1


def _merge(query: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of each query, best first."""
    order = np.lexsort((row, -score, query))
    query, score, row = query[order], score[order], row[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], score[place < k], row[place < k]


class _Group:
    """Running best matches of one group of queries over a stream of rows with rising ids."""

    def __init__(self, k: int, exact: type, block_scores: int) -> None:
        self.k, self.exact, self.block_scores = k, exact, block_scores
        self.ids, self.parts, self.vectors = np.empty(0, np.int64), [], None
        self.best = (np.empty(0, np.int64),) * 3
        self.waiting: list[tuple[np.ndarray, ...]] = []

    def ask(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = np.append(self.ids, ids)
        self.parts.append(vectors.astype(self.exact))

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        if self.vectors is None:
            self.vectors = np.concatenate(self.parts)
            self.least = np.full(len(self.ids), -np.inf if self.exact is not np.int64 else np.iinfo(np.int64).min)
        step = max(1, self.block_scores // len(self.ids))
        for at in range(0, len(ids), step):
            rows = ids[at:at + step]
            score = self.vectors @ vectors[at:at + step].astype(self.exact).T
            # Later rows have greater ids, so a tie with the k-th match never wins.
            better = score > self.least[:, None]
            if better.sum() > 2 * self.k * len(self.ids) and len(rows) > self.k + 1:
                better &= score >= np.partition(score, len(rows) - self.k - 1, axis=1)[:, [len(rows) - self.k - 1]]
            query, column = np.nonzero(better)
            other = self.ids[query] != rows[column]
            query, column = query[other], column[other]
            self.waiting.append((query, score[query, column].astype(np.int64), rows[column]))
            if sum(len(w[0]) for w in self.waiting) > self.k * len(self.ids):
                self.settle()

    def settle(self) -> None:
        query, score, row = self.best = _merge(*map(np.concatenate, zip(self.best, *self.waiting)), self.k)
        self.waiting = []
        last = np.flatnonzero(np.diff(query, append=-1))
        full = last[np.diff(last, prepend=-1) == self.k]
        self.least[query[full]] = score[full]

    def result(self) -> pa.RecordBatch:
        if self.waiting:
            self.settle()
        query, score, row = self.best
        return pa.RecordBatch.from_pydict({"query_id": self.ids[query], "vec_id": row, "score": score})


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                sizes: JoinSizes = JoinSizes()) -> DataFrame:
    """The k rows with the greatest inner product for every query: query_id, rank, vec_id, score.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``; other columns are
    ignored.  Components count as ``floor(scale * x)``.  Queries are the rows
    where ``is_query`` holds; every row but the query itself is a candidate.
    Ties go to the smaller vec_id, and a query with fewer than k candidates gets
    all of them.  A vector takes no part if it is NULL or holds a NULL, NaN or
    infinite component, or if its squared length needs more than 62 bits.
    Shorter vectors count as if they ended in zeros.

    The driver sees the pivots and k + 1 distances for each cell, no rows.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "top-matches")
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(width, 1)
    packed = scratch.save(_pack(vectors, F.coalesce(is_query, F.lit(False)), scale, width))
    n_rows, longest = packed.agg(F.count("*"), F.max("square")).first()
    if not n_rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    drawn = packed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * sizes.cells).select("vector").collect()
    distinct = list(dict.fromkeys(bytes(row["vector"]) for row in drawn))[:sizes.cells]
    cells = Cells(np.frombuffer(b"".join(distinct), "<i4").reshape(-1, width).astype(np.float64), longest)
    queries, reach, nearest = _summaries(packed, cells, k, width)

    between = cells.between()
    first, count, n_groups = _groups(queries, between, sizes.queries_per_group)
    # No query of a cell has its k-th match farther away than this.
    bound = np.full(len(queries), np.inf)
    for cell in np.flatnonzero(queries):
        away = np.sort(np.concatenate([between[cell, other] + near for other, near in enumerate(nearest)]))
        if len(away) > k:
            bound[cell] = reach[cell] + away[k]
    slack = 1e-6 * (1 + np.sqrt(longest))
    margin = bound + reach + slack
    n_slices = max(sizes.least_slices, -(-n_rows // sizes.rows_per_slice))
    exact = np.float32 if longest < 1 << 24 else np.float64 if longest < 1 << 53 else np.int64

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send(rows: pa.RecordBatch, at: np.ndarray, group: np.ndarray, piece: np.ndarray, data: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(group), pa.array(piece), pa.array(np.full(len(at), data)),
                 rows.column(0).take(pa.array(at)), rows.column(3).take(pa.array(at))],
                ["group", "slice", "is_data", "vec_id", "vector"])

        asking = np.flatnonzero(queries)
        for batch in batches:
            ids, square, matrix = batch.column(0).to_numpy(), batch.column(2).to_numpy(), _matrix(batch.column(3), width)
            away = cells.distances(matrix, square, is_query=False)
            cell = away.argmin(axis=1)
            own = away[np.arange(len(ids)), cell]
            needed = np.zeros((len(ids), n_groups), bool)
            for c in asking:
                near = np.abs(between[cell, c] - own) <= margin[c]
                needed[near, first[c]:first[c] + count[c]] = True
            at, group = np.nonzero(needed)
            yield send(batch, at, group, ids[at] % n_slices, True)
            asked = np.flatnonzero(batch.column(1).to_numpy(zero_copy_only=False))
            cell = cells.distances(matrix[asked], square[asked], is_query=True).argmin(axis=1)
            group = first[cell] + ids[asked] // 64 % np.maximum(count[cell], 1)
            yield send(batch, np.repeat(asked, n_slices), np.repeat(group, n_slices),
                       np.tile(np.arange(n_slices), len(asked)), False)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, None
        for batch in batches:
            keys = batch.column(0).to_numpy() * n_slices + batch.column(1).to_numpy()
            data = batch.column(2).to_numpy(zero_copy_only=False)
            ids, matrix = batch.column(3).to_numpy(), _matrix(batch.column(4), width)
            edges = np.flatnonzero(np.diff(keys * 2 + data, prepend=-1)).tolist() + [len(ids)]
            for a, b in zip(edges, edges[1:]):
                if keys[a] != key:
                    if group:
                        yield group.result()
                    key, group = keys[a], _Group(k, exact, sizes.block_scores)
                if not data[a]:
                    group.ask(ids[a:b], matrix[a:b])
                elif len(group.ids):
                    group.offer(ids[a:b], matrix[a:b])
        if group:
            yield group.result()

    matches = (packed.mapInArrow(deal, "group bigint, slice bigint, is_data boolean, vec_id bigint, vector binary")
               .repartition("group", "slice").sortWithinPartitions("group", "slice", "is_data", "vec_id")
               .mapInArrow(solve, MATCHES))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
