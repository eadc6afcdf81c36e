"""Nearest neighbours by cosine, found in a few random projections.

The squared distance of two points under ``m`` Gaussian projections is their
true squared distance times a chi-square number of ``m`` degrees. Points are
therefore visited in the order of a kd-tree over the projections and checked
with their full vectors, until what remains is so far away in projection that a
better neighbour among it would be an unlikely draw.

The top of the tree deals the points into cells. A query looks into its own cell
first; how near its neighbours there are decides which other cells it visits.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tagloom.session import shared_dir

PROJECTIONS = 8
CONFIDENCE = 0.98
SAMPLED, CELLS, CELL_ROWS, LEAF_ROWS = 8192, 1024, 20_000, 64
FOUND = "query_id bigint, vec_id bigint, score double"


def chi_square_limit(confidence: float, degrees: int = PROJECTIONS) -> float:
    """The value that a chi-square number of an even number of degrees stays
    below with the given chance."""
    below, above = 0.0, 1000.0
    while above - below > 1e-9:
        x = (below + above) / 2
        beyond = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        below, above = (x, above) if 1 - beyond < confidence else (below, x)
    return above


def split_points(points: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
    """The leaves of a kd-tree as row numbers: each split halves the widest side."""
    leaves, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        side = np.ptp(points[rows], axis=0).argmax()
        order = rows[np.argsort(points[rows, side], kind="stable")]
        waiting += [order[:len(order) // 2], order[len(order) // 2:]]
    return leaves


def box_distance(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of a point to each box."""
    gap = np.maximum(np.maximum(low - point, point - high), 0)
    return (gap * gap).sum(axis=1)


def search(vectors, ids, spots, queries, query_ids, query_spots, worst, k: int, limit: float):
    """For each query its ``k`` best of the points, those below ``worst`` left out."""
    leaves = split_points(spots, LEAF_ROWS)
    low, high = (np.array([f(spots[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query, own, spot, floor in zip(queries, query_ids, query_spots, worst):
        away = box_distance(spot, low, high)
        order = np.argsort(away, kind="stable")
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        norm, at, step = math.sqrt((query * query).sum()), 0, 4
        while at < len(order):
            bound = max(floor, best[k - 1] if len(best) >= k else -np.inf)
            if away[order[at]] > limit * max(2 - 2 * bound, 0) + 1e-12:
                break
            rows = np.concatenate([leaves[i] for i in order[at:at + step]])
            rows = rows[ids[rows] != own]
            score = (vectors[rows] * query).sum(axis=1) / (norms[rows] * norm)
            best_ids, best = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, score])
            kept = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[kept], best[kept]
            at, step = at + step, min(2 * step, 32)
        for i, s in zip(best_ids[best >= floor], best[best >= floor]):
            yield int(own), int(i), float(s)


def nearest_neighbours(
    vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 5, confidence: float = CONFIDENCE,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the largest cosine
    to each query found, ties to the lesser id.

    A true neighbour is missed with a chance of at most ``1 - confidence`` per
    search. Vectors that are null, zero or hold a null or a number that isn't
    finite take no part, nor do rows without an id and vectors of another length
    than most. Rows with the query's id are not its neighbours; other repeated
    rows each are. Of query rows that repeat an id, the least vector is asked.

    The tree's top is learned from at most ``SAMPLED`` rows, chosen by a hash of
    the id, and has at most ``CELLS`` cells. A cell with many rows, as where one
    vector is very common, is searched in several parts, and queries in several
    lots.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    as_double = F.col(vector_col).cast("array<double>")
    sound = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(as_double, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & sound).select(
        F.col(id_col).cast("bigint").alias("id"), as_double.alias("vector"), is_query.alias("asked"))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    length, total = usual
    rows = rows.where(F.size("vector") == length)
    matrix = np.random.default_rng(length).standard_normal((length, PROJECTIONS))
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLED).select("vector").collect()])
    n_cells = min(CELLS, max(1, total // CELL_ROWS))
    splits = _top_splits(_project(sample, matrix), n_cells)

    @F.pandas_udf("spot array<double>, cell int")
    def place(batch: pd.Series) -> pd.DataFrame:
        spots = _project(np.array(batch.tolist(), dtype=float).reshape(-1, length), matrix)
        return pd.DataFrame({"spot": list(spots), "cell": _cells(spots, splits)})

    placed = rows.withColumn("at", place("vector")).select("id", "vector", "asked", "at.spot", "at.cell").checkpoint()
    sides = [f(F.col("spot")[i]) for f in (F.min, F.max) for i in range(PROJECTIONS)]
    cells = {r[0]: r[1:] for r in placed.groupBy("cell").agg(F.count(F.lit(1)), *sides).collect()}
    numbers = sorted(cells)
    low, high = (np.array([cells[c][1 + i:1 + i + PROJECTIONS] for c in numbers]) for i in (0, PROJECTIONS))
    parts = [cells[c][0] // CELL_ROWS + 1 if c in cells else 1 for c in range(max(numbers) + 1)]
    part_count = F.get(F.array(*[F.lit(n) for n in parts]), F.col("cell"))
    queries = placed.where("asked").groupBy("id").agg(F.min(F.struct("vector", "spot", "cell")).alias("q")).select(F.col("id").alias("query_id"), "q.*")
    lots = queries.count() // CELL_ROWS + 1
    queries = queries.withColumn("lot", F.pmod(F.xxhash64("query_id"), F.lit(lots)).cast("int"))
    points = placed.select(
        "id", "vector", "spot", "cell", F.pmod(F.xxhash64("id", "vector"), part_count).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(lots - 1))).alias("lot"))
    limit = chi_square_limit(confidence)

    def look(points: pa.Table, asked: pa.Table) -> pa.Table:
        matrix_of = lambda table, name: np.array(table[name].to_pylist(), dtype=float)
        found = search(
            matrix_of(points, "vector"), points["id"].to_numpy(), matrix_of(points, "spot"), matrix_of(asked, "vector"),
            asked["query_id"].to_numpy(), matrix_of(asked, "spot"), asked["worst"].to_numpy(), k, limit,
        ) if len(points) and len(asked) else []
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    def visit(asked: DataFrame) -> DataFrame:
        each_part = asked.withColumn("part", F.explode(F.sequence(F.lit(0), part_count - 1)))
        key = ["cell", "part", "lot"]
        return points.groupBy(*key).cogroup(each_part.groupBy(*key)).applyInArrow(look, FOUND)

    best_first = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top = lambda found: found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    home = top(visit(queries.withColumn("worst", F.lit(float("-inf"))))).select("query_id", "vec_id", "score").checkpoint()

    @F.pandas_udf("array<int>")
    def other_cells(spots: pd.Series, own: pd.Series, worst: pd.Series) -> pd.Series:
        return pd.Series([
            [c for c, d in zip(numbers, box_distance(np.array(s), low, high)) if c != o and d <= limit * max(2 - 2 * w, 0) + 1e-12]
            for s, o, w in zip(spots, own, worst)])

    known = home.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
    worst = F.when(F.col("n") >= k, F.col("least")).otherwise(F.lit(float("-inf")))
    onward = (
        queries.join(known, "query_id", "left").withColumn("worst", F.coalesce(worst, F.lit(float("-inf"))))
        .select("query_id", "vector", "spot", "lot", "worst", F.explode(other_cells("spot", "cell", "worst")).alias("cell"))
    )
    return top(home.unionByName(visit(onward))).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _project(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Projections of the vectors, scaled to length one. Summed row by row, so
    that equal vectors have equal projections."""
    unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return np.stack([(unit * column).sum(axis=1) for column in matrix.T], axis=1)


def _top_splits(points: np.ndarray, n_cells: int) -> list[tuple[int, int, float, int]]:
    """Splits ``(cell, side, value, new cell)``, to be applied in order."""
    cells, splits = {0: points}, []
    while len(cells) < n_cells:
        cell = max(cells, key=lambda c: len(cells[c]))
        own = cells[cell]
        side = int(np.ptp(own, axis=0).argmax())
        value = float(np.median(own[:, side]))
        beyond = own[:, side] > value
        if not beyond.any():
            break
        splits.append((cell, side, value, len(cells)))
        cells[len(cells)], cells[cell] = own[beyond], own[~beyond]
    return splits


def _cells(points: np.ndarray, splits: list[tuple[int, int, float, int]]) -> np.ndarray:
    cell = np.zeros(len(points), dtype=np.int32)
    for old, side, value, new in splits:
        cell[(cell == old) & (points[:, side] > value)] = new
    return cell
