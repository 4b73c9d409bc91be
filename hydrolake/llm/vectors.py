"""Nearest neighbours by cosine, found through projections and kd-trees.

On vectors of length one the largest cosine is the smallest distance. A few
random Gaussian projections keep distances up to a chi-square factor, so a
kd-tree over the projected points yields candidates roughly in order of their
distance. Candidates are verified on the original vectors until the chi-square
law says that a better one would hardly lie as far out in the projection.

The projected space is cut into regions of similar numbers of vectors, each with
its own trees. A query is first answered in the region it lies in; how near its
neighbours there are tells which other regions can hold better ones by the same
law, and only these are searched as well.
"""

from __future__ import annotations

import functools
import heapq
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.sources.staging import staged

#: Projected dimensions, and the chance with which a true neighbour passes the stopping test.
PROJECTIONS = 8
CONFIDENCE = 0.98

LEAF_POINTS = 128
CELL_POINTS = 8192   # about how many distinct vectors a tree holds
BLOCK_QUERIES = 2048  # about how many queries one task answers on a tree

#: Vectors drawn to place the borders of regions, and the fewest of them in a region.
SAMPLE_POINTS = 50_000
SAMPLE_LEAST = 16


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Quantile of the chi-square law by the cube-root normal approximation."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(probability) * spread**0.5) ** 3


class KdTree:
    """Points in leaves of bounded size with the box that each leaf spans."""

    def __init__(self, points: np.ndarray):
        self.points, self.leaves, self.nodes = points, [], []
        self.root = self._split(np.arange(len(points)))

    def _split(self, members: np.ndarray) -> int:
        """Store the node over ``members``: its box, and its children or its leaf."""
        own = self.points[members]
        low, high = own.min(0), own.max(0)
        axis = int(np.argmax(high - low))
        if len(members) <= LEAF_POINTS or high[axis] == low[axis]:
            children = None
        else:
            order = members[np.argpartition(own[:, axis], len(members) // 2)]
            children = (self._split(order[:len(members) // 2]), self._split(order[len(members) // 2:]))
        self.nodes.append((low, high, children, members if children is None else None))
        return len(self.nodes) - 1

    def leaves_from(self, point: np.ndarray):
        """Leaves by growing distance: (least squared distance to ``point``, members)."""
        queue = [(0.0, self.root)]
        while queue:
            far, at = heapq.heappop(queue)
            _, _, children, members = self.nodes[at]
            if children is None:
                yield far, members
                continue
            for child in children:
                low, high = self.nodes[child][:2]
                gap = np.maximum(np.maximum(low - point, point - high), 0)
                heapq.heappush(queue, (float(gap @ gap), child))


class Regions:
    """Boxes that fill the projected space, cut at the medians of sampled points."""

    def __init__(self, sample: np.ndarray, most_points: int):
        self.low, self.high = [], []
        edge = np.full(PROJECTIONS, np.inf)
        self.root = self._split(sample, -edge, edge, most_points)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, most_points: int):
        """A region's number, or (axis, border, part below, part from there on)."""
        if len(points) > most_points:
            axis = int(np.argmax(np.ptp(points, axis=0)))
            border = np.median(points[:, axis])
            below = points[:, axis] < border
            if below.any():
                middle = np.arange(PROJECTIONS) == axis
                return (axis, border, self._split(points[below], low, np.where(middle, border, high), most_points),
                        self._split(points[~below], np.where(middle, border, low), high, most_points))
        self.low.append(low)
        self.high.append(high)
        return len(self.low) - 1

    def of(self, points: np.ndarray) -> np.ndarray:
        """The region of each point."""
        found = np.empty(len(points), dtype=np.int32)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, members = stack.pop()
            if isinstance(node, int):
                found[members] = node
            else:
                axis, border, below, above = node
                side = points[members, axis] < border
                stack += [(below, members[side]), (above, members[~side])]
        return found

    def within(self, point: np.ndarray, squared: float) -> np.ndarray:
        """All regions up to a squared distance from ``point``."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero((gap * gap).sum(1) <= squared)


@functools.lru_cache(maxsize=64)
def directions(length: int, seed: int) -> np.ndarray:
    """The projections of vectors of one length."""
    return np.random.default_rng(seed).normal(size=(length, PROJECTIONS))


def project(vector: np.ndarray, seed: int) -> np.ndarray:
    """The projected point of a vector scaled to length one."""
    return vector / np.sqrt(vector @ vector) @ directions(len(vector), seed)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines of all rows with one vector, each summed up in the same order."""
    return (vectors * query).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum()))


def search(vectors: np.ndarray, ids: list[np.ndarray], queries: np.ndarray, names: np.ndarray,
           least: np.ndarray, k: int, seed: int) -> list[tuple]:
    """The ``k`` nearest rows of each query as (name, id, cosine).

    ``ids`` lists the smallest ids of the rows that share each vector. Only rows
    with a cosine of at least ``least`` are of use to a query.
    """
    units = vectors / np.sqrt((vectors * vectors).sum(1))[:, None]
    tree = KdTree(units @ directions(vectors.shape[1], seed))
    limit = chi_square_quantile(CONFIDENCE, PROJECTIONS)
    found = []
    for name, query, enough in zip(names, queries, least):
        best: list[tuple[float, int]] = []
        for far, members in tree.leaves_from(project(query, seed)):
            if len(best) == k:
                enough = max(enough, -best[-1][0])
            # Squared distance of the worst useful neighbour, times the most that a projection stretches it.
            if far > limit * (2 - 2 * enough):
                break
            scores = cosines(vectors[members], query)
            close = scores >= (max(enough, np.partition(scores, -k)[-k]) if len(members) > k else enough)
            best += [(-s, int(i)) for m, s in zip(members[close], scores[close]) for i in ids[m]]
            best = sorted(best)[:k]
        found += [(name, i, -s) for s, i in best]
    return found


def nearest_neighbors(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id",
                      vector_col: str = "embedding", seed: int = 5) -> DataFrame:
    """The ``k`` rows with the largest cosine for every row that fits ``is_query``.

    Returns query_id, rank (from 1), the id column and score. A row is not its
    own neighbour; ties go to the smaller id; fewer rows come back if there are
    fewer candidates. Vectors that are null, zero or hold a null or non-finite
    value take no part, and only vectors of equal length are compared. All
    rows are indexed; rows with the same vector share one entry of the index.
    Rows that repeat an id and a vector count once. An empty table gives an
    empty result.
    """
    value = F.col("vector")
    usable = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("vector")).where(usable).distinct()
    same = Window.partitionBy("vector").orderBy("id")
    # One neighbour more than asked for, as a query's own id drops out.
    entries = staged(rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    total = entries.count()

    @F.pandas_udf("array<double>")
    def point(column: pd.Series) -> pd.Series:
        return pd.Series([project(v, seed) for v in column], dtype=object)

    drawn = F.pmod(F.xxhash64("vector", F.lit(seed)), F.lit(1_000_000)) < 1_000_000 * SAMPLE_POINTS / max(total, 1)
    sample = entries.where(drawn).select(point("vector").alias("point")).toArrow()
    points = _matrix(sample["point"]) if sample.num_rows else np.empty((0, PROJECTIONS))
    regions = Regions(points, max(SAMPLE_LEAST, len(points) * CELL_POINTS // max(total, 1)))
    limit = chi_square_quantile(CONFIDENCE, PROJECTIONS)

    @F.pandas_udf("int")
    def region_of(column: pd.Series) -> pd.Series:
        return pd.Series(regions.of(np.array([project(v, seed) for v in column]).reshape(-1, PROJECTIONS)))

    @F.pandas_udf("array<int>")
    def regions_within(column: pd.Series, least: pd.Series) -> pd.Series:
        return pd.Series([regions.within(project(v, seed), limit * (2 - 2 * s)) for v, s in zip(column, least)],
                         dtype=object)

    index = staged(entries.select("vector", "ids", F.size("vector").alias("length"),
                                  region_of("vector").alias("region")), "vector-index")
    # A region that holds more than a tree should is searched in parts.
    trees = staged(index.groupBy("length", "region").agg(
        F.ceil(F.count("*") / (2 * CELL_POINTS)).cast("int").alias("trees")), "regions")

    def answer(trees_of: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if trees_of.num_rows and queries.num_rows:
            found = search(_matrix(trees_of["vector"]), trees_of["ids"].to_pylist(), _matrix(queries["vector"]),
                           queries["name"].to_numpy(), queries["least"].to_numpy(), k + 1, seed)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"name": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    def answers(asked: DataFrame, label: str) -> DataFrame:
        """Neighbours of queries (name, vector, length, region, least) in the regions they are sent to."""
        blocks = asked.groupBy("length", "region").agg(
            F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks")).join(trees, ["length", "region"])
        blocks = staged(blocks, "blocks")
        held = index.join(blocks, ["length", "region"]).withColumn(
            "tree", F.pmod(F.xxhash64("vector"), F.col("trees")).cast("int")).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        sent = asked.join(blocks, ["length", "region"]).withColumn(
            "block", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")).withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        keys = ["length", "region", "tree", "block"]
        return staged(held.select("vector", "ids", *keys).groupBy(*keys).cogroup(
            sent.select("name", "vector", "least", *keys).groupBy(*keys)).applyInArrow(
            answer, "name long, id long, score double"), label)

    # Queries with the same vector have the same neighbours but for themselves; the smallest id speaks for them.
    queries = rows.where(is_query(F.col("id")))
    asked = staged(queries.groupBy("vector").agg(F.min("id").alias("name")).select(
        "name", "vector", F.size("vector").alias("length"), region_of("vector").alias("region"),
        F.lit(-1.0).alias("least")), "queries")
    near = answers(asked, "near")
    order = Window.partitionBy("name").orderBy(F.desc("score"), "id")
    bounds = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k + 1).select(
        "name", F.col("score").alias("bound"))
    home = F.col("region")
    further = staged(
        asked.join(bounds, "name", "left").withColumn("least", F.coalesce("bound", "least"))
        .withColumn("others", regions_within("vector", "least"))
        .select("name", "vector", "length", "least", F.explode(F.array_remove("others", home)).alias("region")), "further")
    best = near.unionByName(answers(further, "further")).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k + 1).select("name", "id", "score")
    named = queries.join(asked.select("vector", "name"), "vector").select(F.col("id").alias("query_id"), "name")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return named.join(best, "name").where("id <> query_id").withColumn("rank", place).where(
        F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
