"""Nearest neighbours by inner product, with a vantage-point tree for each shard of the vectors.

A vector x gets one more component, sqrt(M^2 - |x|^2), where M is the largest norm of its shard, and a
query gets a zero there. Then the largest inner product is the smallest Euclidean distance, for which the
triangle inequality holds. A node splits its vectors by their distance to a vantage point. It skips a
half whose distances differ from the query's own by more than `factor` times the distance of the worst
neighbour found so far. Factor 1 skips only what cannot hold a nearer vector, so the search is exact.
Smaller factors skip more and may miss neighbours.

Vectors are spread over shards of a fixed size and queries over blocks of a fixed size. Each pair of
a shard and a block is one group, so no task's memory or work grows with the table.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
LEAF_ROWS = 128
# Rounding may make a vector at exactly the allowed distance look a little farther.
SLACK = 1e-9


def _distances(dots: np.ndarray, squares: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(squares - 2 * dots, 0))


class VantagePointTree:
    """A balanced tree over the distinct rows of `vectors`, each with the smallest `copies` of its ids.

    Nodes are numbered by level, and the vectors of a node stand together in `order`.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        by_id = np.argsort(ids, kind="stable")
        ids, vectors = ids[by_id], vectors[by_id]
        self.vectors, first, member = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        self.least_id = ids[first]
        together = np.argsort(member.ravel(), kind="stable")
        starts = np.searchsorted(member.ravel()[together], np.arange(len(first) + 1))
        self.ids = [ids[together[low : min(low + copies, high)]] for low, high in zip(starts, starts[1:])]

        norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.square = norms.max(initial=0.0)
        last = np.sqrt(self.square - norms)
        self.depth = max(0, int(np.ceil(np.log2(max(len(first), 1) / LEAF_ROWS))))
        self.order = np.arange(len(first))
        self.pivots, self.limits = [], []
        self.cuts = [[0, len(first)]]
        for _ in range(self.depth):
            cuts = [0]
            for low, high in zip(self.cuts[-1], self.cuts[-1][1:]):
                held = self.order[low:high]

                def away(point: int) -> np.ndarray:
                    return _distances(self.vectors[held] @ self.vectors[point] + last[held] * last[point], 2 * self.square)

                pivot = held[np.argmax(away(held[0]))]  # a point at the rim tells the others apart best
                distance, half = away(pivot), len(held) // 2
                split = np.argpartition(distance, half)
                near, far = distance[split[:half]], distance[split[half:]]
                self.order[low:high] = held[split]
                self.pivots.append(pivot)
                self.limits.append(((near.min(), near.max()), (far.min(), far.max())))
                cuts += [low + half, high]
            self.cuts.append(cuts)

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """(query row, vector row) of the `k` nearest distinct vectors found for each query, ties to smaller ids."""
        squares = np.einsum("ij,ij->i", queries, queries) + self.square
        least = np.full(len(queries), -np.inf)  # score of the k-th best so far
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        waiting: list[tuple] = []
        home = np.full(len(queries), -1)

        def keep_best() -> None:
            nonlocal found
            rows, points, scores = map(np.concatenate, zip(found, *waiting))
            waiting.clear()
            best = np.lexsort((self.least_id[points], -scores, rows))
            rows, points, scores = rows[best], points[best], scores[best]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            least[rows[place == k - 1]] = scores[place == k - 1]
            found = [column[place < k] for column in (rows, points, scores)]

        def compare(leaf: int, live: np.ndarray) -> None:
            held = self.order[self.cuts[-1][leaf] : self.cuts[-1][leaf + 1]]
            scores = queries[live] @ self.vectors[held].T
            row, column = np.nonzero(scores >= least[live, None])
            waiting.append((live[row], held[column], scores[row, column]))
            if sum(len(rows) for rows, *_ in waiting) > len(queries) * k or np.isinf(least[live]).any():
                keep_best()

        def gap(node: int, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """How far each query's distance to the vantage point lies outside those of either half."""
            distance = _distances(queries[live] @ self.vectors[self.pivots[node]], squares[live])
            return tuple(np.maximum(distance - high, low - distance) for low, high in self.limits[node])

        def descend(level: int, place: int, live: np.ndarray, first: bool) -> None:
            if not len(live):
                return
            if level == self.depth:
                if first:
                    home[live] = place
                compare(place, live if first else live[home[live] != place])
                return
            halves = gap((1 << level) - 1 + place, live)
            nearer = halves[0] <= halves[1]
            for side in (0, 1):
                if first:
                    chosen = nearer if side == 0 else ~nearer
                else:
                    chosen = halves[side] <= factor * _distances(least[live], squares[live]) + SLACK
                descend(level + 1, 2 * place + side, live[chosen], first)

        if len(self.order) and len(queries):
            everyone = np.arange(len(queries))
            descend(0, 0, everyone, first=True)
            if self.depth:
                descend(0, 0, everyone, first=False)
            keep_best()
        return found[0], found[1]


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector, dims) of rows whose vector can be compared: one for each id, the least where an id has several.

    Rows without id and vectors that are null, empty, all zero or hold a null or non-finite component take no part.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    typed = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    whole = typed.where("id is not null").where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    return whole.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 0.5, shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """(query_id, rank, vec_id, score): up to `k` rows of `vectors` for each of `queries`, largest inner product first.

    Both take (id, vector, dims) rows of `usable_vectors`. A query meets only vectors of its own number of dimensions,
    and never the one with its own id. Equal scores rank by smaller id.
    """

    def build(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        tree = VantagePointTree(shard["id"].to_numpy(), np.stack(shard["vector"]), k + 1)
        return pd.DataFrame({"dims": [key[0]], "shard": [key[1]], "tree": [pickle.dumps(tree)]})

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="float64").astype({"query_id": "int64", "vec_id": "int64"})]
        for stored in shard["tree"] if len(block) else ():
            tree, own, asked = pickle.loads(stored), block["id"].to_numpy(), np.stack(block["vector"])
            # One vector more than asked for, as the query itself may be among them.
            rows, points = tree.search(asked, k + 1, factor)
            scores = (asked[rows] * tree.vectors[points]).sum(axis=1)
            copies = [tree.ids[point] for point in points]
            times = [len(ids) for ids in copies]
            found = pd.DataFrame({"query_id": np.repeat(own[rows], times), "vec_id": np.concatenate(copies), "score": np.repeat(scores, times)})
            found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            parts.append(found.groupby("query_id").head(k))
        return pd.concat(parts)

    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_queries))
    trees = (
        vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
        .groupBy("dims", "shard")
        .applyInPandas(build, "dims int, shard int, tree binary")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    keys = ["dims", "shard", "block"]
    met = trees.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
