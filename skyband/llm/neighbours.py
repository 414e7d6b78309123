"""Approximate nearest neighbours by inner product, with a navigable graph per shard.

Different vectors are dealt to shards by hash. Each shard links its vectors to
a hierarchical navigable small world (Malkov and Yashunin, 2018), kept as flat
arrays of neighbour numbers, and answers all queries; the shards' answers are
merged. Vectors are inserted and searched in batches, so that each step of the
search is one array operation for many of them.

Inner product isn't a distance. Giving every vector one more component, which
brings it to the length of the longest, makes the nearest by distance the one
with the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyband.llm.staging import Stage, same

#: Links of a vector to others, twice as many in the lowest layer.
LINKS = 16
#: Vectors that a search keeps in view while it builds the graph, and while it answers.
BUILD_WIDTH, SEARCH_WIDTH = 64, 128
#: Shards, and the vectors of one shard above which more shards are made. In a shard of that size
#: the search finds over 0.97 of the 20 nearest, even of vectors in random directions.
SHARDS, SHARD_ROWS = 8, 40_000


class Graph:
    """A graph over vectors of one length; the first ones also form the sparser layers above."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > 8 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self._add_layer(size, LINKS * (2 if size == len(vectors) else 1))

    def _add_layer(self, size: int, width: int) -> None:
        links = np.full((size, width), -1, np.int32)
        done = 0
        if self.layers:
            above = self.layers[-1]
            done = len(above)
            links[:done, :above.shape[1]] = above
        while done < size:
            new = np.arange(done, min(size, done + max(LINKS * 8, min(done, 1024))))
            mates = np.repeat(new[None], len(new), 0)
            if done:
                found, _ = self._search(self.vectors[new], BUILD_WIDTH, links[:done])
                mates = np.concatenate([found, mates], 1)
            chosen = self._choose(new, mates, width)
            links[new] = chosen
            self._link_back(links, new, chosen)
            done = new[-1] + 1
        self.layers.append(links)

    def _choose(self, nodes: np.ndarray, others: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` links for each node: near ones that aren't nearer to a link already chosen."""
        out = np.full((len(nodes), width), -1, np.int32)
        for i in range(0, len(nodes), 128):
            own, near = self.vectors[nodes[i:i + 128]], others[i:i + 128]
            score = np.einsum("bd,bkd->bk", own, self.vectors[near])
            score[(near < 0) | (near == nodes[i:i + 128, None])] = -np.inf
            keep = min(near.shape[1], 2 * BUILD_WIDTH)
            order = np.argsort(-score, axis=1, kind="stable")[:, :keep]
            near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
            between = self.vectors[near] @ self.vectors[near].transpose(0, 2, 1)
            closest = np.full(near.shape, -np.inf, np.float32)
            count, rows = np.zeros(len(near), int), np.arange(len(near))
            for k in range(keep):
                take = (score[:, k] > closest[:, k]) & np.isfinite(score[:, k]) & (count < width)
                out[i + rows[take], count[take]] = near[take, k]
                count[take] += 1
                closest[take] = np.maximum(closest[take], between[take, k])
            for k in range(keep):  # places that are left go to the nearest of the others
                take = (count < width) & np.isfinite(score[:, k]) & ~(out[i:i + len(near)] == near[:, k, None]).any(1)
                out[i + rows[take], count[take]] = near[take, k]
                count[take] += 1
        return out

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        """Link the chosen ones to the new ones; full lists are chosen anew."""
        frm, to = np.repeat(new, chosen.shape[1]), chosen.ravel()
        frm, to = frm[to >= 0], to[to >= 0]
        order = np.argsort(to, kind="stable")
        frm, to = frm[order], to[order]
        nodes, first, count = np.unique(to, return_index=True, return_counts=True)
        wanted = np.full((len(nodes), int(count.max(initial=0))), -1, np.int64)
        wanted[np.repeat(np.arange(len(nodes)), count), np.arange(len(to)) - np.repeat(first, count)] = frm
        wanted[(wanted[:, :, None] == links[nodes][:, None]).any(2)] = -1
        links[nodes] = self._choose(nodes, np.concatenate([links[nodes], wanted], 1), links.shape[1])

    def _search(self, queries: np.ndarray, width: int, bottom: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and products of about the ``width`` nearest vectors, nearest first; -1 where there are fewer."""
        layers = self.layers if bottom is None else [*self.layers, bottom]
        batch = int(np.clip(2**26 // max(1, len(layers[-1])), 16, 512))
        out = []
        for i in range(0, len(queries), batch):
            q = queries[i:i + batch]
            at = np.zeros((len(q), 1), np.int64)
            for layer in layers:
                at, score = self._walk(q, at, layer, width if layer is layers[-1] else 8)
            out.append((at, score))
        return tuple(np.concatenate(x) for x in zip(*out))

    def _walk(self, q: np.ndarray, start: np.ndarray, links: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(q))[:, None]
        at = np.pad(start, ((0, 0), (0, max(0, width - start.shape[1]))), constant_values=-1)[:, :width]
        score = np.where(at >= 0, np.einsum("bd,bkd->bk", q, self.vectors[at]), -np.inf)
        seen = np.zeros((len(q), len(links) + 1), bool)
        seen[rows, at] = True
        done = at < 0
        while not done.all():
            step = ~done & (np.cumsum(~done, 1) <= 4)
            done |= step
            pick = np.argsort(~step, axis=1, kind="stable")[:, :4]
            frm = np.where(np.take_along_axis(step, pick, 1), np.take_along_axis(at, pick, 1), -1)
            near = np.where(frm[..., None] >= 0, links[frm], -1).reshape(len(q), -1)
            near.sort(1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows, near]] = -1
            seen[rows, near] = True
            fresh = np.where(near >= 0, np.einsum("bd,bkd->bk", q, self.vectors[near]), -np.inf)
            at, score = np.concatenate([at, near], 1), np.concatenate([score, fresh], 1)
            done = np.concatenate([done, near < 0], 1)
            order = np.argsort(-score, axis=1, kind="stable")[:, :width]
            at, score, done = (np.take_along_axis(x, order, 1) for x in (at, score, done))
        return at, score

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Numbers of the ``k`` nearest vectors found for each query; -1 where there are fewer."""
        return self._search(queries, max(SEARCH_WIDTH, 2 * k))[0][:, :k]


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have ``vec_id`` and ``embedding``; ``queries`` are rows of
    ``vectors``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (the product in double precision), ties to the smaller
    ``vec_id``. A row with the query's own ``vec_id`` is no neighbour of it.
    Vectors that are null, empty or zero, or have a null or non-finite
    component, take no part, and only vectors of equal length are compared.
    Repeated rows count once. Other columns are ignored.

    Equal vectors are one point of the graph and are told apart afterwards:
    of each point the ``k`` + 1 smallest ids can be among the results.
    """
    stage = Stage(vectors.sparkSession, "neighbours")
    usable = F.col("embedding").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    as_double = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("embedding")
    point = F.xxhash64("embedding").alias("point")
    rows = vectors.where(usable).select("vec_id", as_double).select("vec_id", point, "embedding")
    asked = stage(queries.where(usable).select("vec_id", as_double).select("vec_id", point).distinct(), "asked")
    smallest = Window.partitionBy("point").orderBy("vec_id")
    members = stage(rows.dropDuplicates(["point", "vec_id"]).withColumn("nth", F.row_number().over(smallest))
                    .where(F.col("nth") <= k + 1), "members")
    points = members.where("nth = 1")
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    total, longest = points.agg(F.count(F.lit(1)), F.max(square)).first()
    shards = max(SHARDS, -(-total // SHARD_ROWS))

    size = F.size("embedding").alias("size")
    stored = points.select(F.pmod("point", F.lit(shards)).alias("shard"), size, F.lit(0).alias("asks"), "point", "embedding")
    asking = points.join(asked.select("point").distinct(), "point", "left_semi").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), size, F.lit(1), "point", "embedding")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's vectors come before its queries; queries are answered as they come."""
        own, ids, vectors, graph = None, [], [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(0)) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part, key = batch.slice(a, b - a), tuple(keys[:2, a])
                if key != own:
                    own, ids, vectors, graph = key, [], [], None
                matrix, points = _matrix(part.column(4)), part.column(3).to_numpy()
                if not keys[2, a]:
                    ids.append(points)
                    vectors.append(matrix)
                    continue
                if not ids:
                    continue
                if graph is None:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    rest = np.sqrt(np.maximum(longest - (vectors[0] ** 2).sum(1), 0))
                    graph = Graph((np.column_stack([vectors[0], rest]) / np.sqrt(longest)).astype(np.float32))
                length = np.sqrt((matrix ** 2).sum(1, keepdims=True))
                near = graph.nearest(np.pad(matrix / length, ((0, 0), (0, 1))).astype(np.float32), k + 1)
                row, _ = np.nonzero(near >= 0)
                to = near[near >= 0]
                for i in range(0, len(to), 50_000):
                    r, t = row[i:i + 50_000], to[i:i + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(points[r]), pa.array(ids[0][t]), pa.array((matrix[r] * vectors[0][t]).sum(1))],
                        ["query", "point", "score"])

    found = stored.unionByName(asking.toDF(*stored.columns)).repartitionById(shards, F.col("shard").cast("int")) \
        .sortWithinPartitions("shard", "size", "asks") \
        .mapInArrow(answer, "query long, point long, score double")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    merged = found.join(points.select("point", "vec_id"), "point") \
        .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1).select("query", "point", "score")
    near = stage(merged.join(members.select("point", "vec_id"), "point")
                 .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
                 .select("query", "vec_id", "score"), "near")
    ranked = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return asked.select(F.col("vec_id").alias("query_id"), F.col("point").alias("query")).join(near, "query") \
        .where(~same(F.col("query_id"), F.col("vec_id"))).withColumn("rank", F.row_number().over(ranked)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
