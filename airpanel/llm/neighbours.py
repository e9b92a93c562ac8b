"""Approximate nearest neighbours by cosine, from one navigable small-world graph per shard.

Equal vectors are indexed once, with the smallest ids that carry them. The distinct vectors are dealt
into shards; each shard builds a hierarchical graph, stored as flat arrays of neighbours. Queries
pass every shard in blocks, and the nearest of all shards are merged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpanel.llm import tables

SHARD_ROWS = 8192
QUERY_BLOCK = 1024
BLOCKS_PER_TASK = 64
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 96


class Graph:
    """A graph over the rows of ``vectors`` (unit length): ``links[level][row]`` holds neighbours, -1 where none."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], entry: int):
        self.vectors, self.links, self.entry = vectors, links, entry
        self.seen = np.zeros(len(vectors), np.int64)
        self.turn = 0

    def nearest(self, query: np.ndarray, starts: list[tuple[float, int]], level: int, width: int) -> list[tuple[float, int]]:
        """Up to ``width`` (similarity, row) found by always walking on from the best row not yet left."""
        self.turn += 1
        seen, turn, links, vectors = self.seen, self.turn, self.links[level], self.vectors
        seen[[row for _, row in starts]] = turn
        ahead = [(-s, row) for s, row in starts]
        heapq.heapify(ahead)
        best = list(starts)
        heapq.heapify(best)
        while ahead:
            away, row = heapq.heappop(ahead)
            if len(best) >= width and -away < best[0][0]:
                break
            near = links[row]
            near = near[near >= 0]
            near = near[seen[near] != turn]
            if not len(near):
                continue
            seen[near] = turn
            for s, other in zip((vectors[near] @ query).tolist(), near.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (s, other))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, other))
                else:
                    continue
                heapq.heappush(ahead, (-s, other))
        return best

    def search(self, query: np.ndarray, width: int) -> list[tuple[float, int]]:
        """The nearest rows, best first: down the levels greedily, then wide on the lowest one."""
        at = [(float(self.vectors[self.entry] @ query), self.entry)]
        for level in range(len(self.links) - 1, 0, -1):
            at = [max(self.nearest(query, at, level, 1))]
        return sorted(self.nearest(query, at, 0, width), reverse=True)

    def _apart(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Neighbours that are nearer to the new row than to each other, then the nearest of the rest."""
        found = sorted(found, reverse=True)
        rows = [row for _, row in found]
        if len(rows) <= most:
            return rows
        between = self.vectors[rows] @ self.vectors[rows].T
        chosen: list[int] = []
        worst = np.full(len(rows), -2.0, np.float32)
        for i, (s, _) in enumerate(found):
            if worst[i] < s:
                chosen.append(i)
                if len(chosen) == most:
                    break
                np.maximum(worst, between[i], out=worst)
        taken = set(chosen)
        chosen += [i for i in range(len(rows)) if i not in taken][:most - len(chosen)]
        return [rows[i] for i in chosen]

    def insert(self, row: int, top: int) -> None:
        vector = self.vectors[row]
        at = [(float(self.vectors[self.entry] @ vector), self.entry)]
        for level in range(len(self.links) - 1, -1, -1):
            if level > top:
                at = [max(self.nearest(vector, at, level, 1))]
                continue
            at = self.nearest(vector, at, level, BUILD_WIDTH)
            links = self.links[level]
            for other in (chosen := self._apart(at, LINKS)):
                free = np.flatnonzero(links[other] < 0)
                if len(free):
                    links[other, free[0]] = row
                else:
                    rows = np.append(links[other], row)
                    near = self.vectors[rows] @ self.vectors[other]
                    links[other] = self._apart(list(zip(near.tolist(), rows.tolist())), links.shape[1])
            links[row, :len(chosen)] = chosen


def build(vectors: np.ndarray, seed: int = 5) -> Graph:
    """A graph of all rows; a row reaches level n with probability LINKS ** -n."""
    tops = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / math.log(LINKS)).astype(int)
    first = int(np.argmax(tops))
    links = [np.full((len(vectors), 2 * LINKS if level == 0 else LINKS), -1, np.int32) for level in range(tops[first] + 1)]
    graph = Graph(vectors, links, first)
    for row in range(len(vectors)):
        if row != first:
            graph.insert(row, tops[row])
    return graph


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _index(shards: DataFrame) -> DataFrame:
    """One row per shard: its vectors, the ids that carry each, and the graph as flat arrays."""
    def make(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("first")
        vectors = _matrix(pdf["vector"])
        graph = build(_unit(vectors))
        return pd.DataFrame({"shard": [pdf["shard"].iloc[0]], "width": [vectors.shape[1]], "rows": [len(pdf)], "vectors": [vectors.tobytes()],
                             "ids": [[list(map(int, ids)) for ids in pdf["ids"]]], "entry": [graph.entry],
                             "links": [[level.tobytes() for level in graph.links]]})

    return shards.groupBy("shard", "width").applyInPandas(
        make, "shard int, width int, rows int, vectors binary, ids array<array<long>>, entry int, links array<binary>")


def _search(visits: DataFrame, k: int) -> DataFrame:
    """The k nearest of each shard for the query blocks that follow it, with cosines in double precision."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            if row.vectors is not None:
                # pandas makes whole numbers floats in columns with gaps.
                vectors, ids = np.frombuffer(row.vectors).reshape(int(row.rows), -1), row.ids
                links = [np.frombuffer(level, np.int32).reshape(int(row.rows), -1) for level in row.links]
                graph, norms = Graph(_unit(vectors), links, int(row.entry)), np.sqrt((vectors * vectors).sum(axis=1))
                continue
            queries, out = np.stack(row.queries).astype(np.float64), []
            for own, query, unit in zip(row.query_ids, queries, _unit(queries)):
                rows = [at for _, at in graph.search(unit, max(SEARCH_WIDTH, 2 * k))[:4 * k]]
                scores = (vectors[rows] * query).sum(axis=1) / (norms[rows] * math.sqrt((query * query).sum()))
                found = [(-s, i) for s, at in zip(scores.tolist(), rows) for i in ids[at] if i != own]
                out += [(own, i, -s) for s, i in heapq.nsmallest(k, found)]
            yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return visits.mapInPandas(run, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k rows of ``vectors`` nearest to each row of ``queries``: query_id, rank, vec_id, score.

    Nearness is the cosine; ties go to the smaller id, and a query never finds its own id. Vectors that
    are null, empty, zero or hold null or non-finite components take no part, nor do rows without an
    id; rows with the same id and vector count once. Vectors of another length than a query's are not
    compared with it. With fewer than k candidates all are returned. A query's id names it, so
    ``queries`` should have each id once: the neighbours of two vectors under one id are ranked together.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        return (df.select(F.col(id_col).cast("long").alias("id"), v.alias("vector"))
                .where(F.col("id").isNotNull() & F.forall("vector", fine) & F.exists("vector", lambda x: x != 0)))

    # Of equal vectors the k + 1 smallest ids are enough, since one of them may be the query itself.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = (usable(vectors).distinct().withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
                .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                .withColumn("first", F.element_at("ids", 1)))
    distinct = tables.stored(distinct)
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    index = tables.stored(_index(distinct.withColumn(
        "shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int")).withColumn("width", F.size("vector"))))
    asked = usable(queries).distinct()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    turns = -(-blocks // BLOCKS_PER_TASK)
    # A shard is sent out once for BLOCKS_PER_TASK blocks, which pass it one after the other.
    shard = index.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    passing = (asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.size("vector").alias("width"))
               .agg(F.collect_list(F.struct("id", "vector")).alias("q"))
               .select("width", F.pmod("block", F.lit(turns)).cast("int").alias("turn"), F.col("q.id").alias("query_ids"),
                       F.col("q.vector").alias("queries"))
               .join(index.select("shard", "width"), "width"))
    line = ["shard", "width", "turn"]
    visits = (shard.unionByName(passing, allowMissingColumns=True).repartition(min(shards * turns, 100_000), *line)
              .sortWithinPartitions(*line, F.col("vectors").isNull()))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (_search(visits, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every embedding whose id is divisible by 50."""
    vectors = tables.read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
