"""Nearest neighbours of vectors through an inverted multi-index.

Each vector is cut into two halves, and each half is quantised by its own set of
centroids, so a few centroids make many cells. A query walks the pairs of
centroids from the most promising one on, with a heap over both sorted halves,
until it has met a given share of all vectors; those are ranked exactly.

Vectors without any cluster structure are the worst case: their neighbours lie
scattered, and 65 % of the entries must be visited for a recall above 0.95.
Embeddings that cluster allow a far smaller ``share``.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolog.llm.storage import stored


def fit_centroids(vectors: np.ndarray, centroids: int, rounds: int = 10) -> np.ndarray:
    """k-means; the start is spread over ``vectors`` evenly."""
    centres = np.unique(vectors, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(centroids, len(centres))).astype(int)]
    for _ in range(rounds):
        own = nearest(vectors, centres)
        sums, counts = np.zeros_like(centres), np.bincount(own, minlength=len(centres))
        np.add.at(sums, own, vectors)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


@dataclass
class MultiIndex:
    """Centroids of both halves and the number of entries in each pair's cell."""

    first: np.ndarray
    second: np.ndarray
    entries: np.ndarray | None = None

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = vectors.shape[1] // 2
        return nearest(vectors[:, :half], self.first) * len(self.second) + nearest(vectors[:, half:], self.second)

    def visit(self, query: np.ndarray, least: int) -> list[int]:
        """The best cells by summed inner product that hold at least ``least`` entries together."""
        half = len(query) // 2
        a, b = self.first @ query[:half], self.second @ query[half:]
        order_a, order_b = np.argsort(-a, kind="stable").tolist(), np.argsort(-b, kind="stable").tolist()
        a, b, entries = a[order_a].tolist(), b[order_b].tolist(), self.entries.tolist()
        heap, found, met = [(-a[0] - b[0], 0, 0)], [], 0
        while heap and met < least:
            _, i, j = heapq.heappop(heap)
            cell = order_a[i] * len(b) + order_b[j]
            if entries[cell]:
                found.append(cell)
                met += entries[cell]
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
        return found


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has only finite components, not all of them zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.filter(F.col(vector).isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def parts_of_cells(entries: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal cells to parts of about ``block`` entries: each cell's first part and how many it fills.

    Neighbouring cells share a part; a larger one is split over parts of its own.
    """
    first, width = np.zeros(len(entries), dtype=np.int64), np.maximum(-(-entries // block), 1)
    part, held = 0, 0
    for cell, n in enumerate(entries):
        if held and held + n > block:
            part, held = part + 1, 0
        first[cell] = part
        if n > block:
            part, held = part + width[cell], 0
        else:
            held += n
    return first, width


def rank_part(top: int, chunk: int = 256):
    """Ranks the entries of one part for the queries that visit some of its cells."""

    def run(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if not len(entries):
            return found[0]
        ids, vectors, cells = entries["vec_id"].to_numpy(), matrix(entries["vector"]), entries["cell"].to_numpy()
        longest = np.sqrt((vectors**2).sum(axis=1).max())
        for start in range(0, len(queries), chunk):
            some = queries.iloc[start : start + chunk]
            wanted = matrix(some["vector"])
            rough = wanted @ vectors.T
            slack = 1e-12 * longest * np.sqrt((wanted**2).sum(axis=1))  # far above the rounding of a product
            for row, (query_id, visited) in enumerate(zip(some["vec_id"], some["cells"], strict=True)):
                at = np.flatnonzero(np.isin(cells, visited) & (ids != query_id))
                if len(at) > top:
                    scores = rough[row, at]
                    at = at[scores >= np.partition(scores, len(at) - top)[len(at) - top] - 2 * slack[row]]
                # Row by row, so that equal vectors get equal scores wherever they stand.
                scores = (vectors[at] * wanted[row]).sum(axis=1)
                best = np.lexsort((ids[at], -scores))[:top]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][best], "score": scores[best]}))
        return pd.concat(found[1:] or found)

    return run


def search(
    vectors: DataFrame,
    is_query,
    *,
    top: int = 20,
    share: float = 0.65,
    centroids: int = 32,
    sample: int = 20_000,
    block: int = 8_000,
) -> DataFrame:
    """The ``top`` nearest vectors by inner product of each row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length. The index is
    fitted on at most ``sample`` vectors, those whose hashed ids come first, and
    holds every vector. A query never meets its own id; ties go to the smaller
    id; with fewer candidates than ``top`` all are returned. Unusable vectors
    (see ``usable``) take no part, and repeated query rows count once.

    A query goes once to each part of the index that holds cells it visits.
    Entries are copied only where more than ``block`` queries would meet in a task.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, "embedding").select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    known = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    kind = "query_id long, vec_id long, score double"
    if known.empty:
        return spark.createDataFrame([], kind).withColumn("rank", F.lit(0))
    fitted = matrix(known["vector"])
    half = fitted.shape[1] // 2
    index = MultiIndex(fit_centroids(fitted[:, :half], centroids), fit_centroids(fitted[:, half:], centroids))

    def quantise(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=index.cells(matrix(batch["vector"])))

    vector = f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}"
    cells = stored(rows.mapInPandas(quantise, f"{vector}, cell int"), "neighbours")
    counts = np.zeros(len(index.first) * len(index.second), dtype=np.int64)
    for row in cells.groupBy("cell").count().collect():  # one row for each pair of centroids at most
        counts[row["cell"]] = row["count"]
    filled = MultiIndex(index.first, index.second, counts)
    least = max(int(share * counts.sum()), top + 1)
    first, width = parts_of_cells(counts, block)

    def place(batches):
        for batch in batches:
            cell, spread = batch["cell"].to_numpy(), pd.util.hash_array(batch["vec_id"].to_numpy()) >> np.uint64(1)
            yield batch.assign(part=first[cell] + spread.astype(np.int64) % width[cell])

    def send(batches):
        for batch in batches:
            sent = []
            for query_id, query in zip(batch["vec_id"], batch["vector"], strict=True):
                visited = np.array(filled.visit(np.asarray(query, dtype=np.float64), least))
                parts = np.repeat(first[visited], width[visited])
                parts += np.arange(len(parts)) - np.repeat(np.cumsum(width[visited]) - width[visited], width[visited])
                seen = pd.Series(np.repeat(visited, width[visited])).groupby(parts).agg(list)
                sent += [(query_id, query, part, inside) for part, inside in seen.items()]
            yield pd.DataFrame(sent, columns=["vec_id", "vector", "part", "cells"])

    queries = cells.filter(is_query).select("vec_id", "vector").distinct()
    query_parts = max(-(-queries.count() // block), 1)
    query_part = F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)).cast("int")
    left = cells.mapInPandas(place, f"{vector}, cell int, part long").withColumn(
        "query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))
    )
    right = queries.mapInPandas(send, f"{vector}, part long, cells array<int>").withColumn("query_part", query_part)
    found = left.groupBy("part", "query_part").cogroup(right.groupBy("part", "query_part")).applyInPandas(rank_part(top), kind)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)


def nearest_embeddings(vectors: DataFrame) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    return search(vectors, F.col("vec_id") % 20 == 0).select("query_id", "rank", "vec_id", "score")
