"""Approximate nearest neighbours by a permutation index.

Every vector is represented by the order of its nearest pivots.  It is posted
in the inverted files of those pivots only, with its place in the order.  A
query reads the files of its own nearest pivots, ranks the vectors it meets
there by footrule distance and reranks the best share by inner product.
Pivots grow with the root of the table, so the share of it that a query
meets shrinks as the table grows.  Equal vectors take one place together, so
copies never crowd out others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pivots (a bounded sample of the vectors) per root of the number of vectors, and how many at most.
PIVOTS_PER_ROOT = 23
MOST_PIVOTS = 16_384
# How many of the nearest pivots represent one of 2,000 vectors; the number grows with the eighth root of the table.
PREFIX = 32
# Share of the vectors met in the inverted files that is reranked for each query.
RERANKED = 0.7
# Vectors in one part of the index, and queries that search it at a time.
BLOCK = 8_192
QUERIES = 4_096
# Vectors whose distances to all pivots are held at a time.
SLICE = 1_024

FOUND = "query_id bigint, vec_id bigint, score double"
RESULT = "query_id bigint, rank int, vec_id bigint, score double"


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that brings all to length 1, where ``longest`` is the largest squared length.

    With 0 as a query's further component, the largest inner product then is the nearest vector.
    """
    scaled = vectors / (np.sqrt(longest) or 1.0)
    return np.c_[scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))].astype(np.float32)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    orders = np.empty((len(vectors), prefix), np.int16)
    for start in range(0, len(vectors), SLICE):
        far = -(vectors[start : start + SLICE] @ pivots.T)
        near = np.argpartition(far, prefix - 1, axis=1)[:, :prefix]
        ranks = np.argsort(np.take_along_axis(far, near, axis=1), axis=1, kind="stable")
        orders[start : start + SLICE] = np.take_along_axis(near, ranks, axis=1)
    return orders


def alike(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal vectors: a row of each group, then the rows of its ``most`` smallest ids and their groups.

    ``ids`` must rise; groups come in order of their first row.
    """
    groups: dict[bytes, int] = {}
    # Adding 0 turns -0 into 0.
    group = np.array([groups.setdefault(v.tobytes(), len(groups)) for v in vectors + 0.0], np.int64)
    rows = np.argsort(group, kind="stable")
    repeated = np.zeros(len(rows), bool)
    repeated[1:] = (group[rows][1:] == group[rows][:-1]) & (ids[rows][1:] == ids[rows][:-1])
    rows = rows[~repeated]
    starts = np.searchsorted(group[rows], np.arange(len(groups)))
    kept = rows[np.arange(len(rows)) - starts[group[rows]] < most]
    return rows[starts], kept, group[kept]


class InvertedFiles:
    """For each pivot the vectors that have it among their nearest, with its place in their order."""

    def __init__(self, orders: np.ndarray, n_pivots: int) -> None:
        self.size, self.prefix = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(n_pivots + 1))
        self.vectors, self.places = np.divmod(by_pivot, self.prefix)

    def closest(self, order: np.ndarray, share: float, least: int) -> np.ndarray:
        """Of the vectors posted under an order's pivots, the ``share`` of least footrule distance.

        Ties go to the first.  The first ``least`` vectors of all are always among them.
        """
        starts, ends = self.starts[order], self.starts[order + 1]
        lists = [slice(*x) for x in zip(starts.tolist(), ends.tolist(), strict=True)]
        met, places = (np.concatenate([posted[x] for x in lists]) for posted in (self.vectors, self.places))
        # A pivot that both orders hold is closer by this much than one that stands behind the end of each.
        gains = 2 * (self.prefix - np.maximum(places, np.repeat(np.arange(len(order)), ends - starts)))
        gain = np.bincount(met, gains, self.size)
        near = np.flatnonzero(gain)
        count = int(np.ceil(share * len(near)))
        if count < len(near):
            near = near[np.argpartition(-gain[near] * self.size + near, count)[:count]]
        return np.concatenate([np.arange(min(least, self.size)), near[near >= least]])


def search(df: DataFrame, is_query: Column, k: int, vector: str = "embedding", vec_id: str = "vec_id", reranked: float = RERANKED) -> DataFrame:
    """The ``k`` vectors of largest inner product found for every query row, over all other rows.

    Columns: query_id, rank (from 1), vec_id, score (double precision); ties
    go to the smaller id; fewer than ``k`` rows only where fewer others exist.
    Vectors that are null, zero, hold a null or non-finite component, or
    differ in length from most, take no part, nor do rows without an id.  An
    id on several rows counts once, by its best score.
    """
    rows = df.select(df[vec_id].alias("id"), df[vector].cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    common = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("query").alias("queries"), F.max(square).alias("longest"))
    size, n, queries, longest = common.orderBy(F.desc("n"), "size").first() or (0, 0, 0, 0.0)
    rows = rows.where(F.size("vector") == size)
    if not queries:
        return df.sparkSession.createDataFrame([], RESULT)
    most = min(MOST_PIVOTS, int(PIVOTS_PER_ROOT * n**0.5))
    sample = rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(most).toArrow()
    pivots = levelled(np.unique(_matrix(sample["vector"]), axis=0), longest)
    prefix = min(round(PREFIX * max(1, n / 2000) ** 0.125), len(pivots))
    blocks, groups = -(-n // BLOCK), max(1, -(-queries // QUERIES))

    def part_of(parts: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit("part")), F.lit(max(1, parts))).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, parts) - 1)))

    def order_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, asks = _matrix(pa.chunked_array([batch["vector"]])), batch["query"].to_numpy(zero_copy_only=False)
                level = levelled(vectors, longest)
                level[asks, -1] = 0
                orders = nearest_pivots(level, pivots, prefix)
                lists = pa.ListArray.from_arrays(np.arange(0, orders.size + 1, prefix, dtype=np.int32), orders.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "pivots"])

    def ordered(some: DataFrame) -> DataFrame:
        return some.mapInArrow(order_pivots, "id bigint, vector array<double>, query boolean, pivots array<smallint>")

    columns = "id", "vector", "pivots", "query"
    members = ordered(rows.select(F.col("id").cast("bigint"), "vector", F.lit(False).alias("query")))
    indexed = members.select(part_of(blocks).alias("block"), each(groups).alias("group"), *columns)
    asked = ordered(rows.where("query").select(F.col("id").cast("bigint"), "vector", "query"))
    asked = asked.select(each(blocks).alias("block"), part_of(groups).alias("group"), *columns)

    def answer(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        asks = cell["query"].to_numpy()
        ids, vectors, orders = cell["id"].to_numpy(), _matrix(cell["vector"]), _matrix(cell["pivots"])
        (own, members), (query_ids, questions) = (ids[~asks], vectors[~asks]), (ids[asks], vectors[asks])
        found = []
        if len(own) and len(query_ids):
            # One more than k, as the query itself may be among the copies.
            firsts, kept, group = alike(own, members, k + 1)
            own, members = own[kept], members[firsts]
            files = InvertedFiles(orders[~asks][firsts], len(pivots))
            for query_id, question, order in zip(query_ids, questions, orders[asks], strict=True):
                near = files.closest(order, reranked, k + 1)
                scores = np.full(len(members), -np.inf)
                scores[near] = (members[near] * question).sum(axis=1)
                scores = scores[group]
                others = np.flatnonzero((scores > -np.inf) & (own != query_id))
                if len(others) > k:
                    others = others[scores[others] >= np.partition(scores[others], -k)[-k]]
                best = others[np.lexsort((own[others], -scores[others]))[:k]]
                found.append((np.full(len(best), query_id), own[best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = indexed.unionByName(asked).groupBy("block", "group").applyInArrow(answer, FOUND)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
