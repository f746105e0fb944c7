"""Exact top-k search by inner product with a pivot-distance index.

Inner products become distances when every vector gets one more component that
brings it to the same length, and every query a zero. The index keys each
vector by its nearest pivot and its distance to it, and keeps the vectors in
that order, so a run of neighbours is a ring around a pivot. By the triangle
inequality, a ring's inner and outer distance bound the score that any of its
vectors can reach, and a query skips each ring that can't beat its k-th best
score so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import checkpointed

RING = 512
SAMPLE = 2048
QUERY_BLOCK = 4096
# Products up to this size are exact in double precision.
EXACT = 1 << 53


def unpack(vectors: pa.Array, size: int) -> np.ndarray:
    """Integer vectors of one length; missing components are 0."""
    out = np.zeros((len(vectors), size))
    for i, vector in enumerate(vectors.to_pylist()):
        values = np.frombuffer(vector, "<i8")
        out[i, :len(values)] = values
    return out


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < EXACT:
        return queries @ vectors.T
    return queries.astype(np.int64) @ vectors.T.astype(np.int64)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(axis=1)[:, None] + (others ** 2).sum(axis=1) - 2 * points @ others.T
    return np.sqrt(np.maximum(squares, 0))


def levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the squared length `longest`."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))])


def spread_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Points far from each other, one after another."""
    chosen = [0]
    nearest = distances(points, points[:1])[:, 0]
    while len(chosen) < min(count, len(points)):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def best(rows: list[np.ndarray], k: int) -> np.ndarray:
    """The k best (query, score, vec_id) rows of each query; ties go to the smaller vec_id."""
    found = np.concatenate(rows)
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    begins = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
    rank = np.arange(len(found)) - np.repeat(begins, np.diff(np.append(begins, len(found))))
    return found[rank < k]


def search_rings(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, pivot: np.ndarray, away: np.ndarray,
                 queries: np.ndarray, own: np.ndarray, to_pivots: np.ndarray, longest: float,
                 least: np.ndarray, k: int) -> np.ndarray:
    """Best rows of the queries among vectors that are sorted by pivot and distance.

    `least` holds each query's k-th best score so far and is raised in place.
    """
    cuts = np.flatnonzero(np.diff(pivot, prepend=-1))
    cuts = np.concatenate([np.arange(a, b, RING) for a, b in zip(cuts, np.append(cuts[1:], len(pivot)), strict=True)])
    ends = np.append(cuts[1:], len(pivot))
    squares = (queries ** 2).sum(axis=1)
    to_ring = to_pivots[:, pivot[cuts]]
    gap = np.maximum(np.maximum(away[cuts] - to_ring, to_ring - away[ends - 1]), 0)
    limit = (squares[:, None] + longest - gap ** 2) / 2
    limit += 1e-9 * (squares[:, None] + longest) + 1
    found = np.empty((0, 3), np.int64)
    for ring in np.argsort(-limit.mean(axis=0)):
        asking = np.flatnonzero(limit[:, ring] >= least)
        if not len(asking):
            continue
        part = slice(cuts[ring], ends[ring])
        scores = products(queries[asking], vectors[part])
        who, what = np.nonzero((scores >= least[asking, None]) & (own[asking, None] != rows[part]))
        if len(who):
            new = np.column_stack([asking[who], scores[who, what].astype(np.int64), ids[part][what]])
            found = best([found, new], k)
            last = np.flatnonzero(np.diff(found[:, 0], append=-1))
            full = last[np.bincount(found[:, 0])[found[last, 0]] == k]
            least[found[full, 0]] = np.maximum(least[found[full, 0]], found[full, 1])
    return found


def scaled_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id and floor(scale * x) of every component, without vectors that hold a null or non-finite one."""

    def convert(batches):
        for batch in batches:
            ids, out = [], []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = vector.values if vector.is_valid else None
                if values is None or values.null_count:
                    continue
                numbers = values.to_numpy(zero_copy_only=False).astype(float)
                if np.isfinite(numbers).all():
                    ids.append(vec_id)
                    out.append(np.floor(scale * numbers).astype("<i8").tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(out, pa.binary())], names=["vec_id", "vector"])

    return vectors.select("vec_id", "embedding").mapInArrow(convert, "vec_id long, vector binary")


def top_inner_products(vectors: DataFrame, every: int = 100, k: int = 10, scale: float = 1024.0,
                       pivots: int = 48) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    Queries are the vectors whose vec_id is divisible by `every`. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    Vectors that are null or hold null or non-finite components take no part;
    a shorter vector counts as padded with zeros. Rows that repeat a vec_id
    are vectors of their own, and rows without one take no part.
    """
    spark = vectors.sparkSession
    rows = checkpointed(scaled_vectors(vectors.where("vec_id is not null"), scale)) \
        .withColumn("row", F.monotonically_increasing_id())
    size = (rows.agg(F.max(F.length("vector"))).first()[0] or 0) // 8
    # A bounded sample gives the pivots and each query's first threshold.
    sample = rows.orderBy(F.xxhash64("vec_id"), "row").limit(SAMPLE).toArrow()
    sampled, sampled_rows = unpack(sample["vector"], size), sample["row"].to_numpy()

    def norms(batches):
        for batch in batches:
            squares = (unpack(batch.column(0), size) ** 2).sum(axis=1)
            yield pa.record_batch([pa.array([squares.max(initial=0.0)])], names=["longest"])

    longest = rows.select("vector").mapInArrow(norms, "longest double").agg(F.max("longest")).first()[0] or 0.0
    centres = spread_pivots(levelled(sampled, longest), pivots) if len(sampled) else np.zeros((1, size + 1))

    def key(batches):
        for batch in batches:
            away = distances(levelled(unpack(batch.column(1), size), longest), centres)
            pivot = away.argmin(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(pivot), pa.array(away[np.arange(len(away)), pivot])],
                                  names=["vec_id", "vector", "row", "pivot", "away"])

    index = checkpointed(
        rows.mapInArrow(key, "vec_id long, vector binary, row long, pivot long, away double")
        .repartitionByRange("pivot", "away", "row").sortWithinPartitions("pivot", "away", "row"))
    asked = rows.where(F.col("vec_id") % every == 0)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toArrow()
        queries, own = unpack(part["vector"], size), part["row"].to_numpy()
        first = products(queries, sampled).astype(float)
        first[own[:, None] == sampled_rows] = -np.inf
        least = np.sort(first, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(queries), -np.inf)
        to_pivots = distances(np.column_stack([queries, np.zeros(len(queries))]), centres)
        shared = spark.sparkContext.broadcast((queries, own, to_pivots, least, part["vec_id"].to_numpy()))

        def search(batches, shared=shared):
            queries, own, to_pivots, least, names = shared.value
            least = least.copy()
            for batch in batches:
                ids, rows, pivot, away = (batch.column(i).to_numpy() for i in (0, 2, 3, 4))
                hits = search_rings(unpack(batch.column(1), size), ids, rows, pivot, away, queries, own,
                                    to_pivots, longest, least, k)
                yield pa.record_batch([pa.array(own[hits[:, 0]]), pa.array(names[hits[:, 0]]),
                                       pa.array(hits[:, 2]), pa.array(hits[:, 1])],
                                      names=["query", "query_id", "vec_id", "score"])

        hits = index.mapInArrow(search, "query long, query_id long, vec_id long, score long")
        by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        hits = hits.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        hits = checkpointed(hits) if blocks > 1 else hits
        found = hits if found is None else found.union(hits)
    return found.select("query_id", "rank", "vec_id", "score")
