"""Exact top-k search by inner product over whole-number vectors.

Vectors are summarised at several resolutions: cut into 1, 4 or 16 segments,
each by its mean and deviation. Two vectors are at least as far apart as these
statistics are, so they bound the inner product from above. Going from coarse
to fine, candidates whose bound is below a query's k-th best score so far are
dropped, and only the survivors are multiplied out.

Queries and candidates are packed into blocks, and every block of candidates
meets every block of queries in a task of its own; the best of the blocks are
then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

# Candidates and queries in a block.
BLOCK = 8192
QUERIES = 2048

SEGMENTS = (1, 4, 16)

# Candidates with the highest coarse bounds, scored first to have a threshold, per result wanted.
FIRST = 8

# Allowance for rounding in the bounds, relative to the norms.
SLACK = 1e-9


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that the inner product
    of two such rows bounds that of the vectors from above."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    width = np.sqrt([p.shape[1] for p in parts])
    means = np.stack([p.mean(axis=1) for p in parts], axis=1) * width
    return np.concatenate([means, np.stack([p.std(axis=1) for p in parts], axis=1) * width], axis=1)


def _scores(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products; whole numbers stay exact, in long arithmetic where doubles could round."""
    if np.abs(candidates).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 2.0**53:
        return (candidates @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(query, c)) for c in candidates]
    return np.array([max(-2**63, min(2**63 - 1, x)) for x in exact], np.int64)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, query_rows: np.ndarray,
                 rows: np.ndarray, k: int) -> Iterator[tuple[int, int, int, int]]:
    """(query id, query row, id, score) of each query's k best vectors here, other than its own row."""
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    norms = np.linalg.norm(vectors, axis=1)
    for q, query in enumerate(queries):
        slack = SLACK * np.linalg.norm(query) * norms + 1e-6
        left = np.flatnonzero(rows != query_rows[q])
        bound = levels[0][1][left] @ levels[0][0][q] + slack[left]
        first = left[np.argsort(-bound)[:FIRST * k]]
        scores = _scores(query, vectors[first])
        least = np.sort(scores)[-k] if len(scores) >= k else -np.inf
        for own, others in levels:
            left = left[others[left] @ own[q] + slack[left] >= least]
        scores = _scores(query, vectors[left])
        for i in np.lexsort((ids[left], -scores))[:k]:
            yield int(query_ids[q]), int(query_rows[q]), int(ids[left[i]]), int(scores[i])


def usable(vector: str) -> Column:
    """True for vectors with components, none of them NULL or not finite."""
    x = F.col(vector)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.coalesce(x.isNotNull() & (F.size(x) > 0) & F.forall(x, finite), F.lit(False))


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``vector``: arrays of whole numbers as doubles. Returns (query_id, rank,
    vec_id, score): for every row that ``is_query`` holds for, the k other rows
    with the highest inner products (all, if fewer), ties to the smaller key.
    Only vectors of the same length are compared; rows whose vector is not
    usable or whose key is NULL take no part. Repeated keys are rows of their
    own. A score beyond the range of long is its limit."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.filter(usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("length"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    # The numbers tell repeated rows apart; once stored, they stay the same when a task is run again.
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = -(-n // BLOCK) or 1, -(-asking // QUERIES) or 1

    def part(name: str, others: str, count: int, other_count: int, asks: bool) -> DataFrame:
        return (rows.filter("asks") if asks else rows).select(
            "length", F.pmod(F.xxhash64("row"), F.lit(count)).alias(name),
            F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(others), F.lit(asks).alias("asks"), "id", "row", "vector")

    both = part("queries", "candidates", query_blocks, blocks, True).unionByName(
        part("candidates", "queries", blocks, query_blocks, False))

    def search(block: pa.Table) -> pa.Table:
        def arrays(asks: bool) -> list[np.ndarray]:
            some = block.filter(pc.equal(block["asks"], asks)).combine_chunks()
            flat = pc.list_flatten(some["vector"]).to_numpy().astype(np.float64)
            return [some["id"].to_numpy(), some["row"].to_numpy(), flat.reshape(some.num_rows, -1) if some.num_rows else None]

        (query_ids, query_rows, queries), (ids, own, candidates) = arrays(True), arrays(False)
        found = [] if queries is None or candidates is None else [
            *search_block(query_ids, queries, ids, candidates, query_rows, own, k)]
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(4)],
                        names=["query_id", "query_row", "vec_id", "score"])

    best = both.groupBy("length", "queries", "candidates").applyInArrow(
        search, "query_id long, query_row long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
