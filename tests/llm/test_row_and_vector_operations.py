"""Sharding, mixing, vector search and vector near-duplicates against brute force and their own laws."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import embedding_dedup, mixing, ring, vector_search


def test_shards_are_even_and_few_rows_move(spark):
    docs = spark.range(20_000).select("id", (F.col("id") % 7).alias("size")).union(
        spark.range(5000).select(F.lit(None), F.lit(1)))  # a fifth of the rows is the same
    found = ring.assign_shards(docs, 16).collect()
    shards = Counter(r.shard for r in found)
    assert len(found) == 25_000 and len(shards) == 16 and max(shards.values()) - min(shards.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in shards.items())
    grown = {r.id: r.shard for r in ring.assign_shards(docs, 17).collect() if r.id is not None}
    moved = sum(grown[r.id] != r.shard for r in found if r.id is not None) / 20_000
    assert moved < 0.35  # dealing by remainder would move 16 of 17 rows
    assert ring.assign_shards(docs.limit(0), 16).count() == 0


def test_mix_comes_near_its_targets(spark, odd_docs):
    docs = spark.range(30_000).select("id", F.when(F.col("id") % 10 < 6, "big").when(F.col("id") % 10 < 9, "mid").otherwise(
        F.lit(None)).alias("source"), (F.pmod(F.xxhash64("id"), F.lit(500)) + 1).alias("size"))
    sums = lambda: {r.source: r for r in mixing.mix_sources(docs, [1.0, 2.0, 3.0]).groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("copies") * F.col("size")).alias("taken"),
        F.max("copies").alias("most"), F.bit_xor(F.xxhash64("id", "copies")).alias("digest")).collect()}
    found = sums()
    total = sum(r["size"] for r in found.values())
    assert found[None].target == 3 * found[None]["size"]  # its half of the mix would be more than three times its size
    assert found["mid"].target == pytest.approx(2 * found["big"].target)
    assert sum(r.target for r in found.values()) == pytest.approx(total)
    assert all(abs(r.taken - r.target) < 0.005 * r.target and r.most <= 3 for r in found.values())
    assert sums() == found
    mixed = mixing.emit_mix(odd_docs, [1.0, 2.0, 3.0])
    assert mixed.columns == odd_docs.columns and 0 < mixed.count() <= 3 * odd_docs.count()
    assert mixing.emit_mix(odd_docs.limit(0), [1.0]).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-60, 60, (600, 12)).astype(float)
    vectors[100:140] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (900, None), (950, [None] * 12), (1000, [])]
    rows += [(1050, [float("nan")] * 12), (1100, [1.0, 2.0]), (None, vectors[0].tolist())]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 50 == 0, 5)
    ids = np.array([*range(600), 7])
    values = np.concatenate([vectors, vectors[7:8]])
    expected = set()
    for q in range(0, 600, 50):
        scores = values @ values[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected |= {(q, n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.top_k(spark.createDataFrame([], "vec_id long, vector array<double>"), F.lit(True), 5).count() == 0


@pytest.mark.parametrize(("leaf", "compared"), [(64, 2048), (64, 50), (16, 2048)])
def test_near_duplicate_vectors(spark, leaf, compared):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((300, 32))
    vectors = np.concatenate([centres, centres[:60] + 0.1 * rng.standard_normal((60, 32)), np.repeat(centres[:1], 150, 0),
                              centres[1] + 0.05 * rng.standard_normal((150, 32))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(-1, None), (-2, [0.0] * 32), (-3, [float("inf")] * 32)]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    settings = embedding_dedup.ForestSettings(leaf=leaf, compared=compared)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95, settings=settings).collect()}
    assert len(found) == len(rows)
    links = np.array([found[i].n_links for i in range(len(vectors))])
    true = near.sum(axis=1) - 1
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum()
    assert all(found[i].component_id == 0 for i in range(360, 510)) and found[0].kept and not found[360].kept
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in (-1, -2, -3))
