"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors again and again by their projection on a random
direction. Vectors near a split go to both sides, so close ones are seldom
parted, and what one tree parts another keeps together. Vectors are compared
within leaves only, and every link is verified by the exact cosine.

The trees are grown on a bounded sample, then every vector is dropped down all
of them. A pair that shares several leaves is counted in the first of them
alone, so no list of pairs has to be made distinct: a leaf returns each
vector's number of links and just the links that join parts of the leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.groups import join_spread, smallest_members
from ledgerline.llm.tables import slices
from ledgerline.llm.vector_search import usable
from ledgerline.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class ForestSettings:
    """trees: number of trees. sample: vectors that they are grown on, at most
    about. leaf: sampled vectors at which a node is split no further, for a
    corpus no larger than the sample; a larger one gets deeper trees, down to
    ``least_leaf``. spill: vectors whose projection is this near to a split go to both
    sides, in units of 1 / sqrt(dimension), as projections of unit vectors and their differences shrink by it.
    compared: vectors of a leaf that a task compares at once."""

    trees: int = 6
    sample: int = 20_000
    leaf: int = 256
    least_leaf: int = 16
    spill: float = 0.12
    compared: int = 2048
    seed: int = 11


@dataclass
class Tree:
    """Nodes in lists: direction (rows), threshold, and children; a child below
    0 is the leaf -1 - child."""

    directions: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaves: int

    def leaves_of(self, vectors: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, leaf) for every leaf that each vector falls into."""
        found, waiting = [], [(0 if len(self.children) else -1, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                found.append((rows, np.full(len(rows), -1 - node)))
                continue
            side = vectors[rows] @ self.directions[node] - self.thresholds[node]
            waiting += [(self.children[node][0], rows[side <= spill]), (self.children[node][1], rows[side > -spill])]
        return np.concatenate([r for r, _ in found]), np.concatenate([x for _, x in found])


def grow(vectors: np.ndarray, leaf: int, spill: float, rng: np.random.Generator) -> Tree:
    directions, thresholds, children, leaves = [], [], [], 0

    def split(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf:
            direction = rng.standard_normal(vectors.shape[1])
            direction /= np.linalg.norm(direction)
            side = vectors[rows] @ direction
            middle = float(np.median(side))
            low, high = rows[side <= middle + spill], rows[side > middle - spill]
            if max(len(low), len(high)) < 0.9 * len(rows):  # a heap of equal vectors can't be split
                node = len(children)
                directions.append(direction), thresholds.append(middle), children.append([0, 0])
                children[node] = [split(low), split(high)]
                return node
        leaves += 1
        return -leaves

    split(np.arange(len(vectors)))
    return Tree(np.array(directions), np.array(thresholds), np.array(children, int).reshape(-1, 2), leaves)


def earlier_leaves(leaf: int, counts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Which leaves before ``leaf`` each row is in, as packed bits. ``leaves``
    lists those of all rows, one row after another, ``counts`` of each."""
    before = leaves < leaf
    names, column = np.unique(leaves[before], return_inverse=True)
    bits = np.zeros((len(counts), len(names)), bool)
    bits[np.repeat(np.arange(len(counts)), counts)[before], column] = True
    return np.packbits(bits, axis=1)


def compare_leaf(first: tuple, second: tuple | None, least: float) -> tuple[dict[int, int], list[tuple[int, int]]]:
    """``first`` and ``second``: (ids, copies, unit vectors, earlier leaves) of a
    leaf's rows. Among the first, or between both, counts each id's links to
    others that no earlier leaf has seen, weighted by copies, and returns the
    links that join parts not joined before."""
    ids, copies, units, earlier = first
    other_ids, other_copies, other_units, other_earlier = second or first
    links, joins, parent = {}, [], {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for start in range(0, len(ids), 256):
        near = units[start:start + 256] @ other_units.T >= least
        i, j = np.nonzero(near)
        i += start
        if second is None:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 16_384):
            a, b = i[at:at + 16_384], j[at:at + 16_384]
            own = ~(earlier[a] & other_earlier[b]).any(axis=1)
            a, b = a[own], b[own]
            for rows, names, more in ((a, ids, other_copies[b]), (b, other_ids, copies[a])):
                total = np.bincount(rows, weights=more, minlength=0)
                for r in np.flatnonzero(total):
                    links[int(names[r])] = links.get(int(names[r]), 0) + int(total[r])
            for x, y in zip(ids[a].tolist(), other_ids[b].tolist()):
                if (p := root(x)) != (q := root(y)):
                    parent[p] = q
                    joins.append((x, y))
    return links, joins


def near_duplicate_vectors(vectors: DataFrame, least: float, key: str = "vec_id", vector: str = "embedding",
                           settings: ForestSettings = ForestSettings()) -> DataFrame:
    """One row per row of ``vectors``: the key, ``n_links`` (other rows found
    with a cosine of ``least`` or more), ``component_id`` (smallest key that
    links reach, the row's own included) and ``kept`` (whether that is the
    row's own key). Vectors that are NULL, zero, or hold NULL or non-finite
    components have no links; nor do vectors of different lengths."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(usable("vector") & F.exists("vector", lambda c: c != 0), F.col("vector")))
    rows = rows.withColumn("node", F.xxhash64("vector"))
    # Equal vectors are one node of the search.
    nodes = rows.filter(F.col("vector").isNotNull()).groupBy("node", "vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("key").alias("least")).withColumn("length", F.size("vector")).checkpoint()
    found = _compare(_drop(nodes, _grow_forest(nodes, settings), settings), least, settings).checkpoint()
    linked = found.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = smallest_members(nodes.select("node", "least"), found.filter("b is not null").select("a", "b"))
    described = nodes.select("node", "copies").join(linked, "node", "left").join(groups, "node")
    named = rows.select("key", F.when(F.col("vector").isNotNull(), F.col("node")).alias("node"))
    result = join_spread(named, described, "node", "key")
    component = F.coalesce("group", "key")
    return result.select(
        F.col("key").alias(key), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"))


def _units(vectors: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(rows, -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _grow_forest(nodes: DataFrame, settings: ForestSettings) -> dict[int, list[Tree]]:
    """Trees for each length of vector, grown on a sample of the nodes."""
    n = nodes.count()
    share = min(1.0, settings.sample / max(n, 1))
    leaf = max(settings.least_leaf, int(settings.leaf * share))
    sample = nodes.filter(F.pmod("node", F.lit(1_000_003)) < share * 1_000_003).select("length", "vector", "node").toPandas()
    rng, forest = np.random.default_rng(settings.seed), {}
    for length, rows in sample.sort_values("node").groupby("length"):
        units = _units(pa.array(rows["vector"].tolist(), pa.list_(pa.float64())), len(rows))
        forest[int(length)] = [grow(units, leaf, settings.spill / np.sqrt(length), rng) for _ in range(settings.trees)]
    return forest


def _drop(nodes: DataFrame, forest: dict[int, list[Tree]], settings: ForestSettings) -> DataFrame:
    """A row for every leaf that a node falls into. Leaves are numbered through
    all trees; ``leaves`` lists all those of the node. Lengths that the sample
    lacks have one leaf."""
    shared = nodes.sparkSession.sparkContext.broadcast(forest)  # bounded by the size of the sample

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            lengths = batch.column(3).to_numpy()
            for length in np.unique(lengths):
                some = batch.take(pa.array(np.flatnonzero(lengths == length)))
                units, first, pairs = _units(some.column(1), some.num_rows), 0, []
                for tree in shared.value.get(int(length), [Tree(np.empty(0), np.empty(0), np.empty((0, 2), int), 1)]):
                    row, leaf = tree.leaves_of(units, settings.spill / np.sqrt(length))
                    pairs.append(np.stack([row, leaf + first]))
                    first += tree.leaves
                row, leaf = np.concatenate(pairs, axis=1)
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order].astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=some.num_rows))]).astype(np.int32)
                leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf))
                yield pa.RecordBatch.from_arrays([*some.columns, leaves], names=[*batch.schema.names, "leaves"])

    return nodes.select("node", "vector", "copies", "length").mapInArrow(
        drop, "node long, vector array<double>, copies long, length int, leaves array<int>").withColumn("leaf", F.explode("leaves"))


def _compare(dropped: DataFrame, least: float, settings: ForestSettings) -> DataFrame:
    """(a, b, links): with b NULL, a number of links of node a; else a link
    that joins two parts of a leaf. A large leaf is compared in parts."""
    large = dropped.groupBy("length", "leaf").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") > settings.compared).select("length", "leaf", F.ceil(F.col("n") / settings.compared).cast("int").alias("parts"))
    parts, part = F.coalesce("parts", F.lit(1)), F.col("part")
    dealt = dropped.join(large, ["length", "leaf"], "left").select(
        "*", F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")).select(
        "length", "leaf", F.least(part, "other").alias("low"), F.greatest(part, "other").alias("high"), "part", "node",
        "copies", "vector", "leaves")

    def compare(leaf: pa.Table) -> pa.Table:
        low, high = leaf["low"][0].as_py(), leaf["high"][0].as_py()

        earlier = earlier_leaves(leaf["leaf"][0].as_py(), pc.list_value_length(leaf["leaves"]).to_numpy(),
                                 pc.list_flatten(leaf["leaves"]).to_numpy())

        def side(part: int) -> tuple:
            own = leaf["part"].to_numpy() == part
            some = leaf.filter(pa.array(own))
            units = _units(some["vector"], len(some)) if len(some) else np.empty((0, leaf["length"][0].as_py()))
            return some["node"].to_numpy(), some["copies"].to_numpy(), units, earlier[own]

        links, joins = compare_leaf(side(low), side(high) if high > low else None, least)
        return pa.table({"a": pa.array([*links, *(a for a, _ in joins)], pa.int64()),
                         "b": pa.array([None] * len(links) + [b for _, b in joins], pa.int64()),
                         "links": pa.array([*links.values()] + [0] * len(joins), pa.int64())})

    return dealt.groupBy("length", "leaf", "low", "high").applyInArrow(compare, "a long, b long, links long")
