"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if over half of the document's word
shingles have it set in their hash. Documents whose fingerprints differ in few
bits are linked, and linked documents form groups.

Close fingerprints are found with BK-trees: a node's children are keyed by
their Hamming distance to it, so a search follows only the edges within its
radius. One tree over everything would neither fit a task nor prune much, so
the fingerprints are dealt into small trees first. With the 64 bits cut into
``max_bits + 2`` blocks, two fingerprints within ``max_bits`` agree on at least
two whole blocks. So there is one table of trees for each pair of blocks, and a
tree for each value of that pair; no link can be missed. Trees travel through
the shuffle, as their number grows with the corpus. Equal fingerprints are one
entry, and a tree hands on only the links that join parts of it, so a large
group of copies costs as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.groups import join_spread, smallest_members
from ledgerline.llm.tables import slices

BITS = 64

# A bucket with more fingerprints is searched in parts of this size, each pair of parts as a task of its own.
TREE_SIZE = 4096


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of UTF-8 text, A-Z in lower case. Words are
    what ASCII white space separates; a text with fewer words than a shingle
    is one shingle; one without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(gram), 42) for gram in grams], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, columns: list[str], text: str = "text") -> DataFrame:
    """The named columns of every document and its ``fingerprint``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([fingerprint(t, shingle) for t in batch.column(0).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], names=[*columns, "fingerprint"])

    rows = docs.select(F.col(text).cast("string").cast("binary").alias("_text"), *columns)
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns), "fingerprint long"])
    return rows.mapInArrow(compute, schema)


class BKTree:
    """Fingerprints by Hamming distance."""

    def __init__(self) -> None:
        self.root: int | None = None
        self.children: dict[int, dict[int, int]] = {}

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = value
        node = self.root
        self.children.setdefault(value, {})
        while distance := (node ^ value).bit_count():
            if (following := self.children[node].setdefault(distance, value)) == value:
                return
            node = following

    def within(self, value: int, radius: int) -> Iterator[int]:
        waiting = [] if self.root is None else [self.root]
        while waiting:
            node = waiting.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            edges = self.children[node]
            if len(edges) <= 2 * radius + 1:
                waiting += [child for d, child in edges.items() if abs(d - distance) <= radius]
            else:
                waiting += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]


def joining_links(first: Iterable[int], second: Iterable[int] | None, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that join parts not joined before: among
    ``first``, or between it and ``second`` if that is given."""
    tree, parent, links = BKTree(), {}, []

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    def search(value: int) -> None:
        for near in tree.within(value, radius):
            if (a := root(value)) != (b := root(near)):
                parent[a] = b
                links.append((value, near))

    for value in first:
        if second is None:
            search(value)
        tree.add(value)
    for value in second or ():
        search(value)
    return links


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """Rows of a sorted partition, cut where one of the first ``keys`` columns
    changes; runs of one row are left out."""
    rest = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(x) for x in zip(rest, columns)]
        new = np.zeros(len(columns[0]), bool)
        for c in columns[:keys]:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new)]
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                yield [c[start:end] for c in columns]
        rest = [c[cuts[-1]:] for c in columns]
    if rest is not None and len(rest[0]) > 1:
        yield rest


def close_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect every group of the distinct fingerprints in
    ``values`` (one long column) whose members are at most ``max_bits`` apart
    step by step."""
    edges = np.linspace(0, BITS, max_bits + 3).round().astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    masks = [signed(a | b) for a, b in combinations(blocks, 2)]
    value = F.col(values.columns[0])
    entries = values.select(value.alias("value"), F.explode(F.array(*(
        F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(masks)
    ))).alias("bucket")).select("bucket.*", "value")
    large = entries.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > TREE_SIZE).select(
        "pair", "bits", F.ceil(F.col("n") / TREE_SIZE).cast("int").alias("parts"))
    parts, part = F.coalesce("parts", F.lit(1)), F.col("part")
    dealt = entries.join(large, ["pair", "bits"], "left").select(
        "*", F.pmod(F.xxhash64("value"), parts).cast("int").alias("part"), F.explode(
            F.sequence(F.lit(0), parts - 1)).alias("other")).select(
        "pair", "bits", F.least(part, "other").alias("low"), F.greatest(part, "other").alias("high"), "part", "value")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, low, high, own, found in _runs(batches, 4):
            found = found.view(np.uint64)
            tree = found[own == low[0]].tolist()
            others = None if low[0] == high[0] else found[own == high[0]].tolist()
            if links := joining_links(tree, others, max_bits):
                ends = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    keys = ["pair", "bits", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long")


def near_duplicate_groups(prints: DataFrame, max_bits: int, member: str) -> DataFrame:
    """Adds ``group`` to rows with a ``fingerprint``: the smallest ``member``
    among all documents that links reach, the row itself included. A group
    whose members are all NULL has a NULL group."""
    members = prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min(member).alias("least")).checkpoint()
    groups = smallest_members(members, close_links(members.select("node"), max_bits))
    return join_spread(prints, groups.withColumnRenamed("node", "fingerprint"), "fingerprint", member)


def without_near_duplicates(docs: DataFrame, shingle: int, max_bits: int, key: str = "doc_id") -> DataFrame:
    """The documents with one of each group left, all columns as they were. The
    one with the smallest key stays (a NULL key counts as the largest; equal
    keys are told apart by a hash of the text), and of repeated rows one."""
    row_key = F.xxhash64(F.col(key), F.col("text"))
    prints = fingerprints(docs.withColumn("_row", F.struct(
        F.col(key).isNull().alias("missing"), F.col(key).alias("key"), row_key.alias("hash"))), shingle, ["_row"])
    prints = prints.checkpoint()
    kept = near_duplicate_groups(prints, max_bits, "_row").filter(F.col("_row") == F.col("group")).select(
        F.col("_row.hash").alias("_row_key")).distinct()
    columns = docs.columns
    return docs.withColumn("_row_key", row_key).join(kept, "_row_key").dropDuplicates(["_row_key"]).select(*columns)
