"""Stored tables that take changes as small additions::

    <table>/data/write=<number>-<id>/part-*.parquet   rows
    <table>/keys/write=<number>-<id>/part-*.parquet   keys whose rows of earlier writes count no more

A merge writes about as much as it changes, however large the table is, and
leaves all other rows in their files. Readers skip the rows that later writes
replaced. ``compact`` rewrites a table once its additions have grown to a share
of it, into files of even size, so their number follows the table's.

Commits and their limits (one writer at a time) are those of ``store``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import dealt
from ledgerline.sources import store
from ledgerline.sources.store import WRITE


def exists(spark: SparkSession, path: str) -> bool:
    return store.newest(spark, path) is not None


def _write(df: DataFrame, path: str, keys: DataFrame | str | None, kept: list[str]) -> DataFrame:
    spark = df.sparkSession
    # Named in the order of writing; the letter keeps Spark from reading the name as a number.
    last = max((e.split("=w")[1] for e in store.committed(spark, path)), default="-1-").rsplit("-", 1)[0]
    write = f"{WRITE}=w{int(last) + 1:012d}-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/data/{write}")
    written = spark.read.schema(df.schema).parquet(f"{path}/data/{write}")
    if keys is not None:
        keys = written.select(keys) if isinstance(keys, str) else keys.distinct()
        keys.write.parquet(f"{path}/keys/{write}")
        kept = [*kept, f"keys/{write}"]
    store.commit(spark, path, [*kept, f"data/{write}"])
    return written


def rewrite(df: DataFrame, path: str) -> None:
    """Let the table hold the rows of ``df`` alone."""
    _write(df, path, None, [])


def replace_rows(df: DataFrame, path: str, keys: DataFrame | str) -> DataFrame:
    """Take the rows of ``keys`` (NULL is a key too) out of the table and put those of ``df`` in.

    If ``df`` has one row for each key, name the column instead: its values are then
    read from what was written, so ``df`` is worked out only once. Returns the rows
    of ``df`` as they are stored."""
    return _write(df, path, keys, store.committed(df.sparkSession, path))


def _same(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in columns])


def _files(spark: SparkSession, path: str, kind: str, entries: list[str]) -> DataFrame | None:
    folders = [f"{path}/{e}" for e in entries if e.startswith(f"{kind}/")]
    return spark.read.option("basePath", f"{path}/{kind}").parquet(*folders) if folders else None


def _size(spark: SparkSession, path: str, entries: list[str]) -> int:
    return sum(length for e in entries for _, length, _ in store.files(spark, f"{path}/{e}"))


# Keys take many times their file's size in memory. More bytes of them than this are shuffled, not sent through the driver.
BROADCAST_KEYS = 1 << 20


def _long(spark: SparkSession, path: str, entries: list[str]) -> bool:
    return _size(spark, path, [e for e in entries if e.startswith("keys/")]) > BROADCAST_KEYS


def _replaced(spark: SparkSession, path: str, entries: list[str]) -> DataFrame | None:
    """The keys that these writes replaced, ready to be joined to rows."""
    keys = _files(spark, path, "keys", entries)
    return keys.hint("merge") if keys is not None and _long(spark, path, entries) else keys


def _rows(spark: SparkSession, path: str, entries: list[str]) -> DataFrame:
    rows, replaced = _files(spark, path, "data", entries), _replaced(spark, path, entries)
    if rows is None:
        raise FileNotFoundError(f"no table at {path}")
    if replaced is None:
        return rows
    columns = [c for c in replaced.columns if c != WRITE]
    if _long(spark, path, entries):
        # In a struct NULL equals NULL, so both sides can be dealt by the very key that they are joined on.
        key = F.struct(*columns)
        rows = dealt(rows.withColumn("_key", key), "_key")
        replaced = dealt(replaced.select(key.alias("_key"), WRITE), "_key").hint("merge")
        return rows.join(replaced, (rows["_key"] == replaced["_key"]) & (rows[WRITE] < replaced[WRITE]), "left_anti").drop("_key")
    return rows.join(replaced, _same(rows, replaced, columns) & (rows[WRITE] < replaced[WRITE]), "left_anti")


def read(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """The table as of its newest commit, or as of the one named."""
    return _rows(spark, path, store.committed(spark, path, version)).drop(WRITE)


def compact(spark: SparkSession, path: str, key: str, share: float = 0.5) -> None:
    """Rewrite the table, if what was added to its first write is larger than
    this share of it. Rows with the same key come to lie together."""
    entries = store.committed(spark, path)
    first, *added = sorted(entries, key=lambda e: (e.split("=w")[1], e))
    if added and _size(spark, path, added) > share * _size(spark, path, [first]):
        rewrite(read(spark, path).hint("rebalance", key), path)


def count_changes(spark: SparkSession, path: str, key: list[str], since: str) -> DataFrame:
    """One row with rows_inserted, rows_updated, rows_deleted and rows_total: what
    became of the table, whose rows ``key`` identifies, since a commit. Only
    rows of the keys replaced since then are compared."""
    then, now = store.committed(spark, path, since), store.committed(spark, path)
    new = [e for e in now if e not in then]
    before, table = _rows(spark, path, then), _rows(spark, path, now)
    after = table.filter(F.col(WRITE).isin([e.split("=")[1] for e in new]))
    if set(then) <= set(now):
        replaced = _replaced(spark, path, new)
        before = before.limit(0) if replaced is None else before.join(
            replaced, _same(before, replaced, [c for c in replaced.columns if c != WRITE]), "left_semi")
    rest = [c for c in table.columns if c not in (*key, WRITE)]
    side = lambda df, is_new: df.select(*key, F.struct(*rest).alias("row"), F.lit(is_new).alias("is_new"))
    keys = side(before, False).unionByName(side(after, True)).groupBy(*key).agg(
        F.bool_or(~F.col("is_new")).alias("old"), F.bool_or("is_new").alias("new"),
        F.min("row").eqNullSafe(F.max("row")).alias("same"))
    return keys.agg(
        F.count_if(~F.col("old")).alias("rows_inserted"), F.count_if(F.col("old") & F.col("new") & ~F.col("same")).alias("rows_updated"),
        F.count_if(~F.col("new")).alias("rows_deleted")).withColumn("rows_total", table.agg(F.count(F.lit(1))).scalar())
