"""What stored tables hold after rebuilds, repeated merges and writes that stop midway."""

import os

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import refresh
from ledgerline.plans.models import Book
from ledgerline.sources import merged, store


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


class Stopped(Exception):
    """Stands for the loss of the driver in the middle of a job."""


def stop_at_commit(monkeypatch, number):
    """Let the commit of this number, counted from now, fail."""
    commits, commit = iter(range(1, 99)), store.commit

    def failing(*args):
        if next(commits) == number:
            raise Stopped
        commit(*args)

    monkeypatch.setattr(store, "commit", failing)


def test_merges_write_their_own_size_until_the_table_is_compacted(spark, tmp_path):
    path = str(tmp_path / "table")
    table = lambda low, high, value: spark.range(low, high).select(
        F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit(value).alias("value"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    merged.rewrite(table(0, 20_000, "old"), path)
    first = store.committed(spark, path)
    began = store.newest(spark, path)
    size = lambda: sum(length for name, length, _ in store.files(spark, path) if name.endswith(".parquet"))
    before = size()
    merged.replace_rows(table(0, 10, "new"), path, table(0, 15, "").select("id"))  # the key 0 is NULL here
    assert size() - before < before / 50 and set(first) < set(store.committed(spark, path))
    merged.compact(spark, path, "id")
    assert set(first) < set(store.committed(spark, path))  # too little was added to rewrite it
    found = merged.read(spark, path)
    assert found.count() == 19_995 and found.filter("value = 'new'").count() == 10 and found.filter("id is null").count() == 1
    assert merged.count_changes(spark, path, ["id"], began).first() == (0, 10, 5, 19_995)
    merged.compact(spark, path, "id", share=0)
    assert len(store.committed(spark, path)) == 1 and rows(merged.read(spark, path)) == rows(found)
    assert merged.count_changes(spark, path, ["id"], began).first() == (0, 10, 5, 19_995)
    assert merged.read(spark, path, began).count() == 20_000


def test_large_partition_is_written_by_several_tasks(spark, tmp_path):
    path, setting = str(tmp_path / "table"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    df = spark.range(0, 40_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(3).alias("batch_id"))
    spark.conf.set(setting, "200KB")
    try:
        store.replace_partitions(df, path, "batch_id")
    finally:
        spark.conf.unset(setting)
    assert len(store.files(spark, f"{path}/data/batch_id=3")) > 3
    assert store.read_partitions(spark, path).count() == 40_000


def test_partitioned_table_without_rows_can_be_read(spark, tmp_path):
    path = str(tmp_path / "table")
    store.replace_partitions(spark.range(0).withColumn("day", F.lit("a")), path, "day")
    assert store.read_partitions(spark, path).columns == ["id", "day"] and store.read_partitions(spark, path).count() == 0


def test_refresh_builds_anew_when_input_changed(spark, data_dir, tmp_path):
    source, root = str(tmp_path / "book"), str(tmp_path / "warehouse")
    tables = Book.read(spark, os.path.join(data_dir, "sf0.001")).sources.as_dict()
    for name, table in tables.items():
        table.write.parquet(f"{source}/{name}")
    built = lambda: {r.model: r.rows_written for r in refresh.refresh_models(
        spark, source, root, "2024-06-30", run_checks=False).collect()}
    before = built()
    tables["payments"].limit(100).write.mode("overwrite").parquet(f"{source}/payments")
    assert before["stg_payments"] == tables["payments"].count()
    assert built()["stg_payments"] == 100
