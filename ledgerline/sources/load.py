"""Typed bulk load of the raw sources with a quarantine for broken rows.

Each source is read with its declared schema. A row whose key or a required
column is NULL goes to quarantine with the first failing column as reason;
every other row loads unchanged (no trimming, recasing or deduplication).
A declared default fills a column only when the input lacks the column
entirely, never a NULL value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources import store
from ledgerline.sources.schemas import REQUIRED_COLUMNS, SOURCE_NAMES, SOURCE_SCHEMAS, key_column
from ledgerline.sources.tables import source_path

QUARANTINE = "_quarantine"


def _defaults(load_time: Column) -> dict[str, dict[str, Column]]:
    """Declared column defaults: load time, load date and the 'active' status."""
    every = {"created_at": load_time}
    return {
        **{t: dict(every) for t in SOURCE_NAMES},
        "contracts": {**every, "contract_start": F.to_date(load_time), "contract_status": F.lit("active")},
        "customers": {**every, "signup_date": F.to_date(load_time)},
    }


def typed_source(spark: SparkSession, base: str, table: str, load_time: Column) -> DataFrame:
    """The source with declared types; absent columns take their default."""
    path = source_path(spark, base, table)
    declared = SOURCE_SCHEMAS[table]
    file_fields = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    present = set(file_fields)
    kept = [f for f in declared.fields if f.name in present]
    if all(file_fields[f.name] == f.dataType for f in kept):
        raw = spark.read.schema(T.StructType(kept)).parquet(path)  # the declared schema, no inference
    else:
        raw = spark.read.parquet(path)  # stored types differ: cast below
    defaults = _defaults(load_time)[table]
    cols = []
    for field in SOURCE_SCHEMAS[table].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def rejection_reason(table: str) -> Column:
    """First required column that is NULL, as 'null <column>'; NULL if none."""
    reason = None
    for c in (key_column(table),) + REQUIRED_COLUMNS[table]:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"null {c}")) if reason is None else reason.when(cond, F.lit(f"null {c}"))
    return reason


def load_sources(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Load the six sources into ``root/oltp``, quarantine broken rows into
    ``root/oltp/_quarantine`` and return counts per table. Every run writes
    new committed versions, so a rerun replaces the previous load."""
    load_time = F.current_timestamp().cast("timestamp_ntz")
    rejected_parts = []
    for table in SOURCE_NAMES:
        rows = typed_source(spark, base, table, load_time).withColumn("_reason", rejection_reason(table))
        store.publish_table(rows.filter(F.col("_reason").isNull()).drop("_reason"),
                            store.table_path(root, table, "oltp"))
        rejected_parts.append(rows.filter(F.col("_reason").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*[F.col(f.name) for f in SOURCE_SCHEMAS[table].fields])).alias("row")))
    store.publish_table(reduce(DataFrame.unionByName, rejected_parts), store.table_path(root, QUARANTINE, "oltp"))
    return load_counts(spark, base, root)


def load_counts(spark: SparkSession, base: str, root: str) -> DataFrame:
    """rows_read per source, counted in the input, and rows_loaded and
    rows_rejected, counted in the stored load."""
    read = reduce(DataFrame.unionByName, [
        spark.read.parquet(source_path(spark, base, t)).agg(F.count(F.lit(1)).alias("rows_read"))
        .select(F.lit(t).alias("table_name"), "rows_read") for t in SOURCE_NAMES])
    quarantine = store.read_table(spark, store.table_path(root, QUARANTINE, "oltp"))
    rejected = quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    loaded = reduce(DataFrame.unionByName, [
        store.read_table(spark, store.table_path(root, t, "oltp")).agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(t).alias("table_name"), "rows_loaded") for t in SOURCE_NAMES
    ])
    j = read.join(loaded, "table_name").join(rejected, "table_name", "left")
    r = F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("long")
    return j.select("table_name", "rows_read",
                    F.col("rows_loaded").cast("long").alias("rows_loaded"), r.alias("rows_rejected"))
