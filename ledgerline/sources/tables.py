"""Reading the raw source tables.

Sources are Parquet folders or files named after the table under one base
path. They are read with the declared schema, so the scan can prune columns
and push filters down to the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import store
from ledgerline.sources.schemas import SOURCE_NAMES, SOURCE_SCHEMAS


def source_path(spark: SparkSession, base: str, name: str) -> str:
    """Location of a source under ``base``: ``name.parquet`` if present, else ``name``."""
    candidate = f"{base.rstrip('/')}/{name}.parquet"
    if store.exists(spark, candidate):
        return candidate
    return f"{base.rstrip('/')}/{name}"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(spark, base, name))


@dataclass(frozen=True)
class Sources:
    """The six raw tables of one book, as lazy DataFrames."""

    regions: DataFrame
    reps: DataFrame
    customers: DataFrame
    deals: DataFrame
    contracts: DataFrame
    payments: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in SOURCE_NAMES}


def read_sources(spark: SparkSession, base: str) -> Sources:
    return Sources(**{n: read_source(spark, base, n) for n in SOURCE_NAMES})


def read_source_jdbc(spark: SparkSession, url: str, name: str, schema: str = "oltp",
                     properties: dict[str, str] | None = None, predicates: list[str] | None = None) -> DataFrame:
    """One source table from a relational database, cast to its declared types.

    ``predicates`` splits the read into one partition per predicate (for
    example ``["mod(abs(hashtext(id)), 16) = 0", ...]``), so a large table is
    read in parallel instead of through one connection.
    """
    props = dict(properties or {})
    table = f"{schema}.{name}" if schema else name
    if predicates:
        raw = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    else:
        raw = spark.read.jdbc(url, table, properties=props)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name].fields])


def read_sources_jdbc(spark: SparkSession, url: str, schema: str = "oltp", properties: dict[str, str] | None = None,
                      predicates: dict[str, list[str]] | None = None) -> Sources:
    """The six sources over JDBC; ``predicates`` maps a table to its split."""
    predicates = predicates or {}
    return Sources(**{n: read_source_jdbc(spark, url, n, schema, properties, predicates.get(n)) for n in SOURCE_NAMES})
