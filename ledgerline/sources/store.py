"""Publishing models as stored tables with atomic replacement.

A stored table is a folder of immutable versions::

    <root>/<layer>/<name>/v<millis>-<nonce>/part-*.parquet  (+ _SUCCESS)

A write goes to a brand-new version folder; Spark's output committer writes
``_SUCCESS`` only after every task has committed, and readers always take
the newest version that has it. A reader therefore sees either the previous
table or the new one, never a half-written one, and a job killed mid-write
leaves only an uncommitted folder that no reader picks. Old versions are
kept for time travel and rollback.

File-system calls go through Hadoop's ``FileSystem`` so the same code works
on local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of every file under ``path`` (or of the file itself)."""
    fs, p = _fs(spark, path)
    found, each = [], fs.listFiles(p, True)
    while each.hasNext():
        status = each.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Where the tables built from ``source_dir`` live: the session's
    ``ledgerline.warehouse`` setting, else a folder under the shared
    checkpoint folder keyed by the source location."""
    configured = spark.conf.get("ledgerline.warehouse", None)
    if configured:
        return configured.rstrip("/")
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/ledgerline-warehouse/{digest}"


def table_path(root: str, name: str, layer: str | None = None) -> str:
    layer = (layer or "analytics").strip()
    return f"{root}/{layer}/{name.strip()}"


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    return [v for v in list_dirs(spark, path) if v.startswith("v") and exists(spark, f"{path}/{v}/{SUCCESS}")]


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path``; returns the
    version folder. Readers switch to it only once it is committed."""
    version = f"{path}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of the table at ``path``."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(f"{path}/{versions[-1]}")


def mkdir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


# ---------------------------------------------------------------- tables whose partitions are replaced
#
#   <table>/data/<column>=<value>/write=<id>/part-*.parquet
#   <table>/manifests/<number>-<id>
#
# A write adds files beside the old ones; the table is what its newest manifest lists. The manifest appears by one rename,
# so a reader sees all of a write or nothing, and a writer that stops midway leaves the table as it was. One writer at a time.

WRITE = "write"


def _manifests(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _fs(spark, f"{path}/manifests")
    return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName()[0] != ".") if fs.exists(folder) else []


def newest(spark: SparkSession, path: str) -> str | None:
    """Name of the newest commit, None before the first."""
    return next(reversed(_manifests(spark, path)), None)


def committed(spark: SparkSession, path: str, version: str | None = None) -> list[str]:
    """What the table consists of, as of its newest commit or the one named."""
    if not (version := version or newest(spark, path)):
        return []
    fs, manifest = _fs(spark, f"{path}/manifests/{version}")
    stream = fs.open(manifest)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
    finally:
        stream.close()


def commit(spark: SparkSession, path: str, entries: list[str]) -> None:
    """Let the table consist of ``entries`` from now on."""
    name = f"{len(_manifests(spark, path)):012d}-{uuid.uuid4().hex}"
    fs, draft = _fs(spark, f"{path}/manifests/.{name}")
    stream = fs.create(draft, True)
    stream.write(bytearray("\n".join(sorted(entries)), "utf-8"))
    stream.close()
    if not fs.rename(draft, _fs(spark, f"{path}/manifests/{name}")[1]):
        raise OSError(f"could not commit {path}/manifests/{name}")


def has_partitions(spark: SparkSession, path: str) -> bool:
    return newest(spark, path) is not None


def read_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The table as of its newest commit; no rows if that left no partition."""
    if not (partitions := committed(spark, path)):
        return spark.read.parquet(f"{path}/columns")
    data = f"{path}/data"
    return spark.read.option("basePath", data).parquet(*(f"{data}/{p}" for p in partitions)).drop(WRITE)


def replace_partitions(df: DataFrame, path: str, *columns: str, only: set[str] | None = None,
                       gather: bool = True) -> None:
    """Replace the partitions that ``df`` has rows for, in one commit. With
    ``only``, partitions of other values than these leave the table too.

    Rows of a partition come together first, so that not every task adds a file
    to every partition. Without ``gather`` they are written from where they are,
    which spares a large table the shuffle."""
    spark, write = df.sparkSession, uuid.uuid4().hex
    if not exists(spark, f"{path}/columns/{SUCCESS}"):
        df.limit(0).write.mode("overwrite").parquet(f"{path}/columns")
    rows = df.hint("rebalance", *columns) if gather else df  # Spark deals a large partition to several tasks
    rows.withColumn(WRITE, F.lit(write)).write.mode("append").partitionBy(*columns, WRITE).parquet(f"{path}/data")
    fs, pattern = _fs(spark, f"{path}/data/{'*/' * len(columns)}{WRITE}={write}")
    root = fs.makeQualified(_fs(spark, f"{path}/data")[1]).toString()
    new = [s.getPath().toString()[len(root) + 1:] for s in fs.globStatus(pattern) or []]
    table = {p.rsplit("/", 1)[0]: p for p in [*committed(spark, path), *new]}
    if only is not None:
        table = {k: p for k, p in table.items() if k.split("=", 1)[1] in only}
    commit(spark, path, [*table.values()])
