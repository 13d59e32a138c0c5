"""Reading corpus tables, and the sampling and batching that models share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts are worked on in slices of this many rows and, unless a single one is longer, bytes. So a task holds few of them as
# Python objects, however long they are.
SLICE_ROWS = 256
SLICE_BYTES = 4_000_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batches that hold few rows and, where it has texts or lists, few bytes in their first column."""
    for batch in batches:
        column, start = batch.column(0), 0
        width = 1 if pa.types.is_string(column.type) or pa.types.is_binary(column.type) else 4
        sized = len(column) and (width == 1 or pa.types.is_list(column.type))
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] if sized else None
        while start < batch.num_rows:
            stop = min(start + rows, batch.num_rows)
            if sized:
                stop = min(stop, max(start + 1, int(np.searchsorted(ends, ends[start] + size // width, side="right")) - 1))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(docs: DataFrame, text: str, columns: list[str], work: Callable[[pa.Array], list[pa.Array]],
              together: int = SLICE_ROWS, **added: str) -> DataFrame:
    """The named columns of every document beside those that ``work`` gives for
    a slice of texts (as bytes, at most ``together``); ``added`` holds their names
    and types. A named column gives way to an added one of the same name."""
    columns = [c for c in columns if c not in added]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, together):
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *work(batch.column(0))], names=[*columns, *added])

    rows = docs.select(F.col(text).cast("string").cast("binary").alias("_text"), *(F.col(f"`{c}`") for c in columns))
    types = {c: rows.schema[c].dataType.simpleString() for c in columns} | added
    return rows.mapInArrow(each, ", ".join(f"`{name}` {kind}" for name, kind in types.items()))


def third_held_out(key: str) -> Column:
    """True for the third of the keys that is kept out of training."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def sample_per_label(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of every label (all, if it has fewer), chosen by a
    hash of the key, so that the same table gives the same sample. Rows
    without a label or key are left out."""
    rows = rows.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    shares = rows.groupBy(label).agg((F.lit(size) / F.count(F.lit(1))).alias("_share"))
    drawn = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_003)) / 1_000_003.0
    # One row per distinct label, so the broadcast stays tiny.
    return rows.join(F.broadcast(shares), label).filter(drawn < F.col("_share")).drop("_share")
