"""Rebuild every model in dependency order, each in its layer.

Each model is published as a new committed version (see ``store``) and the
next model reads the stored result, which cuts the lineage at every model
the way a warehouse build does. A run is identified by its inputs (source
files with their sizes and times, evaluation date, default layer); a marker
records each finished model, so a rerun after a stop skips what is done and
reads it back. A run that completed is closed: the next one builds anew. After the build the declared checks run over the stored
tables and their report is stored too.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_of_column
from ledgerline.plans import checks
from ledgerline.plans.models import Book
from ledgerline.sources import store
from ledgerline.sources.schemas import SOURCE_NAMES
from ledgerline.sources.tables import source_path

STAGING = ("stg_regions", "stg_reps", "stg_customers", "stg_deals", "stg_contracts", "stg_payments")
ANALYTICS = ("payment_log", "fct_billing_cycle", "contract_acq", "dim_contracts", "contract_status_current",
             "contract_status_historical")
# Models that always go to a named layer; the rest go to the default layer.
FIXED_LAYERS = {**{m: "staging" for m in STAGING}, "fct_billing_cycle": "analytics"}
PARTITIONS = {"contract_status_historical": ["snapshot_month_key"]}


def layer_of(model: str, default_layer: str) -> str:
    return FIXED_LAYERS.get(model, default_layer).strip()


CLOSED = "_closed"


def _open_run(spark: SparkSession, source_dir: str, root: str, as_of: str, default_layer: str) -> str:
    """Folder of the unfinished run over the same input, or of a new one."""
    files = [store.files(spark, source_path(spark, source_dir, name)) for name in SOURCE_NAMES]
    key = hashlib.sha1(repr((source_dir, files, as_of, default_layer)).encode()).hexdigest()[:16]
    number = 0
    while store.exists(spark, f"{root}/_runs/{key}-{number}/{CLOSED}"):
        number += 1
    return f"{root}/_runs/{key}-{number}"


def refresh_models(spark: SparkSession, source_dir: str, root: str, as_of: dt.date | str | None = None,
                   default_layer: str = "public", run_checks: bool = True) -> DataFrame:
    """Build and store all twelve models; returns model, layer, rows_written."""
    as_of_date = spark.range(1).select(as_of_column(as_of).alias("d")).first()["d"].isoformat()
    runs = _open_run(spark, source_dir, root, as_of_date, default_layer)
    done = {}
    for marker in store.list_dirs(spark, runs):
        model, _, version = marker.partition("@")
        done[model] = version
    book = Book.read(spark, source_dir)
    counts = []
    for model in STAGING + ANALYTICS:
        layer = layer_of(model, default_layer)
        path = store.table_path(root, model, layer)
        if model in done:
            version = f"{path}/{done[model]}"
        else:
            df = book.contract_status_current(as_of_date) if model == "contract_status_current" \
                else getattr(book, model)
            version = store.publish_table(df, path, PARTITIONS.get(model))
            store.mkdir(spark, f"{runs}/{model}@{version.rsplit('/', 1)[1]}")
        stored = spark.read.parquet(version)
        if model != "contract_status_current":
            book.__dict__[model] = stored  # later models read the stored table
        counts.append((model, layer, version))
    if run_checks:
        report = checks.model_suite().run({
            **checks.model_tables(book, as_of_date),
            "contract_status_current": lambda: spark.read.parquet(counts[-2][2]),
        })
        store.publish_table(report, store.table_path(root, "model_test_report", default_layer))
    store.mkdir(spark, f"{runs}/{CLOSED}")
    parts = [spark.read.parquet(v).agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(m).alias("model"), F.lit(layer).alias("layer"), "rows_written") for m, layer, v in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
