"""From raw documents to a token stream for training, in five stages.

``run`` applies them to the documents table of a folder. Each stage's result is
stored as Parquet under the session's shared checkpoint folder and read again
by the next one, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, mixing, quality, secret_scan, simhash
from ledgerline.llm.jobs import MAX_BITS, SHINGLE, WEIGHTS, ranks_path
from ledgerline.llm.tables import read_table
from ledgerline.session import ensure_checkpoint_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text is more likely good than not."""
    field = quality.train_quality(docs, read_table(spark, source_dir, "labels"))
    columns = docs.columns
    scored = quality.score_quality(docs.withColumn("_doc", F.struct("*")), field, ["_doc"])
    return scored.filter("score >= 0.5").select("_doc.*").select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return simhash.without_near_duplicates(docs, SHINGLE, MAX_BITS)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secret_scan.mask_secrets(docs, secret_scan.find_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.emit_mix(docs, WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its very text."""
    return byte_bpe.encode_documents(docs, ranks_path(), ["doc_id", "source"], check=True)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
