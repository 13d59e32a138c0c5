"""One job per corpus operation: each reads its whole tables from a folder and
returns the operation's full result with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (byte_bpe, context_limits, embedding_dedup, language, mixing, periodic_runs, quality, ring, secret_scan,
                            simhash, url_rules, vector_search)
from ledgerline.llm.tables import read_table, third_held_out
from ledgerline.llm.vocabulary import default_folder

RANKS = "byte_bpe_multi_50k.tiktoken"
SHARDS = 16
SHINGLE, MAX_BITS = 4, 4
WEIGHTS = [1.0, 2.0, 3.0]
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def ranks_path() -> str:
    return os.path.join(default_folder(), RANKS)


def token_length_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every context limit keeps and cuts of the corpus."""
    docs = read_table(spark, source_dir, "documents")
    return context_limits.length_table(context_limits.encoded_lengths(docs, ranks_path()))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of every document, learned from two thirds of them."""
    docs = read_table(spark, source_dir, "documents")
    model = language.train_language_model(docs.filter(~third_held_out("doc_id")))
    found = language.label_languages(docs, model, ["doc_id"])
    return found.select("doc_id", third_held_out("doc_id").alias("held_out"), "lang_pred", "score", "spans")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and place in it, with equal counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return ring.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size"), F.xxhash64("text").alias("text_hash"))
    docs = docs.checkpoint()  # the mix needs the sizes several times, but each text is read once
    mixed = mixing.mix_sources(docs, WEIGHTS, key=["doc_id", "text_hash"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, source_dir, "documents")
    prints = simhash.fingerprints(docs, SHINGLE, ["doc_id"]).checkpoint()
    found = simhash.near_duplicate_groups(prints, MAX_BITS, "doc_id")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("group").alias("component_id"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    field = quality.train_quality(docs, labels.filter(~third_held_out("doc_id")))
    found = quality.score_quality(docs, field, ["doc_id"])
    return found.select("doc_id", third_held_out("doc_id").alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    # NaN sorts above every number, so it fails the comparison and becomes NULL like the infinities.
    whole = lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double"))
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", F.transform("embedding", whole).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, source_dir, "embeddings"), 0.95)


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return byte_bpe.token_digests(read_table(spark, source_dir, "documents"), ranks_path(), ["doc_id"])


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key-like string of the documents and whether it is a secret. The
    string itself is shown by its ends and a hash only."""
    found = secret_scan.find_secrets(read_table(spark, source_dir, "documents"))
    ends = F.concat(F.left("candidate", F.lit(3)), F.lit("..."), F.right("candidate", F.lit(2)))
    shown = F.when(F.length("candidate") < 16, "...").otherwise(ends)  # the ends of a short password would give it away
    return found.select("doc_id", "number", shown.alias("shown"), F.sha2("candidate", 256).alias("sha256"), "score", "is_secret")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every page may stay, by the rule that fits its url best."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def repetition_table(docs: DataFrame) -> DataFrame:
    """Per document its periodic runs: their number, the one that repeats most
    often (of equals the first, then the shorter period), and digests of all runs
    and of the text without the repetitions."""
    found = periodic_runs.collapse_runs(docs, ["doc_id"])
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
