"""Allows and blocks pages by rules for hosts and paths.

A host read backwards begins like those of its parent domains, so a rule's host
covers an interval of sorted hosts, and intervals lie within each other or apart.
One sweep over the sorted keys keeps the stack of rules open at each key. A first
sweep finds the rule hosts above every host, a second one the rule paths that
begin a path. Keys are dealt in ranges; rules that reach across a border are
opened again behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z in lower case; empty for other texts and NULL."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Behind the host, up to ? or #; empty for other texts and NULL."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def enclosing(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``keys`` (key and other columns) with ``stack``: the values of all
    ``prefixes`` (prefix, value) that begin the key, shortest first. Prefixes
    must be distinct."""
    spark, columns = keys.sparkSession, keys.columns
    longest = prefixes.agg(F.max(F.length("prefix"))).first()[0]
    if longest is None:
        return keys.withColumn("stack", F.array().cast(f"array<{prefixes.schema['value'].dataType.simpleString()}>"))
    ensure_checkpoint_dir(spark)
    rows = keys.select(F.col("key").alias("at"), F.struct(*columns).alias("row"), F.lit(None).alias("value")).unionByName(
        prefixes.select(F.col("prefix").alias("at"), "value"), allowMissingColumns=True)
    rows = rows.repartitionByRange("at").withColumn("part", F.spark_partition_id()).checkpoint()
    # The beginnings of a range's first key are the only prefixes that can reach into the range.
    firsts = rows.groupBy("part").agg(F.min("at").alias("first"))
    beginnings = firsts.select("part", F.explode(F.sequence(F.lit(0), F.least(F.length("first"), F.lit(longest)))).alias("letters"), "first")
    reaching = beginnings.select("part", F.expr("left(first, letters)").alias("prefix")).join(prefixes, "prefix")
    opened = rows.filter("row is null").select("part", F.col("at").alias("prefix"), "value").union(
        reaching.select("part", "prefix", "value")).dropDuplicates(["part", "prefix"])
    # No text holds the byte FF, so a prefix with it behind comes after all texts that begin so.
    edges = opened.select("part", "value", F.explode(F.array(
        F.struct(F.col("prefix").cast("binary").alias("at"), F.lit(1).alias("step")),
        F.struct(F.concat(F.col("prefix").cast("binary"), F.unhex(F.lit("FF"))).alias("at"), F.lit(-1).alias("step")))).alias("edge"))
    events = edges.select("part", "value", "edge.*", F.lit(None).alias("row")).unionByName(
        rows.filter("row is not null").select("part", "value", F.col("at").cast("binary").alias("at"), F.lit(0).alias("step"), "row"))
    sweep = Window.partitionBy("part").orderBy("at", F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("depth", F.sum("step").over(sweep)).checkpoint()
    deepest = events.agg(F.max("depth")).first()[0]
    # What is open at a depth is what was opened last at that depth.
    level = lambda depth: F.last(F.when((F.col("step") == 1) & (F.col("depth") == depth), F.col("value")), ignorenulls=True).over(sweep)
    events = events.select("row", "depth", F.array(*(level(d + 1) for d in range(deepest))).alias("stack"))
    return events.filter("row is not null").select("row.*", F.slice("stack", F.lit(1), F.col("depth").cast("int")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` (host, path, verdict): a rule fits its host and all its subdomains
    where the page's path begins with the rule's; an empty host fits every page.
    The rule of most characters wins, of equals the one with the longer host; of
    the same rule given twice the greater verdict (block) counts. Pages that no
    rule fits have no rule and the verdict ``otherwise``, and so have NULL urls
    and texts without ://, unless a rule fits an empty host and path. Every page
    is returned once for each of its rows; columns named like the new ones are
    replaced."""
    backwards = lambda host: F.when(host == "", "").otherwise(F.concat(F.reverse(host), F.lit(".")))
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")
    rules = rules.select(F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.groupBy(backwards(F.col("host")).alias("domain"), "host", "path").agg(F.max("verdict").alias("verdict"))
    domains = rules.select(F.col("domain").alias("prefix"), F.col("domain").alias("value")).distinct()
    # With the path behind, the pages of one large host spread over several ranges.
    places = pages.select("host", "path").distinct().withColumn("key", F.concat(backwards(F.col("host")), F.lit("/"), "path"))
    above = enclosing(places, domains).select("host", "path", F.explode("stack").alias("domain"))
    # Neither hosts nor domains hold a slash, so the first one parts domain and path.
    below = lambda name: F.concat("domain", F.lit("/"), "path").alias(name)
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                    F.concat("host", "path").alias("rule"), "verdict")
    fitting = enclosing(above.select("host", "path", below("key")), rules.select(below("prefix"), rule.alias("value")))
    best = fitting.groupBy("host", "path").agg(F.max(F.try_element_at("stack", F.lit(-1))).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        *pages.columns, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
