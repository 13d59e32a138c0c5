"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the corpus by its weight, but at most ``most``
times its own size; what it cannot take goes to the others by weight. The
quotient of target and size is how often a document of the source is expected
in the mix. Laid end to end, the documents' expected copies fill a line; with
one random offset, a document is emitted once for every whole number on its
stretch. So no document is off its expectation by one copy or more. Documents
lie in the order of their size, which keeps the words taken near the target.

A large source is not sorted as a whole: rows are numbered within cells of
similar size, and the cells' counts are summed up to where each cell starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Parts into which documents of similar size are dealt, so that a source with most of the corpus spreads over tasks.
PARTS = 64

# The offset is a multiple of 1/1024, so adding it to a whole number of expected copies is exact.
OFFSETS = 1024

# A document counts as large if this many of its size exceed its source.
LARGE = 20


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """``sizes``: (source, source_size), one row per source. Adds ``target``.
    Sources take the weights in turn, in code point order with NULL last."""
    everything = Window.partitionBy(F.lit(0))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # A source is capped if its cap is below its share of what the sources with smaller caps per weight leave over.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
                           ).withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    level = F.col("left") / F.col("open")
    capped = F.col("cap") <= level * F.col("weight")
    # Caps per weight only grow along the order, so the capped sources come first and the first other one sets the level.
    first_open = F.max(F.when(~capped, F.struct("open", "left"))).over(everything)
    target = F.when(capped, F.col("cap")).otherwise(first_open["left"] / first_open["open"] * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def _offset(seed: int, source: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(source)), F.lit(OFFSETS)) / float(OFFSETS)


def _rates(cells: DataFrame, offset: Column, most: float) -> DataFrame:
    """Adds to each cell the expected copies of its rows (``rate``) and the
    number of rows before it (``start``). Documents that are large for their
    source are drawn first; the others' rate makes up for what those missed."""
    large = F.pow(F.lit(2.0), F.col("band") / 8) * LARGE > F.col("source_size")
    cells = cells.withColumn("large", large)
    earlier = Window.partitionBy("source", "large").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    drawn = F.floor((F.col("start") + F.col("rows")) * rate + offset) - F.floor(F.col("start") * rate + offset)
    of_source = Window.partitionBy("source")
    taken = F.sum(F.when(F.col("large"), drawn * F.col("words") / F.col("rows")).otherwise(0.0)).over(of_source)
    rest = F.sum(F.when(~F.col("large"), F.col("words"))).over(of_source)
    made_up = F.least(F.lit(float(most)), F.greatest(F.lit(0.0), (F.col("target") - taken) / rest))
    return cells.withColumn("rate", F.when(F.col("large") | (rest == 0), rate).otherwise(made_up))


def mix_sources(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 7, source: str = "source",
                size: str = "size", key: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with ``source_size``, its source's ``target`` and
    ``copies``, the times the mix takes it (0 or more, at most ``most`` rounded
    up). ``key`` names columns that tell rows apart (all, if not given). The
    same rows and seed give the same mix. Rows without a size count as empty;
    input columns with the names of added ones are replaced."""
    added = ["source_size", "target", "copies"]
    columns = [c for c in docs.columns if c not in added]
    words = F.coalesce(F.col(size), F.lit(0)).cast("long")
    mark = F.xxhash64(*(F.col(f"`{c}`") for c in key or columns))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(source).alias("source"), words.alias("size"),
        mark.alias("mark"), F.floor(8 * F.log2(words + 1)).alias("band"), F.pmod(mark, F.lit(PARTS)).alias("part"))

    cells = rows.groupBy("source", "band", "part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    same_source = F.col("c.source").eqNullSafe(F.col("t.source"))
    cells = cells.alias("c").join(targets.alias("t"), same_source).select("c.*", "source_size", "target")
    starts = _rates(cells, _offset(seed, "source"), most)

    number = F.row_number().over(Window.partitionBy("source", "band", "part").orderBy("size", "mark"))
    numbered = rows.withColumn("number", number)
    end, offset = F.col("start") + F.col("number"), _offset(seed, "n.source")
    copies = F.floor(end * F.col("rate") + offset) - F.floor((end - 1) * F.col("rate") + offset)
    same_cell = (F.col("n.source").eqNullSafe(F.col("s.source")) & (F.col("n.band") == F.col("s.band"))
                 & (F.col("n.part") == F.col("s.part")))
    return numbered.alias("n").join(starts.alias("s"), same_cell).select(
        "row.*", "source_size", "target", copies.cast("int").alias("copies"))


def emit_mix(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 7, text: str = "text") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, all
    columns as they were. Sizes are words of ``text``."""
    sized = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), word_count(text).alias("size"),
                        F.xxhash64(*docs.columns).alias("mark"))
    mixed = mix_sources(sized, weights, most, seed, key=["mark"])
    return mixed.filter("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
