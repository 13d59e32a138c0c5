"""How many tokens a corpus has under every context limit.

Documents are reduced to an exact histogram of their encoded lengths. Suffix
sums over it answer, for any limit: how many documents fit, how many tokens
are lost by cutting the longer ones, and which length a quantile has. No
answer reads the documents again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import slices
from ledgerline.llm.vocabulary import PIECE, SPLIT_PATTERN, read_ranks

# Lengths are summed within blocks first, so that the only ordered pass over everything sees one row per block.
BLOCK = 1024

# Pieces whose token count a worker remembers.
REMEMBERED = 400_000


class PieceCounts(dict):
    """Piece of text -> number of tokens, computed when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode = encoding.encode_ordinary

    def __missing__(self, piece: str) -> int:
        n = len(self.encode(piece))
        if len(piece) < 40 and len(self) < REMEMBERED:
            self[piece] = n
        return n


def encoded_lengths(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """One row per document with its number of tokens (``length``); a NULL or
    empty text has 0."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = PieceCounts(ranks.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"length": pa.array(
                [sum(map(tokens.__getitem__, PIECE.findall(t or ""))) for t in batch[0].to_pylist()], pa.int64())})

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "length long")


def length_table(lengths: DataFrame) -> DataFrame:
    """One row per distinct length, which is also the answer for a context
    limit of that many tokens:

    documents, tokens: documents of exactly this length and their tokens;
    documents_over, tokens_over: the same for all longer documents;
    share_within: share of documents that fit;
    tokens_kept, tokens_cut: what remains and what is lost of the corpus when
    longer documents are cut to the limit. Empty input gives no row."""
    counts = lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")).select(
        "length", "documents", (F.col("length") * F.col("documents")).alias("tokens"),
        F.floor(F.col("length") / BLOCK).alias("block")).checkpoint()  # read twice below, and texts are costly to encode
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    everything = Window.partitionBy(F.lit(0))
    blocks = blocks.select(
        "block", F.coalesce(F.sum("d").over(later_blocks), F.lit(0)).alias("d_after"),
        F.coalesce(F.sum("t").over(later_blocks), F.lit(0)).alias("t_after"),
        F.sum("d").over(everything).alias("d_all"), F.sum("t").over(everything).alias("t_all"))
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    over = lambda column, after: (F.coalesce(F.sum(column).over(longer), F.lit(0)) + F.col(after)).cast("long")
    table = counts.join(blocks, "block").select(
        "length", "documents", "tokens", over("documents", "d_after").alias("documents_over"),
        over("tokens", "t_after").alias("tokens_over"), "d_all", "t_all")
    kept = F.col("t_all") - F.col("tokens_over") + F.col("length") * F.col("documents_over")
    return table.select(
        "length", "documents", "tokens", "documents_over", "tokens_over",
        (1 - F.col("documents_over") / F.col("d_all")).alias("share_within"),
        kept.cast("long").alias("tokens_kept"), (F.col("t_all") - kept).cast("long").alias("tokens_cut"))


def at_limits(table: DataFrame, limits: list[int]) -> DataFrame:
    """(context_limit, documents_over, tokens_kept) for any limits, also those
    that no document has as its length, from the suffix sums in ``table``."""
    # The next longer length holds all that a limit needs: its own documents and those over it.
    following = lambda limit: F.min(F.when(F.col("length") > limit, F.struct(
        "length", (F.col("documents") + F.col("documents_over")).alias("d"),
        (F.col("tokens") + F.col("tokens_over")).alias("t"))))
    answers = table.agg(F.sum("tokens").alias("all"), F.array(*(
        F.struct(F.lit(int(limit)).cast("long").alias("context_limit"), following(limit).alias("next"))
        for limit in limits)).alias("answers"))
    over = F.coalesce(F.col("next.d"), F.lit(0)).cast("long")
    return answers.select("all", F.inline("answers")).select(
        "context_limit", over.alias("documents_over"),
        (F.coalesce("all", F.lit(0)) - F.coalesce("next.t", F.lit(0)) + F.col("context_limit") * over).cast("long")
        .alias("tokens_kept"))


def length_quantiles(table: DataFrame, shares: list[float]) -> DataFrame:
    """(share, length): the smallest length within which at least that share of
    the documents fits; NULL for an empty corpus."""
    answers = table.agg(F.array(*(
        F.struct(F.lit(float(s)).alias("share"), F.min(F.when(F.col("share_within") >= s - 1e-12, F.col("length")))
                 .alias("length")) for s in shares)).alias("answers"))
    return answers.select(F.inline("answers"))
