"""Byte-level BPE: whole texts to token ids and back.

Texts are cut into words by the tokenizer's split pattern. DuckDB encodes the
distinct words of a partition inside each task: a recursive query joins every
word's neighbouring tokens with the merge table and contracts the leftmost pair
of least rank, until no pair is left. Decoding joins ids with the vocabulary
and puts the bytes together by an ordered aggregation, once for equal parts of
the texts. Words repeat, so a worker remembers their tokens, within a bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_texts, slices
from ledgerline.llm.vocabulary import PIECE, SPLIT_PATTERN, read_ranks

# Pieces of text that a worker remembers unless told otherwise, at some 250 bytes each. More of them save
# time where texts hold many rare words.
REMEMBERED = 100_000

# Documents encoded together, unless they are long; new words are merged in one query for all of them.
TOGETHER = 1024

# Words of more bytes are cut where no token of the vocabulary could reach across, and merged by MERGE_LONG.
LONG = 64

# One row per word with its tokens; each round contracts one pair of every word that still has one.
MERGE = """
with recursive step(word, tokens, round) as (
    select word, tokens, 0 from words
    union all
    select word, tokens[:best % 4294967296 - 1] || [(best // 4294967296)::int] || tokens[best % 4294967296 + 2:], round + 1
    from step join (
        select word, min(merged * 4294967296::bigint + place) as best
        from (select word, unnest(tokens) * 65536::bigint + unnest(tokens[2:]) as pair, generate_subscripts(tokens, 1) as place
              from step)
        join merges using (pair)
        group by word
    ) using (word)
)
select word, arg_max(tokens, round) from step group by word
"""

# One row per token; each round contracts a word's best pair at all its places at once, up to the first place where the new
# token could merge further at a lower rank, which would have to come first.
MERGE_LONG = """
with recursive step(word, place, token, round) as (
    select word, generate_subscripts(tokens, 1), unnest(tokens), 0 from words
    union all
    select word, place, if(hit, merged, token), round + 1
    from (
        select *, lag(hit, 1, false) over (partition by word order by n) as gone
        from (
            -- In a run of overlapping places every other one counts, from the left.
            select *, found and (n - max(if(found, 0, n)) over (partition by word order by n rows unbounded preceding)) % 2 = 1 as hit
            from (
                select * replace (found and n <= coalesce(min(if(found and first, n, null)) over (partition by word), n) as found)
                from (
                    select pairs.*, before.pair is not null or after.pair is not null or coalesce(pairs.doubles, false) as first
                    from (
                        select *, coalesce(merged = min(merged) over (partition by word), false) as found,
                               min(merged) over (partition by word) as best
                        from (select *, token * 65536::bigint + lead(token) over w as pair, lag(token) over w as previous,
                                     lead(token, 2) over w as following, row_number() over w as n
                              from step window w as (partition by word order by place))
                        left join merges using (pair)
                    ) pairs
                    left join merges before
                    on found and before.pair = previous * 65536::bigint + pairs.merged and before.merged < pairs.merged
                    left join merges after
                    on found and after.pair = pairs.merged * 65536::bigint + following and after.merged < pairs.merged
                    where best is not null
                )
            )
        )
    )
    where not gone
)
select word, list(token order by place) from step
where (word, round) in (select word, max(round) from step group by word)
group by word
"""

DECODE = """
select word, unhex(string_agg(bytes, '' order by place)) as text
from (select word, unnest(ids) as id, generate_subscripts(ids, 1) as place from runs) join vocabulary using (id)
group by word
"""


class ByteBPE:
    """Encoder and decoder for one vocabulary (token bytes -> rank)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.longest = max(map(len, ranks))
        self.bytes_to_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(pairs, np.int64).T
        # Tokens that merge with themselves at a lower rank than their own.
        doubles = {a for a, b, rank in pairs if a == b and rank < a}
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "512MB", "temp_directory": ""})
        self._table("merges", pair=left * 65536 + right, merged=merged.astype(np.int32), doubles=[r in doubles for r in merged.tolist()])
        self._table("vocabulary", id=np.array([*ranks.values()], np.int32), bytes=[t.hex() for t in ranks])
        starts_word = np.zeros(max(ranks.values()) + 1, bool)
        starts_word[[rank for t, rank in ranks.items() if t[:1].isspace()]] = True
        self.starts_word = starts_word
        self.names = np.array([str(i) for i in range(len(starts_word))], object)
        self.remembered = REMEMBERED
        self.encoded: dict[str, bytes] = {}

    def _table(self, name: str, **columns) -> None:
        rows = pa.table(columns)
        self.con.register("rows_", rows)
        self.con.execute(f"create table {name} as select * from rows_")
        self.con.unregister("rows_")

    def _ask(self, query: str, rows: str, column: str, values: np.ndarray, lengths: Iterable[int]) -> pa.Table:
        """The query's answer over a table with one list of values per row; the rows are numbered."""
        ends = np.cumsum([0, *lengths], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
        self.con.register(rows, pa.table({"word": pa.array(np.arange(len(lists), dtype=np.int32)), column: lists}))
        return self.con.sql(query).to_arrow_table()

    def _cut(self, word: bytes) -> Iterator[bytes]:
        """Parts of a word that no merge can join."""
        start, reach = 0, 1
        for i in range(len(word)):
            if i >= reach:
                yield word[start:i]
                start = i
            reach = max(i + 1, next((j for j in range(min(len(word), i + self.longest), reach, -1)
                                     if word[i:j] in self.ranks), reach))
        yield word[start:]

    def _encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        coded = {w: w.encode("utf-8", "replace") for w in words}
        parts = {b: [*self._cut(b)] for b in coded.values() if len(b) > LONG}
        distinct = ({*coded.values()} - parts.keys()).union(*parts.values())
        ids = {p: rank.to_bytes(4, "little") for p in distinct if (rank := self.ranks.get(p)) is not None}
        left = distinct.difference(ids)
        for query, some in ((MERGE, [p for p in left if len(p) <= LONG]), (MERGE_LONG, [p for p in left if len(p) > LONG])):
            if some:
                tokens = self.bytes_to_ids[np.frombuffer(b"".join(some), np.uint8)]
                found = self._ask(query, "words", "tokens", tokens, map(len, some)).combine_chunks()
                lists = found.column(1).chunk(0)
                raw, ends = lists.flatten().to_numpy().tobytes(), np.cumsum([0, *lists.value_lengths().to_pylist()]) * 4
                for i, start, end in zip(found.column(0).to_pylist(), ends.tolist(), ends[1:].tolist()):
                    ids[some[i]] = raw[start:end]
        ids |= {b: b"".join(map(ids.__getitem__, ps)) for b, ps in parts.items()}
        return {w: ids[b] for w, b in coded.items()}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text; none for NULL and empty texts."""
        pieces = [PIECE.findall(t or "") for t in texts]
        present = set().union(*pieces)
        if len(self.encoded) > self.remembered:
            self.encoded = {p: self.encoded[p] for p in present if p in self.encoded}
        new = present.difference(self.encoded)
        mixed = {p: self.split(p) for p in new if not p[p[0] == " ":].isalpha()}
        # Words beside punctuation are mostly known without it.
        self.encoded |= self._encode_words(new.difference(mixed).union(*mixed.values()).difference(self.encoded))
        self.encoded |= {p: b"".join(map(self.encoded.__getitem__, words)) for p, words in mixed.items()}
        return [np.frombuffer(b"".join(map(self.encoded.__getitem__, p)), np.int32) for p in pieces]

    def decode(self, documents: list[np.ndarray]) -> list[bytes]:
        """The bytes of every list of ids."""
        ends = np.cumsum([0, *map(len, documents)])
        if not ends[-1]:
            return [b""] * len(documents)
        ids = np.concatenate(documents).astype(np.int64)
        place, first = np.arange(len(ids)), self.starts_word[ids]
        first[ends[:-1][np.diff(ends) > 0]] = True
        # Pairs of ids within a word repeat far more often than whole words. A run is one id or two.
        runs = np.flatnonzero((place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0)
        paired = np.diff(runs, append=len(ids)) == 2
        both = ids[runs] << 32
        both[paired] += ids[runs[paired] + 1] + 1
        coded = pa.array(both).dictionary_encode()
        distinct = coded.dictionary.to_numpy()
        members = np.stack([distinct >> 32, (distinct & 0xFFFFFFFF) - 1], axis=1)
        present = members >= 0
        found = self._ask(DECODE, "runs", "ids", members[present].astype(np.int32), present.sum(axis=1))
        if len(found) < len(distinct):
            raise ValueError("ids that the vocabulary lacks")
        texts = found.sort_by("word").column("text").combine_chunks().take(coded.indices)
        starts, raw = np.frombuffer(texts.buffers()[1], np.int32), memoryview(texts.buffers()[2])
        cuts = starts[np.searchsorted(runs, ends)].tolist()
        return [bytes(raw[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def codec(ranks_path: str, ranks: frozenset | None = None) -> ByteBPE:
    return ByteBPE(dict(ranks) if ranks is not None else read_ranks(ranks_path))


def _shared_codec(docs: DataFrame, ranks_path: str, remembered: int = REMEMBERED):
    """A function that gives a task its worker's codec. The file is read here once; workers need not reach it."""
    ranks = docs.sparkSession.sparkContext.broadcast(frozenset(read_ranks(ranks_path).items()))

    def worker() -> ByteBPE:
        bpe = codec(ranks_path, ranks.value)
        bpe.remembered = remembered
        return bpe

    return worker


def encode_documents(docs: DataFrame, ranks_path: str, columns: list[str], text: str = "text", check: bool = False) -> DataFrame:
    """The named columns of every document and ``ids``, its text's tokens (none
    for NULL and empty texts). With ``check`` also ``exact``: whether they decode
    to the text's very bytes."""
    worker = _shared_codec(docs, ranks_path)

    def encode(column: pa.Array) -> list[pa.Array]:
        texts = [(t or b"").decode("utf-8", "replace") for t in column.to_pylist()]
        if not check:
            return [pa.array(worker().encode(texts), pa.list_(pa.int32()))]
        ids = worker().encode(texts)
        exact = [decoded == t.encode() for t, decoded in zip(texts, worker().decode(ids))]
        return [pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())]

    return map_texts(docs, text, columns, encode, TOGETHER, ids="array<int>", **{"exact": "boolean"} if check else {})


def decode_documents(encoded: DataFrame, ranks_path: str, columns: list[str], ids: str = "ids") -> DataFrame:
    """The named columns and ``text`` from the ids; bytes that are no UTF-8
    (ids cut within a character) become replacement characters."""
    worker = _shared_codec(encoded, ranks_path)
    columns = [c for c in columns if c != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TOGETHER):
            lists = [np.array(x or [], np.int32) for x in batch.column(0).to_pylist()]
            texts = pa.array([b.decode("utf-8", "replace") for b in worker().decode(lists)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names=[*columns, "text"])

    rows = encoded.select(F.col(ids).alias("_ids"), *columns)
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns), "text string"])
    return rows.mapInArrow(decode, schema)


def token_digests(docs: DataFrame, ranks_path: str, columns: list[str], text: str = "text", remembered: int = 10 * REMEMBERED) -> DataFrame:
    """The named columns of every document with ``n_tokens``, ``ids_sha256``
    (of the decimal ids, joined by commas) and ``decoded_sha256`` (of the bytes
    that the ids decode to), to compare encodings without storing them. NULL
    counts as an empty text. Each worker remembers so many pieces of text."""
    worker = _shared_codec(docs, ranks_path, remembered)

    def digest(column: pa.Array) -> list[pa.Array]:
        texts = [(t or b"").decode("utf-8", "replace") for t in column.to_pylist()]
        sha, bpe = lambda data: hashlib.sha256(data).hexdigest(), worker()
        ids = bpe.encode(texts)
        return [pa.array(map(len, ids), pa.int64()), pa.array([sha(",".join(bpe.names[x].tolist()).encode()) for x in ids], pa.string()),
                pa.array(map(sha, bpe.decode(ids)), pa.string())]

    return map_texts(docs, text, columns, digest, TOGETHER, n_tokens="long", ids_sha256="string", decoded_sha256="string")
