"""Groups the spellings of a word: rare forms that are one letter off a frequent one.

Of two words one edit apart, one half of the first is untouched. So every word is
searched for twice: its first half exactly and then on to the right, its last
half exactly and then on to the left, each time with one error on the way. Two
FM-indexes over the delimited vocabulary, one for each direction, answer this by
narrowing an interval of sorted suffixes letter by letter. Words are dealt to
tasks by their exact half, so that each task indexes a part of the vocabulary.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import slices
from ledgerline.session import ensure_checkpoint_dir

# Words of fewer letters or occurrences are left out; a form is this many times as frequent as its misspelling.
MIN_LETTERS = 6
MIN_COUNT = 5
TIMES = 5

# Words that a task indexes, and searches for, at once.
TOGETHER = 20_000

LETTERS = "A-Za-zÀ-ÿ"


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often every run of ``MIN_LETTERS`` or more letters occurs (word, n), with A-Z in lower case."""
    words = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: Counter[str] = Counter()
            for t in batch.column(0).to_pylist():
                found.update(words.findall((t or b"").lower().decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    parts = docs.select(F.col(text).cast("string").cast("binary")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """FM-index over distinct words, each read from its first letter on."""

    def __init__(self, words: list[str]):
        self.words = sorted(words, key=lambda w: w[::-1])
        letters = np.frombuffer("".join(w[::-1] + "\0" for w in self.words).encode("utf-32-le"), np.uint32)
        self.alphabet, text = np.unique(letters, return_inverse=True)
        self.size = size = len(text)
        # Suffixes are sorted by 1, 2, 4 ... letters; the ends of words differ by the number of the word.
        rank = np.where(text == 0, np.cumsum(text == 0) - 1, text + len(words))
        reach, distinct = 1, 0
        while distinct < size:
            after = np.zeros(size, np.int64)
            after[:size - reach] = rank[reach:]
            found, rank = np.unique(rank * (size + len(self.alphabet) + len(words)) + after, return_inverse=True)
            reach, distinct = min(reach * 2, size), len(found)
        before = np.empty(size, np.int64)
        before[rank] = np.roll(text, 1)
        # A letter's rows in order. The place of (letter, row) in this list is the row that the letter leads to.
        self.steps = np.sort(before * size + np.arange(size))

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after one more letter."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def one_off(self, words: list[str], exact: list[int]) -> list[tuple[int, int]]:
        """Pairs (number in ``words``, number of an indexed word) one edit apart
        whose first ``exact`` letters agree."""
        letters = np.frombuffer("".join(w + "\0" for w in words).encode("utf-32-le"), np.uint32)
        text = np.searchsorted(self.alphabet, letters)
        text[self.alphabet[np.minimum(text, len(self.alphabet) - 1)] != letters] = len(self.alphabet)
        first = np.r_[0, np.flatnonzero(letters == 0)[:-1] + 1]
        half = first + np.array(exact)
        # Words without an error so far: number, place of the next letter, interval. Those with one come after.
        clean = np.stack([np.arange(len(words)), first, np.zeros(len(words), int), np.full(len(words), len(self.words))])
        wrong, hits = np.zeros((4, 0), int), []
        every = np.arange(1, len(self.alphabet))[:, None]
        while clean.size or wrong.size:
            number, place, low, high = clean[:, clean[1] >= half[clean[0]]]
            more_low, more_high = self.step(every, low, high)
            letter, which = np.nonzero(more_low < more_high)
            extra = np.stack([number[which], place[which], more_low[letter, which], more_high[letter, which]])
            other = extra[:, (text[extra[1]] != letter + 1) & (text[extra[1]] != 0)] + [[0], [1], [0], [0]]
            missing = np.stack([number, place + 1, low, high])[:, text[place] != 0]
            wrong = self._next(wrong, text, hits)
            wrong = np.concatenate([wrong, extra, other, missing], axis=1)
            clean = self._next(clean, text, None)
        return sorted({(int(a), int(b)) for a, b in zip(*np.concatenate(hits, axis=1))}) if hits else []

    def _next(self, states: np.ndarray, text: np.ndarray, hits: list | None) -> np.ndarray:
        number, place, low, high = states
        low, high = self.step(text[place], low, high)
        found, end = low < high, text[place] == 0
        if hits is not None and (found & end).any():
            # The end of a word leads to its number.
            hits.append(np.stack([number, low])[:, found & end])
        return np.stack([number, place + 1, low, high])[:, found & ~end]


def near_words(vocabulary: DataFrame, words: int) -> DataFrame:
    """All pairs (word, near, near_n) of the vocabulary (word, n) that are one
    edit apart, maybe more than once; ``words`` is the vocabulary's size."""
    length, half = F.length("word"), lambda x: (x / 2).cast("int")
    # Read from either side: the half that a search takes as exact, and the halves under which others look for the word.
    sides = [("word", F.floor(length / 2), [F.floor((length - 1) / 2), F.floor((length + 1) / 2), F.floor(length / 2)]),
             (F.reverse("word"), F.ceil(length / 2), [F.ceil((length - 1) / 2), F.ceil((length + 1) / 2), F.ceil(length / 2)])]
    rows = []
    for back, (read, own, others) in enumerate(sides):
        read = F.col(read) if isinstance(read, str) else read
        row = lambda exact, indexed: F.struct(
            F.lit(bool(back)).alias("back"), read.alias("read"), exact.cast("int").alias("exact"), F.lit(indexed).alias("indexed"))
        rows += [F.array(row(own, False)), F.transform(F.array_distinct(F.array(*others)), lambda exact: row(exact, True))]
    rows = vocabulary.select("n", F.explode(F.concat(*rows)).alias("row")).select("n", "row.*")
    parts = math.ceil(6 * words / TOGETHER)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("back", F.expr("left(read, exact)")), F.lit(parts)))
    # A part beyond its size, as when very many words begin alike, becomes a grid of words to index by words to search for.
    sizes = rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / (3 * TOGETHER)).cast("int").alias("cells"))
    rows = rows.join(sizes, "part").withColumn("own", F.pmod(F.xxhash64("read"), F.col("cells")).cast("int"))
    rows = rows.withColumn("all", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    rows = rows.select("part", "back", F.when(F.col("indexed"), F.col("own")).otherwise(F.col("all")).alias("across"),
                       F.when(F.col("indexed"), F.col("all")).otherwise(F.col("own")).alias("down"), "indexed", "read", "exact", "n")

    def search(cell: pa.Table) -> pa.Table:
        indexed = cell.column("indexed").to_numpy()
        counts = dict(zip(*(cell.filter(pa.array(indexed)).column(c).to_pylist() for c in ("read", "n"))))
        asked = cell.filter(pa.array(~indexed))
        asked, exact, back = (asked.column(c).to_pylist() for c in ("read", "exact", "back"))
        found: list[tuple[str, str, int]] = []
        if counts and asked:
            index = WordIndex([*counts])
            turn = slice(None, None, -1) if back[0] else slice(None)
            for start in range(0, len(asked), 2000):
                some = asked[start:start + 2000]
                found += [(some[a][turn], index.words[b][turn], counts[index.words[b]])
                          for a, b in index.one_off(some, exact[start:start + 2000])]
        return pa.table(dict(zip(("word", "near", "near_n"), zip(*found))) if found else {"word": [], "near": [], "near_n": []},
                        schema=pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]))

    return rows.groupBy("part", "back", "across", "down").applyInArrow(search, "word string, near string, near_n long")


def group_spellings(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per word of the texts that is long and frequent enough: ``n``, its
    occurrences; ``n_near``, how many other words are one letter off; ``form``,
    the most frequent of them (of equals the first in code-point order) if it is
    ``TIMES`` as frequent, with its count ``form_n``; and ``root``, where forms
    lead from the word in the end, or the word itself. NULL and empty texts hold
    no words; repeated rows count each time."""
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary = count_words(docs, text).filter(F.col("n") >= MIN_COUNT).checkpoint()
    words, most = vocabulary.agg(F.count("word"), F.coalesce(F.max("n"), F.lit(1))).first()
    near = near_words(vocabulary, max(words, 1)).distinct().groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = -F.col("best.less") >= TIMES * F.col("n")
    forms = vocabulary.join(near, "word", "left").select(
        "word", F.when(known, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, -F.col("best.less")).alias("form_n"), F.when(known, F.col("best.near")).otherwise(F.col("word")).alias("root")).checkpoint()
    # Counts rise by TIMES from form to form, so chains are short; each join doubles what is followed.
    for _ in range(math.ceil(math.log2(1 + math.log(most, TIMES)))):
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = forms.join(further, "root").drop("root").withColumnRenamed("further", "root")
    return forms.select("word", "form", "root", "n", "n_near", "form_n")
