"""Passages that repeat a few words over and over, found in grammar-compressed texts.

A run is a stretch of words with a smallest period that fits in it at least
three times. Stretches whose words never come back are left out first; the rest
is compressed by Re-Pair: frequent neighbours become one symbol, until a single
symbol stands for each stretch. Every run crosses the middle of the smallest
symbol that holds it, so it suffices to look for runs across the middle of each
distinct symbol, once, and to carry them over to all places of that symbol.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.tables import map_texts

# The shortest run in words, and how often its period fits in it at least.
MIN_WORDS = 24
MIN_PERIODS = 3

# Every word of a run lies in a sequence of this many words that the run holds twice.
REPEATED = MIN_WORDS // 3

# The words next to a symbol's middle come back one period away; on one side at least this many do.
ANCHOR = MIN_WORDS // 6

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` words from each place on; different sequences rarely share one."""
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    total = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + mixed[i:i + len(total)]
    return total


def _recurring(words: np.ndarray, document: np.ndarray) -> list[tuple[int, int]]:
    """Stretches in which every word belongs to a sequence that its document holds more than once."""
    found = _sequences(words, REPEATED)
    if not len(found):
        return []
    same = document[:len(found)] == document[REPEATED - 1:]
    found += document[:len(found)].astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    ordered = np.sort(found[same])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return []
    known = twice[np.minimum(np.searchsorted(twice, found), len(twice) - 1)] == found
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(found)] += known & same
    edges[REPEATED:len(found) + REPEATED] -= known & same
    covered = np.cumsum(edges[:-1]) > 0
    # Stretches end where a document does.
    first = covered & ~(np.r_[False, covered[:-1]] & np.r_[False, document[1:] == document[:-1]])
    last = covered & ~(np.r_[covered[1:], False] & np.r_[document[1:] == document[:-1], False])
    return [(a, b) for a, b in zip(np.flatnonzero(first).tolist(), (np.flatnonzero(last) + 1).tolist()) if b - a >= MIN_WORDS]


def compress(words: np.ndarray, stretch: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Re-Pair over all stretches at once. Yields every symbol of at least
    ``MIN_WORDS`` words: the lengths of its two halves and all its places."""
    symbols, starts, stretch = words, np.arange(len(words)), stretch
    names: dict[int, int] = {}
    sizes = np.ones(int(words.max()) + 1, np.int64)
    halves, made, places = [], [], []
    while (inside := stretch[:-1] == stretch[1:]).any():
        pairs = symbols[:-1] << 32 | symbols[1:]
        distinct, which, often = np.unique(pairs[inside], return_inverse=True, return_counts=True)
        weight = np.zeros(len(pairs), np.int64)
        if often.max() > 1:
            # The more frequent of two overlapping pairs goes first; among equals a fixed shuffle decides.
            shuffled = (distinct.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(34)).astype(np.int64)
            weight[inside] = np.where(often > 1, often << 31 | shuffled, -1)[which]
        weight[~inside] = -1
        before, after = np.r_[-1, weight[:-1]], np.r_[weight[1:], -1]
        place = np.arange(len(pairs))
        offset = place - np.maximum.accumulate(np.where(before != weight, place, 0))
        chosen = np.flatnonzero((weight >= 0) & (weight >= before) & (weight >= after) & (offset % 2 == 0))
        joined, which = np.unique(pairs[chosen], return_inverse=True)
        fresh = [p for p in joined.tolist() if p not in names]
        left, right = np.array(fresh, np.int64) >> 32, np.array(fresh, np.int64) & 0xFFFFFFFF
        names.update(zip(fresh, range(len(sizes), len(sizes) + len(fresh))))
        halves.append(np.stack([sizes[left], sizes[right]], axis=1))
        sizes = np.r_[sizes, sizes[left] + sizes[right]]
        symbols = symbols.copy()
        symbols[chosen] = np.fromiter(map(names.__getitem__, joined.tolist()), np.int64, len(joined))[which]
        made.append(symbols[chosen])
        places.append(starts[chosen])
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        symbols, starts, stretch = symbols[kept], starts[kept], stretch[kept]
    if not made:
        return
    made, places, halves = np.concatenate(made), np.concatenate(places), np.concatenate(halves)
    long = sizes[made] >= MIN_WORDS
    made, places = made[long], places[long]
    order = np.argsort(made, kind="stable")
    made, places = made[order], places[order]
    cuts = np.flatnonzero(np.r_[True, made[1:] != made[:-1]]) if len(made) else []
    for a, b in zip(cuts, [*cuts[1:], len(made)]):
        left, right = halves[made[a] - (len(sizes) - len(halves))].tolist()
        yield left, right, places[a:b]


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays of one length have in common from the start on."""
    done, step = 0, 32
    while done < len(a):
        differ = a[done:done + step] != b[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return len(a)


def _across(words: np.ndarray, anchors: np.ndarray, low: int, middle: int, high: int) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) within ``low`` and ``high`` that hold words on
    both sides of ``middle``; some that only touch it may be among them."""
    reach = (high - low) // MIN_PERIODS
    found: list[tuple[int, int, int]] = []
    periods = []
    if middle + ANCHOR < high:
        there = anchors[middle + 1:min(middle + reach, high - ANCHOR) + 1]
        periods += [(q + 1, middle) for q in np.flatnonzero(there == anchors[middle]).tolist()]
    if middle - ANCHOR > low:
        there = anchors[max(middle - ANCHOR - reach, low):middle - ANCHOR][::-1]
        periods += [(q + 1, middle - q - 1) for q in np.flatnonzero(there == anchors[middle - ANCHOR]).tolist()]
    for period, at in sorted(periods):
        # Multiples of a period already found, as far as its run reaches on that side of the middle.
        left, right = (0, 1) if at == middle else (1, 0)
        if any(period % p == 0 and start <= at - left * p and at + period + right * p <= end for start, end, p in found):
            continue
        start = at - _alike(words[low:at][::-1], words[low + period:at + period][::-1])
        end = at + period + _alike(words[at:high - period], words[at + period:high])
        if end - start >= max(MIN_WORDS, MIN_PERIODS * period) and not any(
                period % p == 0 and a <= start and end <= b for a, b, p in found):
            found.append((start, end, period))
    return found


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Start, length and period of every run of every list of words, by start and period."""
    none = np.zeros((0, 3), np.int64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    number = defaultdict(count().__next__)
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, int(lengths.sum()))
    stretches = _recurring(words, np.repeat(np.arange(len(texts)), lengths))
    if not stretches:
        return [none] * len(texts)
    begins, ends = np.array(stretches).T
    sizes = ends - begins
    offsets = np.cumsum(sizes) - sizes
    stretch = np.repeat(np.arange(len(stretches)), sizes)
    words = np.concatenate([words[a:b] for a, b in stretches])
    anchors = np.r_[_sequences(words, ANCHOR), np.zeros(ANCHOR, np.uint64)]
    runs = []
    for left, right, places in compress(words, stretch):
        at = int(places[0])
        for start, end, period in _across(words, anchors, at, at + left, at + left + right):
            moved = places - at
            runs.append(np.stack([np.full(len(places), period), start + moved, end + moved], axis=1))
    if not runs:
        return [none] * len(texts)
    period, start, end = np.concatenate(runs).T
    order = np.lexsort((-end, start, period))
    period, start, end = period[order], start[order], end[order]
    # What a symbol's edge cuts short lies within the whole run of that period.
    furthest = np.maximum.accumulate(period * (len(words) + 1) + end)
    whole = np.r_[True, period[1:] * (len(words) + 1) + end[1:] > furthest[:-1]]
    period, start, end = period[whole], start[whole], end[whole]
    firsts = np.cumsum(lengths) - lengths
    where = start - offsets[stretch[start]] + begins[stretch[start]]
    document = np.searchsorted(np.cumsum(lengths), where, side="right")
    order = np.lexsort((period, where))
    table = np.stack([where - firsts[document], end - start, period], axis=1)[order]
    cuts = np.searchsorted(document[order], np.arange(len(texts) + 1))
    return [table[a:b] for a, b in zip(cuts, cuts[1:])]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without those after the first period of a run."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The named columns of every document with ``runs`` (start, length and
    period in words, numbered from 0, by start and period) and ``collapsed``,
    the text with each run cut to its first period and words joined by single
    spaces. Words are separated by ASCII white space. NULL and empty texts have
    no runs and collapse to an empty text. Rows are worked on one by one, so
    repeated rows and keys stay."""
    def work(slice_: pa.Array) -> list[pa.Array]:
        texts = [(t or b"").split() for t in slice_.to_pylist()]
        found = find_runs(texts)
        fields = [pa.array(np.ascontiguousarray(c)) for c in np.concatenate(found).T]
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return [runs, pa.array(map(collapse, texts, found), pa.binary()).cast(pa.string())]

    return map_texts(docs, text, columns, work, runs=RUNS, collapsed="string")
