"""Document quality from a linear-chain conditional random field over lines.

Each line is described by shares of its characters and words and by those of
its two neighbours. The field labels every line good or bad, with weights for
these features and for the pairs of labels in a row. A document's quality is
the mean of its lines' probabilities of being good, weighted by length.

The field is trained on documents marked good or bad as a whole: their lines
take the document's mark.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import sample_per_label, slices

# Classes of characters whose shares are features.
LOWER, UPPER, LETTER, DIGIT, SPACE, STOP, SYMBOL, NEWLINE = range(8)

# Features of a line alone; its neighbours' follow them.
OWN_FEATURES = 12


@cache
def character_classes() -> np.ndarray:
    """The class of each character up to U+FFFF; later ones count as the last."""
    kinds = {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER, "Lm": LETTER, "Lo": LETTER, "Mn": LETTER, "Mc": LETTER}
    classes = np.full(0x10000, SYMBOL, np.uint8)
    for code in range(0x10000):
        char = chr(code)
        kind = unicodedata.category(char)
        classes[code] = kinds.get(kind, DIGIT if kind[0] == "N" else SPACE if char.isspace() else SYMBOL)
    classes[[ord(c) for c in ".,;:?'\"-"]] = STOP
    classes[ord("\n")] = NEWLINE
    return classes


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line (lines by features) and the lines' lengths plus
    one. An empty or NULL text has one empty line."""
    text = text or ""
    lines = text.split("\n")
    codes = np.frombuffer((text + "\n").encode("utf-32-le", "replace"), np.uint32)
    classes = character_classes()[np.minimum(codes, 0xFFFF)]
    ends = np.flatnonzero(classes == NEWLINE)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts
    count = np.stack([np.add.reduceat((classes == k).view(np.uint8), starts, dtype=np.int64) for k in range(NEWLINE)], axis=1)
    letters = count[:, LOWER] + count[:, UPPER] + count[:, LETTER]
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    # Words that repeat the one before.
    again = np.array([sum(map(str.__eq__, w, w[1:])) for w in words])
    some, any_words = np.maximum(lengths, 1), np.maximum(n_words, 1)
    own = np.stack([
        np.ones(len(lines)), letters / some, count[:, UPPER] / np.maximum(letters, 1), count[:, DIGIT] / some,
        count[:, SPACE] / some, count[:, STOP] / some, np.minimum(5 * count[:, SYMBOL] / some, 1), distinct / any_words,
        again / any_words, np.minimum(letters / any_words / 20, 1), np.log1p(lengths) / 10, lengths == 0], axis=1)
    missing = np.zeros((1, OWN_FEATURES - 1))
    before, after = np.concatenate([missing, own[:-1, 1:]]), np.concatenate([own[1:, 1:], missing])
    return np.concatenate([own, before, after], axis=1), lengths + 1.0


@dataclass
class LineField:
    """Weights of the features for "bad" against "good", and of each pair of
    labels in a row (0 good, 1 bad)."""

    weights: np.ndarray
    pairs: np.ndarray


def marginals(field: LineField, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once. ``features``: all lines,
    one document after another; ``counts``: lines of each document. Returns
    each line's probabilities (good, bad), and the expected number of each pair
    of labels, summed over the documents."""
    # Line i of every document is worked on in one step. Longest documents first, so those still running are a prefix.
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    running = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    push = features @ field.weights
    emission = np.exp(np.stack([-push / 2, push / 2], axis=1).clip(-30, 30))
    step, forward, backward = np.exp(field.pairs), np.empty_like(emission), np.ones_like(emission)
    for i, n in enumerate(running):
        at = first[:n] + i
        value = emission[at] * (forward[at - 1] @ step if i else 1.0)
        forward[at] = value / value.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for i in range(len(running) - 1, 0, -1):
        at = first[:running[i]] + i
        value = emission[at] * backward[at]
        both = forward[at - 1][:, :, None] * step * value[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        value = value @ step.T
        backward[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), expected


def fit_field(features: np.ndarray, counts: np.ndarray, bad: np.ndarray, steps: int = 300, rate: float = 0.1,
              decay: float = 1e-4) -> LineField:
    """Maximum likelihood by gradient steps of adapted size (Adam). ``bad``: the mark of
    each document, which holds for all its lines."""
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    if not len(counts):
        return field
    line_bad = np.repeat(bad, counts).astype(float)
    pairs = np.diag([((counts - 1) * (1 - bad)).sum(), ((counts - 1) * bad).sum()]).astype(float)
    mean, square, lines = np.zeros(len(field.weights) + 4), np.zeros(len(field.weights) + 4), len(features)
    for i in range(1, steps + 1):
        probability, expected = marginals(field, features, counts)
        slope = np.concatenate([features.T @ (line_bad - probability[:, 1]), (pairs - expected).ravel()]) / lines
        slope -= decay * np.concatenate([field.weights, field.pairs.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        field = LineField(field.weights + change[:-4], field.pairs + change[-4:].reshape(2, 2))
    return field


def train_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", mark: str = "quality",
                  docs_per_mark: int = 1500) -> LineField:
    """Learns from about ``docs_per_mark`` whole documents of each mark (1 good,
    0 bad), chosen by a hash of the key. Without marks every score is 0.5."""
    chosen = sample_per_label(labels.select(key, mark).filter(F.col(mark).isin(0, 1)), mark, key, docs_per_mark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [line_features(t)[0].astype(np.float32).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], names=["lines", "bad"])

    # The sample is bounded by docs_per_mark, so it is small enough to send to every task, and its features to the driver.
    rows = docs.select(key, F.col(text).cast("string").alias("_text")).join(F.broadcast(chosen.distinct()), key).select(
        "_text", (1 - F.col(mark)).cast("long").alias("bad")).mapInArrow(describe, "lines binary, bad long").collect()
    width = line_features("")[0].shape[1]
    # In the order of their content, so that a rerun adds the same numbers in the same order.
    rows = sorted((bytes(r.lines), r.bad) for r in rows)
    lines = [np.frombuffer(r[0], np.float32).reshape(-1, width) for r in rows]
    features = np.concatenate([*lines, np.zeros((0, width))])
    return fit_field(features, np.array([len(x) for x in lines], int), np.array([r[1] for r in rows], int))


def score_quality(docs: DataFrame, field: LineField, columns: list[str], text: str = "text") -> DataFrame:
    """The named columns of every document and ``score``, the probability that
    its text is good, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            described = [line_features(t) for t in batch.column(0).to_pylist()]
            counts = np.array([len(lengths) for _, lengths in described])
            good = marginals(shared.value, np.concatenate([f for f, _ in described]), counts)[0][:, 0]
            lengths, starts = np.concatenate([x for _, x in described]), np.cumsum(counts) - counts
            found = np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found.clip(0, 1))], names=[*columns, "score"])

    rows = docs.select(F.col(text).cast("string").alias("_text"), *columns)
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns), "score double"])
    return rows.mapInArrow(score, schema)
