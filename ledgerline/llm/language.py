"""Languages of whole texts, also of mixed ones.

Each word is scored for every language by its letter triples. The script of
its letters narrows the candidates first: a language that is hardly ever
written in that script is out. Viterbi's algorithm then finds the best
labelling of the text's words, where each change of language costs a penalty,
so single borrowed words don't start a span but real passages do.

The letter statistics are learned from labelled texts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import sample_per_label, slices

WORD = re.compile(r"[^\W\d_]+")

# First code point of each run of letters and its script, up to the next one.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
]
_STARTS = [start for start, _ in SCRIPTS]

# A language is a candidate for a script that at least this share of its letters is in.
CANDIDATE_SHARE = 0.01

# A single word speaks for or against a language with this much at most, in log probability.
WORD_LIMIT = 8.0

# Words whose scores a worker remembers.
REMEMBERED = 300_000

SPANS = "array<struct<start:int,stop:int,lang:string>>"


def script_of(letter: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(letter)) - 1][1]


def triples(word: str) -> list[str]:
    padded = f" {word.lower()} "
    return [padded[i:i + 3] for i in range(len(padded) - 2)]


@dataclass
class LanguageModel:
    """languages; their prior log probabilities; each triple's log probability
    by language; each script's candidates as 0 or 1 by language."""

    languages: list[str]
    priors: np.ndarray
    triples: dict[str, np.ndarray]
    unseen: np.ndarray
    scripts: dict[str, np.ndarray]

    def word_score(self, word: str) -> np.ndarray:
        """Log probability by language, the best one at 0; all 0 if no known
        language uses the script."""
        candidates = self.scripts.get(script_of(word[0]))
        if candidates is None:
            return np.zeros(len(self.languages))
        score = np.sum([self.triples.get(t, self.unseen) for t in triples(word)], axis=0)
        score = np.where(candidates, score, -np.inf)
        return np.maximum(score - score.max(), -WORD_LIMIT)


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                         docs_per_language: int = 1500, most_triples: int = 50_000) -> LanguageModel:
    """Learns from about ``docs_per_language`` whole texts of each language,
    chosen by a hash of the key, and keeps each language's ``most_triples`` most frequent
    triples. Without labelled texts the model knows no language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], Counter] = {}
        for batch in slices(batches):
            for name, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = Counter(WORD.findall(t or ""))
                grams = found.setdefault((name, "triple"), Counter())
                letters = found.setdefault((name, "script"), Counter())
                for word, n in words.items():
                    letters[script_of(word[0])] += n * len(word)
                    for gram in triples(word):
                        grams[gram] += n
        rows = [(name, kind, item, n) for (name, kind), items in found.items() for item, n in items.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "kind", "item", "n"])

    sample = sample_per_label(docs.select(key, text, lang), lang, key, docs_per_language)
    counts = sample.select(F.col(lang).cast("string"), F.col(text).cast("string")).mapInArrow(
        count, "lang string, kind string, item string, n long").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item"))
    table = counts.withColumn("rank", rank).filter(F.col("rank") <= most_triples).toPandas()

    languages = sorted(table["lang"].unique())
    place = {name: i for i, name in enumerate(languages)}
    totals, scripts, seen = np.ones(len(languages)), {}, {}
    for name, kind, item, n in table[["lang", "kind", "item", "n"]].itertuples(index=False):
        into = seen if kind == "triple" else scripts
        into.setdefault(item, np.zeros(len(languages)))[place[name]] = n
        totals[place[name]] += n * (kind == "triple")
    letters = np.sum([*scripts.values(), np.ones(len(languages))], axis=0)
    candidates = {s: n / letters >= CANDIDATE_SHARE for s, n in scripts.items()}
    unseen = np.log(0.5 / totals)
    return LanguageModel(
        languages, np.log(totals / max(1.0, totals.sum())),
        {t: np.log((n + 0.5) / totals) for t, n in seen.items()}, unseen,
        {s: c for s, c in candidates.items() if c.any()})


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labelling of the rows of ``scores`` (words by languages) with the
    highest sum, less ``penalty`` for each change; ties go to the first language."""
    total = int(scores.sum(axis=0).argmax())
    # If no stretch of words prefers another language by more than the penalty, no change from or to the language with the
    # highest sum can pay. Labellings without that language have a change too, and gain each word's best other score at most.
    better = scores - scores[:, [total]]
    gain = np.cumsum(better, axis=0)
    lowest = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    if (gain - lowest).max() <= penalty and np.delete(better, total, axis=1).max(axis=1, initial=-np.inf).sum() <= penalty:
        return np.full(len(scores), total)
    states = range(scores.shape[1])
    value, steps = [0.0] * len(states), []
    for row in scores.tolist():
        best = max(states, key=value.__getitem__)
        entry = value[best] - penalty
        steps.append([j if value[j] >= entry else best for j in states])
        value = [max(value[j], entry) + row[j] for j in states]
    label, labels = max(states, key=value.__getitem__), np.empty(len(scores), int)
    for i in range(len(scores) - 1, -1, -1):
        labels[i] = label
        label = steps[i][label]
    return labels


def label_languages(docs: DataFrame, model: LanguageModel, columns: list[str], text: str = "text",
                    penalty: float = 20.0) -> DataFrame:
    """The named columns of every document and:

    lang_pred: the language of most letters, ``und`` without letters;
    score: that language's share of the letters (0 without letters);
    spans: (start, stop, lang) of each passage, by character, covering the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        place: dict[str, int] = {}
        rows = np.zeros((1024, len(model.languages)))
        lengths = np.zeros(1024)

        def known(word: str) -> int:
            nonlocal rows, lengths
            if (i := place.get(word)) is None:
                i = place[word] = len(place)
                if i == len(rows):
                    rows, lengths = np.concatenate([rows, np.zeros_like(rows)]), np.concatenate([lengths, np.zeros_like(lengths)])
                letters = sum(map(str.isalpha, word))  # some digits of other scripts pass as word characters
                rows[i] = model.word_score(word) if letters else 0
                lengths[i] = letters
            return i

        def one(t: str | None) -> tuple[str, float, list]:
            words = WORD.findall(t or "")
            if len(place) > REMEMBERED:
                place.clear()
            at = np.fromiter(map(known, words), int, len(words))
            letters = lengths[at]
            if not model.languages or not letters.sum():
                return "und", 0.0, []
            scores = rows[at]
            scores[0] += model.priors
            labels = best_labels(scores, penalty)
            shares = np.bincount(labels, weights=letters, minlength=len(model.languages)) / letters.sum()
            starts = (np.flatnonzero(np.diff(labels)) + 1).tolist()
            begins = [0]
            if starts:
                offsets = [m.start() for m in WORD.finditer(t)]
                begins += [offsets[i] for i in starts]
            spans = [{"start": a, "stop": b, "lang": model.languages[labels[i]]}
                     for a, b, i in zip(begins, [*begins[1:], len(t)], [0, *starts])]
            return model.languages[int(shares.argmax())], float(shares.max()), spans

        for batch in slices(batches):
            found = [one(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[1:], pa.array([x[0] for x in found]), pa.array([x[1] for x in found], pa.float64()),
                pa.array([x[2] for x in found], pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32(), "lang": pa.string()}))),
            ], names=[*columns, "lang_pred", "score", "spans"])

    rows = docs.select(F.col(text).cast("string").alias("_text"), *columns)
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns),
                        "lang_pred string", "score double", f"spans {SPANS}"])
    return rows.mapInArrow(label, schema)
