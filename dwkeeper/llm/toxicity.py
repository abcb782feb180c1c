"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters and digit substitutions read as the Latin
letters they stand for. The lexicon holds beginnings of words and short words as a whole, found in
one pass over a text with an Aho-Corasick automaton; hits inside an exception phrase don't count.
Exceptions are phrases of two words that harmless documents have in common around such a word. The summed weight, scaled
down for long texts, becomes a probability by a logistic curve fitted to the same labels.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwkeeper.sources.scratch import materialize

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = {"а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l",
               "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "υ": "u", "ν": "v", "х": "x", "у": "y",
               "α": "a", "ε": "e", "ι": "i", "κ": "k", "ο": "o", "ρ": "p", "τ": "t",
               "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Harmless phrases around words that are insults elsewhere, known before any are learned.
EXCEPTIONS = ("trash can", "trash bin", "taking out the trash", "clown fish", "circus clown", "pond scum")
PREFIXES = (4, 5, 6, 8, 12)
_FOLD = str.maketrans({**LOOK_ALIKES, **{c: " " for c in "\t\n\v\f\r.,;:!?\"'()[]{}<>/\\|-_*#%&+=~^`"}})


def fold(text: str | None) -> str:
    """The text as the lexicon sees it, with a space before every word."""
    return " " + (text or "").lower().translate(_FOLD) + " "


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, phrases that excuse them, and the curve from weight to score."""

    weights: dict[str, float]
    slope: float = 1.0
    level: float = -3.0
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)


@lru_cache(maxsize=2)
def _automaton(entries: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, weight in entries:
        automaton.add_word(f" {word}", (len(word), weight))
    for phrase in exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
    automaton.make_automaton()
    return automaton


def weigh(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of all hits outside exception phrases, scaled down with the logarithm of the length."""
    hits, excused = [], []
    for end, (size, weight) in automaton.iter(folded):
        (excused if weight is None else hits).append((end - size, end, weight))
    if excused:
        # A hit is excused if a phrase that begins no later ends no earlier.
        excused.sort()
        total, reach, k = 0.0, -1, 0
        for begin, end, weight in sorted(hits):
            while k < len(excused) and excused[k][0] <= begin:
                reach, k = max(reach, excused[k][1]), k + 1
            total += weight if end > reach else 0
    else:
        total = sum(w for _, _, w in hits)
    return total / math.log(math.e + len(folded) / 1000)


def _beginnings(folded: str) -> Iterator[tuple[str, str]]:
    """``(beginning, word before)`` for each word; a word of less than four letters as a whole, with a space after it."""
    before = ""
    for word in folded.split():
        if len(word) >= PREFIXES[0]:
            for n in PREFIXES:
                yield word[:n], before
                if n >= len(word):
                    break
        else:
            yield word + " ", before
        before = word


def _settings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {pair for text in batch["text"] for pair in _beginnings(fold(text.as_py()))}
        yield pa.record_batch([pa.array([p for p, _ in found], pa.string()), pa.array([b for _, b in found], pa.string())],
                              ["word", "before"])


def _occurrences(words: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = defaultdict(int)
            for text in batch["text"]:
                for word in words.intersection({p for p, _ in _beginnings(fold(text.as_py()))}):
                    found[word] += 1
            yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                  ["word", "n"])
    return run


def _phrases(weights: dict[str, float]):
    """Pairs of neighbouring words around lexicon words, once for each text that has them."""
    def held(word: str) -> bool:
        return f"{word} " in weights or any(word[:n] in weights for n in PREFIXES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                words = fold(text.as_py()).split()
                found += {(f"{a} {b}", toxic) for a, b in zip(words, words[1:]) if held(a) or held(b)}
            yield pa.record_batch([pa.array([p for p, _ in found], pa.string()), pa.array([t for _, t in found], pa.int32())],
                                  ["phrase", "toxic"])
    return run


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve by Newton's method, with a small penalty on both."""
    design, theta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p) + 1e-9)) @ design + 0.01 * np.eye(2),
                               design.T @ (y - p) - 0.01 * theta)
        theta = theta + step
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(theta[1])


def learn(labelled: DataFrame, sample: int = 20_000, support: int = 8) -> Lexicon:
    """A lexicon from ``labelled (text, toxic)``, fitted on at most ``sample`` different texts.

    A word beginning enters when it stands in toxic documents after at least ``support``
    different words, so that the wording of one much-copied document doesn't, and is far rarer
    in others. A phrase around such a word is an exception when at least ``support`` harmless
    documents have it and hardly any toxic one. Without toxic rows the lexicon is empty and every
    document scores low.
    """
    drawn = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("text").alias("draw"))
    last = drawn.select("draw", "toxic").distinct().orderBy("draw", "toxic").limit(sample).agg(F.max("draw")).first()[0]
    rows = materialize(drawn.where(F.col("draw") <= F.lit(last)).dropDuplicates(["draw", "toxic"]), "labelled")
    rows = rows.repartition(max(1, rows.count() // 500)).select("text", "toxic")
    size = {bool(r["toxic"]): r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not size.get(True):
        return Lexicon({})
    bad, fine = rows.where("toxic = 1").select("text"), rows.where("toxic = 0").select("text")
    seen = bad.mapInArrow(_settings, "word string, before string").distinct().groupBy("word").count().where(
        F.col("count") >= support)
    toxic = {r["word"]: min(r["count"], size[True]) for r in seen.collect()}
    clean = {r["word"]: r["n"] for r in fine.mapInArrow(_occurrences(frozenset(toxic)), "word string, n long").groupBy(
        "word").agg(F.sum("n").alias("n")).collect()}
    score = {w: math.log((n + 0.5) / (size[True] + 1)) - math.log((clean.get(w, 0) + 0.5) / (size.get(False, 0) + 1))
             for w, n in toxic.items()}
    chosen: dict[str, float] = {}
    for word in sorted((w for w in score if score[w] >= 3), key=lambda w: (len(w), w)):
        if not any(score[word] <= chosen.get(word[:n], -99) + 1 for n in PREFIXES if n < len(word)):
            chosen[word] = round(score[word], 3)
    weights = dict(sorted(chosen.items()))
    common = rows.mapInArrow(_phrases(weights), "phrase string, toxic int").groupBy("phrase").agg(
        F.count_if(F.col("toxic") == 0).alias("fine"), F.count_if(F.col("toxic") == 1).alias("bad")).where(
        (F.col("fine") >= support) & (F.col("bad") * 20 <= F.col("fine")))
    exceptions = tuple(sorted({*EXCEPTIONS, *(r["phrase"] for r in common.collect())}))
    automaton_of = tuple(weights.items())

    def weigh_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(automaton_of, exceptions)
        for batch in batches:
            yield pa.record_batch([pa.array([weigh(fold(t.as_py()), automaton) for t in batch["text"]], pa.float64()),
                                   batch["toxic"].cast(pa.int32())], ["x", "y"])

    points = rows.mapInArrow(weigh_all, "x double, y int").toPandas()
    return Lexicon(weights, *_curve(points["x"].to_numpy(), points["y"].to_numpy().astype(float)), exceptions)


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` for each row of ``documents (doc_id, text)``; a null text scores as an empty one."""
    entries = tuple(lexicon.weights.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(entries, lexicon.exceptions)
        for batch in batches:
            x = np.array([weigh(fold(t.as_py()), automaton) for t in batch["text"]], float)
            score = 1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.level, -30, 30)))
            yield pa.record_batch([batch["doc_id"], pa.array(score, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
