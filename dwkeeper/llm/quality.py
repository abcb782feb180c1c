"""Document quality from rules that vote or abstain.

Each rule looks at one measure of a text and votes good, bad or not at all. How far a rule can
be trusted is not set by hand: expectation-maximisation estimates each rule's accuracy from how
the rules agree over the whole corpus, and a document is judged by its posterior probability of
being good. The estimation sees only how often each combination of votes occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwkeeper.llm.words import by_size, text_bytes, windows, word_hashes

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_bytes(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(wanted[data], dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _table(values: bytes) -> np.ndarray:
    out = np.zeros(256, np.int8)
    out[list(values)] = 1
    return out


_SYMBOL = _table(SYMBOLS)
_LETTER = 1 - _table(bytes([*range(128, 192), 0x20, *range(9, 14)]))


def _duplicate_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _repeat_words(words: np.ndarray, bounds: np.ndarray, width: int = 3) -> np.ndarray:
    """Words per text that lie in a window of ``width`` words found at least twice in that text."""
    out = np.zeros(len(bounds) - 1, np.int64)
    runs, at = windows(words, bounds, width)
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        if b - a > 1:
            own = runs[a:b]
            order = np.argsort(own, kind="stable")
            same = own[order[1:]] == own[order[:-1]]
            if same.any():
                covered = np.zeros(b - a + width - 1, bool)
                starts = np.concatenate([order[1:][same], order[:-1][same]])
                for k in range(width):
                    covered[starts + k] = True
                out[i] = covered.sum()
    return out


def measure(texts: pa.Array) -> pa.StructArray:
    """The ``MEASURES`` of each text; a null text has the measures of an empty one."""
    texts = pc.fill_null(texts, "")
    data, offsets = text_bytes(texts)
    words, bounds = word_hashes(texts)
    columns = [np.diff(bounds), _count_bytes(data, offsets, _LETTER), _count_bytes(data, offsets, _SYMBOL),
               np.array([_duplicate_lines(t.as_py()) for t in texts], np.int64), _repeat_words(words, bounds)]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def with_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with a struct column ``measures``; one of that name is replaced."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, measure(batch["text"])], [*batch.schema.names, "measures"])

    documents = documents.drop("measures")
    measures = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])
    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, T.StructField("measures", measures)]))


def base_failed(m: Column) -> Column:
    """Too short to judge, or more than half of the words repeated."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


#: name -> (measure as a share, good below, bad above); between the limits the rule abstains.
RULES = {
    "short": (lambda m: -m["n_words"], -80, -50),
    "repetitive": (lambda m: m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1)), 0.3, 0.5),
    "symbols": (lambda m: m["n_symbols"] / F.greatest(m["n_words"], F.lit(1)), 0.1, 0.5),
    "symbol_chars": (lambda m: m["n_symbols"] / F.greatest(m["word_chars"], F.lit(1)), 0.02, 0.1),
    "duplicate_lines": (lambda m: m["n_dup_lines"] / F.greatest(m["n_words"], F.lit(1)), 0.01, 0.05),
    "long_words": (lambda m: m["word_chars"] / F.greatest(m["n_words"], F.lit(1)), 10, 14),
    "short_words": (lambda m: -m["word_chars"] / F.greatest(m["n_words"], F.lit(1)), -3, -2),
}


def votes(m: Column) -> Column:
    """One digit per rule: 0 abstains, 1 good, 2 bad."""
    digits = [F.when(share(m) <= good, 1).when(share(m) > bad, 2).otherwise(0) for share, good, bad in RULES.values()]
    return reduce(lambda code, digit: code * 3 + digit, digits, F.lit(0))


def posterior(codes: np.ndarray, counts: np.ndarray, rules: int = len(RULES), rounds: int = 200) -> np.ndarray:
    """Probability of good for each combination of votes, given how often each occurs.

    Every rule has a chance of each vote under good and under bad documents. The start takes the
    rules at their word, which also fixes what good means. Counts are smoothed by one vote.
    """
    ballots = codes[:, None] // 3 ** np.arange(rules)[::-1] % 3
    good = (1 + (ballots == 1).sum(1)) / (2 + (ballots > 0).sum(1) + 2 * rules * (ballots == 2).sum(1))
    for _ in range(rounds):
        logit = np.zeros(len(codes))
        for weight, sign in ((good * counts, 1), ((1 - good) * counts, -1)):
            logit += sign * np.log(weight.sum() + 1)
            for r in range(rules):
                chance = np.bincount(ballots[:, r], weight, 3) + 1
                logit += sign * np.log(chance / chance.sum())[ballots[:, r]]
        before, good = good, 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
        if np.abs(good - before).max() < 1e-6:
            break
    return good


def judge(measured: DataFrame, least: float = 0.5) -> DataFrame:
    """``measured`` with ``quality`` and ``kept``, the first a probability.

    Reads the column ``measures``. A document is kept when its quality is at least ``least`` and
    it doesn't fail outright, see :func:`base_failed`. The driver receives one row for each
    combination of votes that occurs, at most 3 to the number of rules.
    """
    found = measured.groupBy(votes(F.col("measures")).alias("code")).count().toPandas()
    if not len(found):
        return measured.withColumns({"quality": F.lit(0.0), "kept": F.lit(False)})
    good = posterior(found["code"].to_numpy(), found["count"].to_numpy())
    table = F.create_map(*[F.lit(x) for pair in zip(found["code"].tolist(), good.tolist()) for x in pair])
    quality = table[votes(F.col("measures"))]
    return measured.withColumn("quality", quality).withColumn(
        "kept", (F.col("quality") >= least) & ~base_failed(F.col("measures")))
