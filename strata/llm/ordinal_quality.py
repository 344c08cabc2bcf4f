"""Document quality as an ordered grade: a cumulative-link regression on hashed words.

One weighted sum over the words of a text is compared with rising thresholds:
P(grade > j) = logistic(score - threshold j). So all grades share the weights,
and neighbouring grades lie close to each other.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 20
_KNOWN_WORDS = 500_000
_TOKEN = re.compile(r"\w+|[^\w\s]+")


class OrdinalModel(NamedTuple):
    """A weight for each hashed word, and the thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def distinct_words(text: str | None) -> set[str]:
    """The words and runs of signs in a text, and a mark for how often one follows itself."""
    words = _TOKEN.findall((text or "").lower())
    again = sum(map(str.__eq__, words, words[1:])) / max(len(words), 1)
    return {*words, f"<again {round(again * 10)}>"}


def fields(word: str) -> tuple[int, int, int]:
    """Where a word's weights lie: one for itself, two that it shares with words that begin alike."""
    return tuple(zlib.crc32(part.encode()) >> 32 - _BITS for part in (word, "^" + word[:4], "^" + word[:5]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def fit(column: np.ndarray, sizes: np.ndarray, grades: np.ndarray, steps: int = 400, stray: float = 4.5,
        least: float = 0.15, penalty: float = 1e-5, rate: float = 0.3) -> OrdinalModel:
    """Fit by gradient steps of adaptive size (Adam) on texts given as the ``fields`` of their words.

    ``column`` has the fields of all texts on end, and ``sizes`` how many belong to each.
    Only words that tell grades apart get a weight: the share of some grade
    among their texts is off its overall share by ``stray`` standard deviations
    and by ``least``.
    The many chance words of long texts would add up to noise otherwise.
    """
    top = int(grades.max(initial=1))
    row = np.repeat(np.arange(len(grades), dtype=np.int32), sizes)
    graded = np.repeat(grades.astype(np.int8), sizes)
    number, telling = np.bincount(column, minlength=1 << _BITS), np.zeros(1 << _BITS, bool)
    for grade in range(top + 1):
        share = np.clip(np.mean(grades == grade), 1e-3, 1 - 1e-3) if len(grades) else 0.5
        seen = np.bincount(column[graded == grade], minlength=1 << _BITS)
        off = np.abs(seen - number * share)
        telling |= (off > stray * np.sqrt(np.maximum(number, 1) * share * (1 - share))) & (off > least * number)
    telling &= number > 2
    row, column = row[telling[column]], column[telling[column]]
    used, column = np.unique(column, return_inverse=True)
    over = grades[:, None] > np.arange(top)
    share = np.clip(over.mean(0), 1e-3, 1 - 1e-3) if len(grades) else np.full(top, 0.5)
    # Parameters: the weights, the first threshold, and the logarithms of the gaps above it.
    start = -np.log(share / (1 - share))
    p = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for t in range(1, steps + 1 if len(grades) else 1):
        gaps = np.exp(p[len(used) + 1:])
        thresholds = p[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, p[column], len(grades))
        # P(grade = g) is the difference of two neighbouring curves.
        curve = _logistic(score[:, None] - thresholds)
        edge = np.hstack([np.ones((len(score), 1)), curve, np.zeros((len(score), 1))])
        slope = edge * (1 - edge)
        each = np.arange(len(score))
        chance = np.maximum(edge[each, grades] - edge[each, grades + 1], 1e-9)
        lower, upper = slope[each, grades] / chance, slope[each, grades + 1] / chance
        by_score = -(lower - upper) / len(score)
        by_threshold = np.array([(lower[grades == j + 1].sum() - upper[grades == j].sum()) / len(score)
                                 for j in range(top)])
        grown = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, by_score[row], len(used)) + penalty * p[:len(used)],
                                   grown[:1], grown[1:] * gaps])
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        p -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    weights = np.zeros(1 << _BITS, np.float32)
    weights[used] = p[:len(used)]
    return OrdinalModel(weights, p[len(used)] + np.concatenate([[0], np.cumsum(np.exp(p[len(used) + 1:]))]))


def fit_quality(documents: DataFrame, ratings: DataFrame, sample: int = 12_000) -> OrdinalModel:
    """Fit on at most ``sample`` rated documents, chosen by the hash of their id.

    ``ratings`` has doc_id and ``grade``, whole numbers from 0 up; rows with a
    null grade are left out. Without any ratings all scores are equal.
    """
    chosen = (ratings.where("grade is not null").select("doc_id", F.col("grade").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    hashed = F.pandas_udf(lambda texts: texts.map(lambda t: [f for w in distinct_words(t) for f in fields(w)]), "array<int>")
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("grade", hashed("text").alias("fields")).toArrow())
    texts = pa.chunked_array(rows["fields"].chunks, pa.list_(pa.int32())).combine_chunks()
    return fit(texts.flatten().to_numpy(), pc.list_value_length(texts).to_numpy(), rows["grade"].to_numpy().astype(np.int64))


def _weight(model: OrdinalModel, word: str, known: dict[str, float]) -> float:
    if word not in known:
        known[word] = float(model.weights[[*fields(word)]].sum())
    return known[word]


def grader(model: OrdinalModel, wanted: int) -> Callable[[Column | str], Column]:
    """A column function: expected grade, and probability of at least grade ``wanted``.

    Null and empty texts have no words, so the thresholds alone decide.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for texts in batches:
            if len(known) > _KNOWN_WORDS:
                known.clear()
            sums = np.array([sum(_weight(model, w, known) for w in distinct_words(t)) for t in texts])
            over = _logistic(sums[:, None] - model.thresholds)
            yield pd.DataFrame({"expected_grade": over.sum(1), "probability": over[:, wanted - 1]})

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(score, "expected_grade double, probability double")
