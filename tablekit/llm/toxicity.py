"""Severity grades for harmful text by ordinal regression.

Grades are ordered: 0 is harmless, each higher one worse.  The model is a
cumulative-link one: the chance that a text's grade exceeds ``k`` is
``sigmoid(score - threshold[k])``.  All thresholds share the same word
weights, so every labelled text teaches every border.  The expected severity is
the sum of these chances.

A text's features are its distinct words and their beginnings, hashed: a word
adds the weights of itself and of its first four and five letters, which covers
inflected and made-up forms of words seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.tokens import slices

BUCKETS = 1 << 18

_AROUND = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word, without the signs around it."""
    word = word.strip(_AROUND)
    return [xxhash.xxh32_intdigest(f) % BUCKETS for f in {word, f"{word[:5]}-", f"{word[:4]}-"}] if word else []


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For every text and grade ``k``, the chance of a grade over ``k``."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def telling_features(features: list[np.ndarray], harmful: np.ndarray, least: float = 3.0) -> np.ndarray:
    """How far each feature's number of harmful texts lies above chance, in
    standard deviations; 0 for features nearer to chance than ``least`` on
    either side, which includes all that occur in one or two texts."""
    flat = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
    found = np.bincount(flat, minlength=BUCKETS)
    bad = np.bincount(flat, np.repeat(harmful.astype(float), [len(f) for f in features]), BUCKETS)
    share = harmful.mean() if len(harmful) else 0.0
    off = (bad - share * found) / np.sqrt(np.maximum(found * share * (1 - share), 1e-9))
    return np.where((np.abs(off) >= least) & (found > 2), off, 0.0)


def severity_grades(features: list[np.ndarray], harmful: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Grades from yes/no labels: 0 for harmless texts; of the harmful ones, 2
    for the half in which words typical of harm are densest, 1 for the others."""
    density = np.array([np.mean(telling[f] > 0) if len(f) else 0.0 for f in features])
    middle = np.median(density[harmful]) if harmful.any() else 0.0
    return np.where(harmful, 1 + (density > middle), 0)


def fit(features: list[np.ndarray], grades: np.ndarray, telling: np.ndarray, steps: int = 600,
        decay: float = 1e-5) -> SeverityModel:
    """Fit weights of the ``telling`` features and thresholds to graded texts, by
    gradient steps with momentum and per-weight scaling (Adam).

    Rare grades weigh as much as common ones.  Thresholds stay in order: each is
    the one before plus a positive gap.
    """
    top = max(int(grades.max(initial=0)), 1)
    features = [f[telling[f] != 0] for f in features]
    used, flat = np.unique(np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64), return_inverse=True)
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    over = (grades[:, None] > np.arange(top)).astype(float)
    share = over.mean(0).clip(1e-6, 1 - 1e-6)
    importance = np.where(over == 1, 0.5 / share, 0.5 / (1 - share))
    # Parameters: weights, the first threshold, logarithms of the gaps.
    x = np.r_[np.zeros(len(used)), 1.0, np.zeros(top - 1)]
    momentum, scale = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        weights, gaps = x[:len(used)], np.exp(x[len(used) + 1:])
        thresholds = x[len(used)] + np.r_[0, np.cumsum(gaps)]
        scores = np.bincount(owner, weights[flat], len(features))
        error = (_sigmoid(scores[:, None] - thresholds) - over) * importance / len(features)
        down = -error.sum(0)
        gradient = np.concatenate([
            np.bincount(flat, error.sum(1)[owner], len(used)) + decay * weights,
            [down.sum()], np.cumsum(down[::-1])[::-1][1:] * gaps])
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient ** 2
        x = x - 0.05 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = x[:len(used)]
    return SeverityModel(weights, x[len(used)] + np.r_[0, np.cumsum(np.exp(x[len(used) + 1:]))])


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> SeverityModel:
    """Fit a model on texts that are known to be toxic or not.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows where either is null
    are left out.  About ``most_rows`` of the labelled texts, chosen by a hash of
    their id, are used and bound what the driver holds.  Without a harmful
    example every text is harmless.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(most_rows / max(known.count(), 1), 1.0)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [np.array([f for w in set((t or "").lower().split()) for f in word_features(w)], "<i4").tobytes()
                         for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["harmful"], pa.array(found, pa.binary())], names=["harmful", "features"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select(
        (F.col("toxic") > 0).alias("harmful"), "text").mapInArrow(described, "harmful boolean, features binary").toArrow()
    harmful = rows["harmful"].to_numpy()
    if not harmful.any():
        return SeverityModel(np.zeros(BUCKETS), np.array([np.inf]))
    features = [np.frombuffer(f, "<i4") for f in rows["features"].to_pylist()]
    telling = telling_features(features, harmful)
    return fit(features, severity_grades(features, harmful, telling), telling)


def grade(docs: DataFrame, model: SeverityModel, *carried: str) -> DataFrame:
    """``row`` (a struct of the carried columns), ``expected_severity``,
    ``grade`` (the highest that is more likely reached than not) and ``toxic``
    (any grade over 0) for every row of ``docs``.

    Null and empty texts have no features and are harmless: severity 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    inside = "text" in carried

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}

        def score(text: str | None) -> float:
            words = set((text or "").lower().split())
            new = words.difference(known)
            known.update((w, float(model.weights[word_features(w)].sum()) if word_features(w) else 0.0) for w in new)
            total = sum(map(known.__getitem__, words)) if words else -np.inf
            if len(known) > 300_000:
                for w in new:
                    del known[w]
            return total

        for batch in batches:
            for part in slices(batch):
                texts = part["row"].field("text") if inside else part["text"]
                above = model.above(np.array([score(t) for t in texts.to_pylist()]))
                grades = (above > 0.5).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(above.sum(1)), pa.array(grades.astype(np.int32)), pa.array(grades > 0)],
                    names=["row", "expected_severity", "grade", "toxic"])

    rows = docs.select(F.struct(*carried).alias("row"), *([] if inside else ["text"]))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(graded, f"row {kind}, expected_severity double, grade int, toxic boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with their own columns, by a
    model trained on those that ``labels`` covers."""
    model = train(docs, labels)
    return grade(docs, model, *docs.columns).where("NOT toxic").select("row.*")
