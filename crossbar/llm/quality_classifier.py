"""Text quality classifier trained from trusted good documents and unlabelled ones.

There are no trusted bad documents. The classifier minimises the non-negative unbiased
risk of positive-unlabelled learning: the unlabelled documents stand for bad ones after the
good ones' share is taken off, with the share of good documents among them estimated first.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossbar.llm.hashed_text import words

#: Characters of one class are alike to the classifier; all others in ASCII form the last class but one.
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".", ",", "!", "?", "|", "#*$%&", "<>{}[]()", ";:", "'\"", "-_/=+")
_KINDS = len(_CLASSES) + 2
_CLASS = np.full(256, _KINDS - 1, dtype=np.uint16)
_CLASS[:128] = _KINDS - 2
for _number, _members in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _members]] = _number
N_FEATURES = _KINDS * _KINDS + 6


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: how often one class of characters follows another, word lengths and repeats."""
    out = np.zeros((len(texts), N_FEATURES), dtype=np.float32)
    for found in words(texts):
        kinds = _CLASS[found.data]
        pairs = kinds[:-1] * _KINDS + kinds[1:]
        lengths = found.ends - found.starts
        for i in range(found.last - found.first):
            begin, end = found.bounds[i], found.bounds[i + 1]
            row = out[found.first + i]
            if end - begin > 1:
                row[: _KINDS * _KINDS] = np.sqrt(np.bincount(pairs[begin : end - 1], minlength=_KINDS * _KINDS) / (end - begin - 1))
            own = slice(found.offsets[i], found.offsets[i + 1])
            n_words = own.stop - own.start
            if n_words:
                distinct = len(np.unique(found.hashes[own]))
                row[_KINDS * _KINDS :] = (
                    np.log1p(n_words) / 10,
                    lengths[own].mean() / 10,
                    (lengths[own] <= 3).mean(),
                    (lengths[own] >= 14).mean(),
                    np.log(distinct) / np.log(n_words + 1),
                    (found.hashes[own][1:] == found.hashes[own][:-1]).mean() if n_words > 1 else 0,
                )
    return out


@dataclass
class QualityModel:
    """A linear classifier over scaled text features, and the estimated share of good documents."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of good quality, 0 to 1."""
        return _sigmoid((features - self.centre) * self.scale @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Adam:
    def __init__(self, size: int, rate: float) -> None:
        self.mean, self.square, self.rate, self.steps = np.zeros(size), np.zeros(size), rate, 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        return self.rate * (self.mean / (1 - 0.9**self.steps)) / (np.sqrt(self.square / (1 - 0.999**self.steps)) + 1e-8)


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, penalty: float, steps: int) -> np.ndarray:
    """Weights that minimise the non-negative risk for ``prior``; without one, that tell the two sets apart."""
    weights = np.zeros(positive.shape[1], dtype=positive.dtype)
    adam = _Adam(len(weights), 0.02)
    for _ in range(steps):
        at_positive, at_unlabelled = _sigmoid(positive @ weights), _sigmoid(unlabelled @ weights)
        as_positive = positive.T @ (at_positive - 1) / len(positive)
        from_unlabelled = unlabelled.T @ at_unlabelled / len(unlabelled)
        if prior is None:
            gradient = as_positive + from_unlabelled
        else:
            from_positive = positive.T @ at_positive / len(positive)
            risk = -np.log1p(-at_unlabelled.clip(max=1 - 1e-9)).mean() + prior * np.log1p(-at_positive.clip(max=1 - 1e-9)).mean()
            negative = from_unlabelled - prior * from_positive
            # A negative risk below zero is overfitting: step back from it instead.
            gradient = prior * as_positive + negative if risk >= 0 else -negative
        weights -= adam.step(gradient + penalty * np.append(weights[:-1], 0)).astype(weights.dtype)
    return weights


def _estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled, from the scores at which the two differ least.

    No score range can hold a larger share of all positives than of the unlabelled divided by the
    prior, so the smallest ratio above any score bounds it; a margin keeps small counts from deciding.
    """
    levels = np.quantile(positive, np.linspace(0, 0.9, 181))
    above_positive = np.array([(positive >= c).mean() for c in levels])
    above_unlabelled = np.array([(unlabelled >= c).mean() for c in levels])
    margin = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(unlabelled)) + 1 / np.sqrt(len(positive)))
    best = np.argmin((above_unlabelled + margin) / above_positive)
    return float(np.clip(above_unlabelled[best] / above_positive[best], 0.02, 0.98))


def fit_model(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, penalty: float = 1e-4, steps: int = 600) -> QualityModel:
    """Train on feature rows of trusted positives and of unlabelled documents.

    Without either kind of rows the model can't tell documents apart and scores all the same:
    1 if there are no unlabelled rows to differ from, 0.5 if there are no positives.
    """
    size = N_FEATURES
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0 if not len(positive) else 30.0, 0.5)
    centre = unlabelled.mean(axis=0)
    scale = 1 / np.maximum(unlabelled.std(axis=0), 0.01)
    p, u = (_with_bias((x - centre) * scale) for x in (positive, unlabelled))
    if prior is None:
        apart = _fit(p[::2], u[::2], None, 1e-3, steps // 2)
        prior = _estimate_prior(p[1::2] @ apart, u[1::2] @ apart) if len(p) > 1 and len(u) > 1 else 0.5
    weights = _fit(p, u, prior, penalty, steps)
    return QualityModel(centre, scale, weights[:-1], float(weights[-1]), prior)


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_features(batch.column("text"))
        features = pa.array([r.tobytes() for r in rows], pa.binary())
        yield pa.record_batch({"trusted": batch.column("trusted"), "doc_id": batch.column("doc_id"), "features": features})


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One model from all rows of a partition."""
    found: dict[bool, list[bytes]] = {True: [], False: []}
    for batch in batches:
        for trusted, features in zip(batch.column("trusted").to_pylist(), batch.column("features").to_pylist()):
            found[trusted].append(features)
    arrays = [np.frombuffer(b"".join(found.pop(kind)), dtype=np.float32).reshape(-1, N_FEATURES) for kind in (True, False)]
    yield pa.record_batch({"model": pa.array([pickle.dumps(fit_model(*arrays))], pa.binary())})


def train_quality_model(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 20_000
) -> QualityModel:
    """Train from ``docs`` and the ids of good ones in ``trusted``.

    About ``max_rows`` trusted and as many unlabelled documents are used, chosen by a hash of their
    ids, so reruns give the same model. Rows without an id are left out. Only ids and texts are read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    ids = trusted.select(F.col(id_col).cast("long").alias("doc_id")).where("doc_id is not null").distinct()

    def some(rows: DataFrame, seed: int) -> DataFrame:
        share = int(1_000_000 * min(1.0, max_rows / max(1, rows.count())))
        return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share)

    positive = some(ids, 1).join(texts, "doc_id").select(F.lit(True).alias("trusted"), "doc_id", "text")
    unlabelled = some(texts, 2).select(F.lit(False).alias("trusted"), "doc_id", "text")
    # Features are taken where the texts are; one task then fits the bounded sample.
    rows = [
        part.mapInArrow(_features_of, "trusted boolean, doc_id long, features binary").limit(2 * max_rows)
        for part in (positive, unlabelled)
    ]
    sample = rows[0].unionByName(rows[1]).repartition(1).sortWithinPartitions("trusted", "doc_id", "features")
    found = sample.mapInArrow(_fit_rows, "model binary").collect()
    none = np.zeros((0, N_FEATURES), dtype=np.float32)
    return pickle.loads(found[0]["model"]) if found else fit_model(none, none)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score", keep: list[str] | None = None
) -> DataFrame:
    """Score every row from 0 to 1, from its whole text.

    The score is added to the columns named in ``keep``, by default all; an older column named
    ``score_col`` is replaced. Null texts score as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in (docs.columns if keep is None else keep) if c != score_col]
    rows = docs.select(*[docs[c] for c in keep], docs[text_col].alias("_scored_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(text_features(batch.columns[-1])).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], score_col])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], T.StructField(score_col, T.DoubleType())]))
