"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are first quantised to whole numbers, so that sums and the covariance are exact whatever the
number of tasks or the order of rows. Eigenvectors of the covariance come from a fast float32
solver and are then corrected in float64 by Ogita and Aishima's iteration, which only multiplies
matrices. It cannot separate eigenvectors whose eigenvalues nearly agree; those clusters are solved
anew within their own small subspace.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossbar.config import scratch_dir

#: Quantised entries are smaller than this; vectors with larger ones are left out like non-finite ones.
LARGEST = 1 << 24
_ROWS = 2048


def quantise(vectors: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold usable vectors, and those as ``floor(scale * entry)``. All must have one length."""
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max(initial=0))
    entries = vectors.values.slice(vectors.offsets[0].as_py(), int(lengths.sum()))
    flat = np.floor(scale * entries.to_numpy(zero_copy_only=False).astype("float64"))
    rows = flat.reshape(-1, width) if width else np.zeros((len(vectors), 0))
    usable = np.isfinite(rows).all(1) & (np.abs(np.nan_to_num(rows)) < LARGEST).all(1)
    return np.flatnonzero(usable), rows[usable].astype("int32")


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for low in range(0, batch.num_rows, _ROWS):
        yield batch.slice(low, _ROWS)


def _packed(vectors: pa.Array) -> np.ndarray:
    """Packed vectors of one length as rows of whole numbers."""
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i4").reshape(len(vectors), -1).astype("int64")


def _exact_sums(rows: DataFrame, table) -> list[list[int]]:
    """Add up the integer matrices that ``table`` makes of each batch of packed vectors.

    Tasks add up their own batches first; then one matrix row after another is added across tasks.
    Products of whole numbers under 2**24 may need more than 64 bits, so sums are Python's."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in (p for b in batches for p in _parts(b) if p.num_rows):
            found = table(_packed(part.column(0))).astype(object)
            total = found if total is None else total + found
        if total is not None:
            texts = [" ".join(map(str, line)) for line in total]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int32()), pa.array(texts)], ["line", "sums"])

    def add(lines: pa.Table) -> pa.Table:
        total = sum(np.array([int(v) for v in text.split()], dtype=object) for text in lines["sums"].to_pylist())
        return pa.table({"line": lines["line"][:1], "sums": [" ".join(map(str, total))]})

    sums = rows.select("x").mapInArrow(partial, "line int, sums string").groupBy("line").applyInArrow(add, "line int, sums string")
    return [[int(v) for v in r["sums"].split()] for r in sorted(sums.collect(), key=lambda r: r["line"])]


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to float64 precision."""
    size = len(matrix)
    scale = float(np.abs(matrix).max(initial=0.0)) or 1.0
    a = matrix / scale
    x = np.linalg.eigh(a.astype("float32"))[1].astype("float64")
    norm = np.linalg.norm(a, 2)
    last = np.inf
    for _ in range(rounds):
        r = np.eye(size) - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        error = float(np.linalg.norm(off + r * values, 2) + norm * np.linalg.norm(r, 2))
        close = 2 * (np.linalg.norm(off, 2) + norm * np.linalg.norm(r, 2))
        # Eigenvalues nearer to each other than the error are a cluster: solve it in its own subspace.
        order = np.argsort(values)
        groups = np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1)
        clusters = [g for g in groups if len(g) > 1]
        if clusters and error > 1e-14 * norm:
            x = x + x @ (r / 2)
            for members in clusters:
                base = x[:, members]
                middle = float(values[members].mean())
                inner = base.T @ (a @ base - middle * base)
                x[:, members] = base @ np.linalg.eigh((inner + inner.T) / 2)[1]
            r = np.eye(size) - x.T @ x
            s = x.T @ a @ x
            values = np.diag(s) / (1 - np.diag(r))
            off = s - np.diag(values)
            close = 2 * np.finfo("float64").eps * size * norm
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        step = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1.0), r / 2)
        np.fill_diagonal(step, np.diag(r) / 2)
        x = x + x @ step
        moved = float(np.abs(step).max(initial=0.0))
        if moved < 4 * np.finfo("float64").eps or (moved < 1e-12 and moved >= last):
            break
        last = moved
    # Rounding errors grow where a gap is small; this makes the vectors orthogonal again.
    for _ in range(2):
        x = x + x @ (np.eye(size) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) * scale
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


@dataclass
class Whitening:
    """What turns a quantised vector into its whitened components."""

    scale: int
    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def components(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of rows of whole numbers; a component without variance is NaN."""
        centred = (self.n * x.astype("float64") - np.array(self.sums, "float64")) / self.n
        with np.errstate(invalid="ignore", divide="ignore"):
            return centred @ self.vectors / np.where(self.values > 0, np.sqrt(np.abs(self.values)), np.nan)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of ``(n * x - sums) ** 2`` of each row; None where it needs more than 64 bits."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        if largest**2 * max(1, x.shape[1]) < 1 << 63:
            return ((self.n * x.astype("int64") - np.array(self.sums, "int64")) ** 2).sum(1).tolist()
        exact = ((self.n * x.astype(object) - np.array(self.sums, dtype=object)) ** 2).sum(1).tolist()
        return [v if v < 1 << 63 else None for v in exact]


def _usable(rows: DataFrame, vector: str) -> DataFrame:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col(vector).isNotNull() & finite)


def fit_whitening(rows: DataFrame, vector: str = "embedding", *, components: int = 4, scale: int = 256) -> Whitening:
    """Fit on each distinct quantised vector once.

    The driver holds one matrix of the vectors' length squared. All usable vectors must have the same length."""
    spark = rows.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in _parts(b)):
            x = quantise(part.column(0), scale)[1]
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x.astype("<i4")], pa.binary())], ["x"])

    path = scratch_dir(spark, "vectors")
    _usable(rows, vector).select(vector).mapInArrow(pack, "x binary").distinct().write.parquet(path)
    fit = spark.read.parquet(path)

    # Column sums with the number of rows; then products of entries less a whole number near their mean.
    first = _exact_sums(fit, lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]))
    if not first or not first[0]:
        return Whitening(scale, fit.count(), [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    sums, n = first[0], first[1][0]
    middle = [(2 * s + n) // (2 * n) for s in sums]

    def products(x: np.ndarray) -> np.ndarray:
        z = x - np.array(middle)
        if int(np.abs(z).max()) ** 2 * len(z) < 1 << 53:
            return (z.T.astype("float64") @ z.astype("float64")).astype("int64")
        return z.T.astype(object) @ z.astype(object)

    rest = [s - n * m for s, m in zip(sums, middle)]
    squares = _exact_sums(fit, products)
    # One correctly rounded division for each entry of the covariance.
    covariance = np.array([[(n * v - rest[i] * rest[j]) / n**2 for j, v in enumerate(line)] for i, line in enumerate(squares)])
    values, vectors = refined_eigenvectors(covariance)
    trace = float(np.trace(covariance))
    kept = min(components, len(values))
    # Below this, an eigenvalue is zero but for rounding.
    values = np.where(values > trace * len(values) * np.finfo("float64").eps, values, 0.0)[:kept]
    model = Whitening(scale, n, sums, values, vectors[:, :kept], values / trace if trace > 0 else np.full(kept, np.nan))
    model.identity_error = _identity_error(fit, model)
    return model


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened fit rows is from the identity, over components with variance."""
    alive = np.flatnonzero(model.values > 0)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(alive), len(alive)))
        for part in (p for b in batches for p in _parts(b) if p.num_rows):
            white = model.components(_packed(part.column(0)))[:, alive]
            total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (i, j, total)], ["i", "j", "v"])

    if not len(alive):
        return 0.0
    sums = fit.select("x").mapInArrow(partial, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    return max(abs(r["v"] / model.n - (r["i"] == r["j"])) for r in sums)


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component: ``id_col, component`` (from 1), ``n`` (vectors fitted on),
    ``deviation``, ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``.

    Rows without a vector, or with a null, non-finite or oversized entry, are left out. ``whitened`` is
    null for a component without variance. Repeated rows give repeated results; other columns are ignored."""
    kept = len(model.values)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in _parts(b) if p.num_rows):
            found, x = quantise(part.column(1), model.scale)
            count = len(found) * kept
            white = model.components(x).ravel() if count else np.zeros(0)
            deviations = np.repeat(np.array(model.deviations(x), dtype=object), kept) if count else []
            columns = [
                part.column(0).take(pa.array(np.repeat(found, kept))),
                pa.array(np.tile(np.arange(1, kept + 1), len(found)), pa.int32()),
                pa.array(np.full(count, model.n), pa.int64()),
                pa.array(list(deviations), pa.int64()),
                pa.array(white, pa.float64(), from_pandas=True),
                pa.array(np.tile(model.explained, len(found)), pa.float64(), from_pandas=True),
                pa.array(np.full(count, model.identity_error), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = f"`{id_col}` {dict(rows.dtypes)[id_col]}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return _usable(rows, vector).select(id_col, vector).mapInArrow(apply, schema)
