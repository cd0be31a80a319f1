"""Whitening of embeddings: coordinates along principal axes, each with variance one.

Vectors become whole numbers (fixed point), so that sums over billions of rows
are exact and do not depend on which task finishes first. The covariance is
summed by tasks, over each distinct vector once, and its axes are found in
mixed precision: eigenvectors in 32 bits, corrected in the longest floating
point the machine has by iterations that are matrix multiplications only
(Ogita and Aishima's refinement). Where eigenvalues lie too close together
for these, a small eigenproblem of the cluster alone separates them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.llm.shared import Shared

AXES = 16
SCALE = 64
#: Entries beyond this are no fixed-point numbers any more.
LARGEST_ENTRY = float(1 << 50)
EXACT_FLOAT = 1 << 53
STEPS = 40


def _orthonormal(x: np.ndarray) -> np.ndarray:
    """Nearly orthonormal columns made so to full precision (each step doubles the right digits)."""
    for _ in range(3):
        x = x @ (3 * np.eye(x.shape[1], dtype=x.dtype) - x.T @ x) / 2
    return x


def _rough(matrix: np.ndarray) -> np.ndarray:
    """Eigenvectors in 32-bit floating point, made orthonormal to the precision of ``matrix``."""
    return _orthonormal(np.linalg.eigh(matrix.astype(np.float32))[1].astype(matrix.dtype))


def _clusters(values: np.ndarray, gap: float) -> np.ndarray:
    """A number for each value, equal where a chain of steps of at most ``gap`` connects two values."""
    order = np.argsort(values)
    numbers = np.empty(len(values), int)
    numbers[order] = np.concatenate(([0], np.cumsum(np.diff(values[order]) > gap)))
    return numbers


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns."""
    a = np.asarray(matrix, np.longdouble)
    norm = np.abs(a).sum(1).max(initial=0)
    if not norm:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / norm
    x, one = _rough(a), np.eye(len(a), dtype=a.dtype)
    enough = 4 * len(a) * np.finfo(a.dtype).eps
    for _ in range(STEPS):
        r, s = one - x.T @ x, x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        rest = np.abs(s - np.diag(values)).sum(1).max()
        if max(rest, np.abs(r).max()) <= enough:
            break
        own = _clusters(values, 2 * (rest + np.abs(r).sum(1).max()))
        apart = own[:, None] != own
        gaps = np.where(apart, values - values[:, None], 1)
        x = x + x @ np.where(apart, (s + values * r) / gaps, r / 2)
        for number in np.flatnonzero(np.bincount(own) > 1):
            columns = own == number
            part = x[:, columns].T @ a @ x[:, columns]
            part -= np.eye(len(part), dtype=a.dtype) * np.trace(part) / len(part)
            width = np.abs(part).max()
            if width > enough:
                x[:, columns] = x[:, columns] @ _rough(part / width)
    order = np.argsort(-values)
    return (values[order] * norm).astype(float), _orthonormal(x[:, order]).astype(float)


@dataclass
class Whitening:
    """Fitted whitening of fixed-point vectors x = floor(scale * c) + origin.

    ``count`` and ``sums`` are over the distinct vectors; ``variances`` and the
    columns of ``axes`` belong to the principal axes, largest variance first.
    ``error`` is the largest absolute entry of the covariance of the whitened
    distinct vectors minus the identity matrix.
    """

    scale: int
    origin: int
    count: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float
    error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """count * x - sums, exactly."""
        largest = max(np.abs(x).max(initial=0) * float(self.count), *map(abs, self.sums), 0)
        kind = np.int64 if largest < 1 << 61 else object
        return x.astype(kind) * self.count - np.array(self.sums, kind)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(float) / self.count @ (self.axes / np.sqrt(self.variances))


def _exact_product(z: np.ndarray) -> np.ndarray:
    """z.T @ z in whole numbers."""
    if float(np.abs(z).max(initial=0)) ** 2 * len(z) < EXACT_FLOAT:
        return (z.T.astype(float) @ z.astype(float)).astype(np.int64).astype(object)
    return z.T.astype(object) @ z.astype(object)


def _deviation(centred: np.ndarray) -> list[int]:
    """Sum of squares of each row, exactly."""
    if float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] >= 1 << 62:
        centred = centred.astype(object)
    return (centred * centred).sum(1).tolist()


def _packed(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


def _summed(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], total: str) -> np.ndarray:
    """Sum of the matrices that ``part`` makes of all batches; each task adds up its own and passes one row for each of the sum's."""
    kind = pa.list_(pa.float64() if total == "double" else pa.decimal128(38, 0))

    def rows(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array([v.tolist() for v in found.values()], kind)], ["place", "totals"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = sum((part(_packed(b["x"])) for b in batches if b.num_rows), 0)
        if isinstance(made, np.ndarray):
            yield rows(dict(enumerate(made)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, totals in zip(batch["place"].to_pylist(), batch["totals"].to_pylist()):
                found[place] = found.get(place, 0) + np.array(totals if total == "double" else [int(t) for t in totals], float if total == "double" else object)
        yield rows(found)

    schema = f"place bigint, totals array<{total}>"
    summed = points.select("x").mapInArrow(run, schema).repartition("place").mapInArrow(add, schema).collect()  # the rows of one matrix
    return np.array([r["totals"] for r in sorted(summed)], float if total == "double" else object)


def fixed_point(vectors: DataFrame, vec_id: str, vector: str, scale: int, origin: int) -> DataFrame:
    """``vec_id`` and ``x``, packed 64-bit whole numbers, of the vectors that can take part.

    NULL and empty vectors, vectors with a NULL, NaN, infinite or absurdly large
    entry, and vectors of another length than most are left out.
    """
    found = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vec")) \
        .where((F.size("vec") > 0) & F.forall("vec", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST_ENTRY)))
    lengths = found.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").head()
    ids = found.schema["vec_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["vec"].flatten().to_numpy(zero_copy_only=False)
            x = (np.floor(flat * scale).astype("<i8") + origin).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([v.tobytes() for v in x], pa.binary())], ["vec_id", "x"])

    return found.where(F.size("vec") == (lengths["n"] if lengths else 0)).mapInArrow(pack, f"vec_id {ids}, x binary")


def fit(points: DataFrame, scale: int, origin: int, axes: int) -> Whitening:
    """Principal axes of the distinct vectors; axes along which nothing varies are left out."""
    once = points.select("x").distinct().checkpoint()
    count = once.count()
    if not count:
        return Whitening(scale, origin, 0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    sums = [int(s) for s in _summed(once, lambda x: x.astype(object).sum(0, keepdims=True), "decimal(38,0)")[0]]
    near = np.array([s // count for s in sums])  # whole numbers nearest below the mean: products stay small and exact
    size = len(sums)
    exact = np.array([int(t) for t in _summed(once, lambda x: _exact_product(x - near), "decimal(38,0)").ravel()], object).reshape(size, size)
    off = np.array([s - count * int(c) for s, c in zip(sums, near)], object)
    products = exact * count - np.outer(off, off)
    quotient, rest = products // count ** 2, products % count ** 2
    covariance = quotient.astype(np.longdouble) + (rest / count ** 2).astype(np.longdouble)
    variances, vectors = eigen(covariance)
    total = float(np.trace(covariance))
    kept = min(axes, int((variances > total * size * np.finfo(float).eps).sum()))
    model = Whitening(scale, origin, count, sums, variances[:kept], vectors[:, :kept], total)
    shared = Shared(points.sparkSession, model)

    def squares(x: np.ndarray) -> np.ndarray:
        white = shared.value.whiten(shared.value.centred(x))
        return white.T @ white

    if kept:
        model.error = float(np.abs(_summed(once, squares, "double") / count - np.eye(kept)).max())
    return model


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = SCALE, origin: int = 0,
           axes: int = AXES) -> DataFrame:
    """Each usable row's place along the main principal axes: ``vec_id, deviation, whitened, n, explained, identity_error``.

    An entry c counts as floor(scale * c) + origin. ``whitened`` has up to
    ``axes`` entries, fewer where the vectors vary in fewer directions, and none
    if all are equal. ``deviation`` is the squared distance from the mean times
    n squared, exactly; ``n`` the number of distinct vectors; ``explained`` each
    axis' share of the total variance. See ``fixed_point`` for rows that take no
    part. Repeated rows are all returned but count once in the fit; other
    columns are ignored.
    """
    points = fixed_point(vectors, vec_id, vector, scale, origin)
    model = fit(points, scale, origin, axes)
    shared, ids = Shared(vectors.sparkSession, model), points.schema["vec_id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = shared.value.centred(_packed(batch["x"]))
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(_deviation(centred), pa.decimal128(38, 0)),
                     pa.array(list(shared.value.whiten(centred)), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    explained = [float(v / model.total_variance) for v in model.variances]
    return points.mapInArrow(project, f"vec_id {ids}, deviation decimal(38,0), whitened array<double>") \
        .select("*", F.lit(model.count).cast("bigint").alias("n"), F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
                F.lit(float(model.error)).alias("identity_error"))
