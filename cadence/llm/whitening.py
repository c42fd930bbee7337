"""Whitening of embeddings: principal components of all distinct vectors, each scaled to unit variance.

Every task keeps the eigenvalues and eigenvectors of the vectors it has seen. Each further vector, centred, adds a matrix of
rank one, and the new eigenvalues are the roots of one secular equation. (A block of more vectors than dimensions is first
condensed to fewer ones with the same scatter.) The spectra of two tasks are joined the same way, one
eigenvector at a time. These updates round off a little, so a last pass over all vectors measures their covariance within the
basis found (Rayleigh-Ritz) and turns the basis onto the exact components.

Entries are counted in steps of 1/`steps`, as whole numbers. Sums over them are exact, so the mean taken away is too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.stored import stored

COMPONENTS = 16
STEPS = 64
LARGEST = 1 << 31  # steps; entries beyond count as this
JOINED = 16  # spectra that one task joins
TINY = 1e-13


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each of the rising poles.

    Returns the roots and their distances to all poles, [root, pole]. A root is sought from its nearest pole on, which keeps
    small distances exact.
    """
    above = np.append(poles[1:], poles[-1] + weights.sum())
    width = above - poles
    apart = poles[None, :] - poles[:, None]
    left = 1 + (weights / (apart - width[:, None] / 2)).sum(1) >= 0
    origin = np.where(left, poles, above)
    apart = poles[None, :] - origin[:, None]
    low, high = np.where(left, 0.0, -width / 2), np.where(left, width / 2, 0.0)
    ends = np.stack([poles - origin, above - origin])  # the poles around each root
    below = np.tri(len(poles))
    x = (low + high) / 2
    for _ in range(60):
        gap = apart - x[:, None]
        terms = weights / gap
        value = 1 + terms.sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slopes = terms / gap
        first = np.einsum("ij,ij->i", slopes, below)
        second = slopes.sum(1) - first
        # The sum is replaced by one with the same value and slopes, but only the two poles around the root.
        near, far = ends - x
        c = value - near * first - far * second
        a = (near + far) * value - near * far * (first + second)
        b = near * far * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = x + step
        new = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
        settled = np.abs(new - x) <= 1e-10 * np.abs(new)
        x = new
        if settled.all():
            break
    return origin + x, apart - x[:, None]


@dataclass
class Spectrum:
    """Eigenvalues (rising) and eigenvectors (columns) of the scatter of `count` vectors with the exact `sums`."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add_rank_one(self, vector: np.ndarray, weight: float = 1.0) -> None:
        """Eigenvalues and eigenvectors after adding `weight` times the outer product of `vector` with itself."""
        values, vectors = self.values, self.vectors
        along = vectors.T @ vector
        total = weight * (along @ along)
        if total <= 0:
            return
        # Deflation: within equal eigenvalues the basis is free, so it is turned until one vector alone meets the update.
        scale = TINY * (values[-1] + total)
        edges = np.flatnonzero(np.diff(values) > scale) + 1
        if len(edges) + 1 < len(values):
            for a, b in zip([0, *edges], [*edges, len(values)], strict=True):
                mirror = along[a:b].copy()
                length = np.copysign(np.linalg.norm(mirror), mirror[-1])
                if b - a > 1 and length:
                    mirror[-1] += length
                    mirror /= np.linalg.norm(mirror)
                    vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
                    along[a:b] = 0
                    along[b - 1] = -length
        # Eigenvectors that the update doesn't meet stay as they are.
        moved = np.flatnonzero(weight * along * along > scale * TINY)
        if not len(moved):
            return
        poles, part = values[moved], along[moved]
        roots, apart = secular_roots(poles, weight * part * part)
        # The update that has exactly these roots; its eigenvectors are at right angles to each other.
        ratio = -apart.copy()
        between = poles[:, None] - poles[None, :]
        np.fill_diagonal(between, 1.0)
        ratio /= between
        exact = np.sqrt(np.abs(np.prod(ratio, 0))) * np.sign(part)
        turned = exact / apart
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        vectors[:, moved] = vectors[:, moved] @ turned.T
        values[moved] = roots
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]

    def add_vector(self, vector: np.ndarray) -> None:
        if self.count:
            self.add_rank_one(vector - self.sums / self.count, self.count / (self.count + 1))
        self.count += 1
        self.sums += vector

    def add_block(self, rows: np.ndarray) -> None:
        """Take in many vectors. As many rows as there are dimensions can stand for a longer block: they have its scatter."""
        if len(rows) <= rows.shape[1]:
            for vector in rows:
                self.add_vector(vector)
            return
        sums = rows.sum(0)
        few = np.linalg.qr(rows - sums / len(rows), mode="r")
        self._shift(len(rows), sums)
        for vector in few:
            self.add_rank_one(vector)

    def join(self, other: Spectrum) -> None:
        """Take in another spectrum, one eigenvector after the other."""
        self._shift(other.count, other.sums)
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.add_rank_one(vector, value)

    def _shift(self, count: int, sums: np.ndarray) -> None:
        """Count further vectors in; the distance between the two means adds to the scatter."""
        if self.count and count:
            self.add_rank_one(sums / count - self.sums / self.count, self.count * count / (self.count + count))
        self.count += count
        self.sums += sums

    def packed(self) -> pa.RecordBatch:
        parts = [self.sums.tobytes(), self.values.tobytes(), self.vectors.tobytes()]
        return pa.RecordBatch.from_arrays(
            [pa.array([self.count], pa.int64()), *[pa.array([p], pa.binary()) for p in parts]], names=list(SPECTRUM)
        )

    @classmethod
    def unpacked(cls, count: int, sums: bytes, values: bytes, vectors: bytes) -> Spectrum:
        size = len(sums) // 8
        return cls(
            count, np.frombuffer(sums, np.int64).copy(), np.frombuffer(values).copy(),
            np.frombuffer(vectors).reshape(size, size).copy(),
        )


SPECTRUM = {"count": "long", "sums": "binary", "values": "binary", "vectors": "binary"}
_SPECTRUM_SCHEMA = ", ".join(f"`{name}` {kind}" for name, kind in SPECTRUM.items())


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size), np.int64)
    if (lengths == size).all():
        out[:] = flat.reshape(-1, size)
    else:
        out[np.arange(size) < lengths[:, None]] = flat
    return out


def spectrum_of(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all rows of `x`. Tasks send one spectrum each, and these are joined in groups until one is left."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for batch in batches:
            found.add_block(_matrix(batch.column("x"), size))
        if found.count:
            yield found.packed()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for batch in batches:
            for row in batch.to_pylist():
                found.join(Spectrum.unpacked(*row.values()))
        if found.count:
            yield found.packed()

    spectra = stored(vectors.select("x").mapInArrow(update, _SPECTRUM_SCHEMA), "whitening-spectra")
    left = spectra.count()
    while left > JOINED:
        left = -(-left // JOINED)
        spectra = spectra.repartition(left).mapInArrow(join, _SPECTRUM_SCHEMA)
    found = Spectrum.empty(size)
    for row in spectra.collect():  # at most `JOINED` rows
        found.join(Spectrum.unpacked(*row))
    return found


def _covariance(vectors: DataFrame, size: int, project, width: int) -> np.ndarray:
    """The mean outer product of `project(rows)` with itself over all rows of `x`: one small matrix from every task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((width, width)), 0
        for batch in batches:
            rows = project(_matrix(batch.column("x"), size))
            total += rows.T @ rows
            count += len(rows)
        cells = np.arange(width * width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.append(total, float(count)))], names=["cell", "value"])

    sums = vectors.select("x").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(width * width + 1)
    for cell, value in sums.collect():  # as many rows as the matrix has cells
        out[cell] = value
    return out[:-1].reshape(width, width) / max(out[-1], 1)


@dataclass
class Whitening:
    """Components of the distinct vectors: `axes` (columns), their `variances`, and how well they do."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        whole = self.sums // self.count
        return (rows - whole) - (self.sums - whole * self.count) / self.count

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.axes / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Squared distances to the mean times the squared number of vectors: whole numbers, exact."""
        whole = self.sums // self.count
        rows, rest = rows - whole, self.sums - whole * self.count
        largest = int(np.abs(rows).max(initial=0)) + 1
        if (largest * self.count) ** 2 * len(rest) >= 1 << 63:
            rows, rest = rows.astype(object), rest.astype(object)
        return (((rows * self.count - rest) ** 2).sum(1)).tolist()


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Learn the leading components of the rows of `x`; directions without variance are none."""
    found = spectrum_of(vectors, size)
    if not found.count:
        return Whitening(0, found.sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    basis = np.linalg.qr(found.vectors)[0]
    fitted = Whitening(found.count, found.sums, basis, np.ones(size), np.zeros(size))
    within = _covariance(vectors, size, fitted.whitened, size)
    variances, turn = np.linalg.eigh(within)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > TINY * max(np.trace(within), TINY)]
    fitted.axes, fitted.variances = basis @ turn[:, order], variances[order]
    fitted.explained = variances[order] / np.trace(within) if len(order) else np.zeros(0)
    if len(order):
        error = _covariance(vectors, size, fitted.whitened, len(order)) - np.eye(len(order))
        fitted.identity_error = float(np.abs(error).max())
    return fitted


def whitened_embeddings(rows: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Each vector along the leading components of all distinct vectors, scaled so that their covariance is the identity.

    Takes `vec_id` and `embedding`; returns one row for each row and component: `vec_id`, `component` (from 1, most variance
    first), `n` (distinct vectors), `deviation` (n * n times the squared distance to the mean, in steps, exact), `whitened`,
    `explained` (share of the variance) and `identity_error` (largest error of the covariance of all whitened vectors).

    Rows whose vector is null or holds a null or non-finite entry are left out. Shorter vectors count as ending in zeros.
    Rows that repeat a vector or an id are all returned, but each vector counts once for the components. There are fewer
    components if the vectors vary in fewer directions, and no rows if they don't vary at all.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    usable = rows.select("vec_id", "embedding").where(finite)

    def whole(c):
        steps_from_zero = F.floor(F.greatest(F.least(c.cast("double") * steps, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
        return steps_from_zero.cast("long")

    usable = usable.select("vec_id", F.transform("embedding", whole).alias("x"))
    size = usable.agg(F.max(F.size("x"))).first()[0] or 1
    fitted = fit_whitening(stored(usable.select("x").distinct(), "whitening-vectors"), size, components)
    shared = rows.sparkSession.sparkContext.broadcast(fitted)  # one square matrix

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            numbers = _matrix(batch.column("x"), size)
            deviation = pa.array([str(d) for d in known.deviations(numbers)], pa.string())
            values = known.whitened(numbers)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), deviation, pa.array(list(values), pa.list_(pa.float64()))],
                names=["vec_id", "deviation", "whitened"],
            )

    if not len(fitted.variances):
        usable = usable.limit(0)
    kind = rows.schema["vec_id"].dataType.simpleString()
    found = usable.mapInArrow(apply, f"vec_id {kind}, deviation string, whitened array<double>")
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained]) if len(fitted.explained) else F.array().cast("array<double>")
    return found.select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(fitted.count).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )
