"""Whitening of embeddings by incremental eigendecomposition.

Each partition keeps the eigenvalues and eigenvectors of the scatter of its
vectors and takes every further vector in as a centred rank-one update: the new
eigenvalues are the roots of a secular equation, and directions that the update
does not touch are deflated. Partitions are then combined in a tree, again by
rank-one updates. A last pass over all vectors measures the covariance in the
basis found and turns the basis onto its exact axes (Rayleigh-Ritz).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.tables import store

COMPONENTS = 8
#: Entries are counted in steps of 1/STEPS from an offset, so that their sums are exact.
STEPS = 1024
OFFSET = 100_000
#: Partial decompositions that one task combines.
FAN_IN = 16

_EPS = float(np.finfo(float).eps)


def secular_roots(d: np.ndarray, z2: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(d) + rho z z', and the matrix of d minus each of them.

    ``d`` ascends without ties, all of ``z2`` (the squares of z) and ``rho`` are
    positive. Root i lies between d[i] and d[i + 1]. It is kept as a distance
    from the nearer of the two, so that differences lose no digits.
    """
    n = len(d)
    upper = np.append(d[1:], d[-1] + 1.5 * rho * z2.sum())
    width = upper - d
    middle = 1 + rho * (z2[:, None] / ((d[:, None] - d) - width / 2)).sum(axis=0)
    right = middle < 0
    right[-1] = False
    near = np.arange(n) + right
    apart = d[:, None] - d[near]
    low = np.where(right, -width / 2, np.where(middle < 0, width / 2, 0.0))
    high = np.where(right, 0.0, np.where(middle < 0, width, width / 2))
    left_pole, right_pole = d - d[near], upper - d[near]
    below = np.tri(n, dtype=bool).T
    at = (low + high) / 2
    for _ in range(80):
        delta = apart - at
        terms = rho * z2[:, None] / delta
        slopes = terms / delta
        f = 1 + terms.sum(axis=0)
        low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
        # No closer than the rounding of the terms and of the root itself.
        rounding = 8 * (1 + np.abs(terms).sum(axis=0)) + np.abs(at) * slopes.sum(axis=0)
        if (np.abs(f) <= _EPS * rounding).all():
            break
        # Replace the sum by two poles, those beside the root, and solve that.
        one, two = left_pole - at, right_pole - at
        slope_one = (slopes * below).sum(axis=0)
        slope_two = slopes.sum(axis=0) - slope_one
        a = (one + two) * f - one * two * (slope_one + slope_two)
        b = one * two * f
        c = f - one * slope_one - two * slope_two
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            after = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        at = np.where((after >= low) & (after <= high) & (after != 0), after, (low + high) / 2)
    return d[near] + at, apart - at


class Spectrum:
    """Eigenvalues (ascending) and eigenvectors of the scatter of ``n`` vectors with sums ``total``."""

    def __init__(self, total, n=0, values=None, basis=None):
        self.n, self.total = n, np.array(total, dtype=np.int64)
        size = len(self.total)
        self.values = np.zeros(size) if values is None else np.array(values)
        self.basis = np.eye(size) if basis is None else np.array(basis).reshape(size, size)

    def add_direction(self, v: np.ndarray) -> None:
        """Add v v' to the scatter."""
        values, z = self.values, v @ self.basis
        rho = float(z @ z)
        if rho == 0:
            return
        z /= np.sqrt(rho)
        tiny = 8 * _EPS * (values[-1] + rho)
        # Of equal eigenvalues all but one can be turned away from the update.
        for i in np.flatnonzero(np.diff(values) <= tiny):
            r = float(np.hypot(z[i], z[i + 1]))
            if r > 0:
                c, s = z[i + 1] / r, z[i] / r
                first, second = self.basis[:, i].copy(), self.basis[:, i + 1].copy()
                self.basis[:, i], self.basis[:, i + 1] = c * first - s * second, s * first + c * second
                z[i], z[i + 1] = 0, r
        on = np.flatnonzero(np.abs(z) * rho > tiny)
        if len(on):
            d = values[on]
            roots, apart = secular_roots(d, z[on] ** 2, rho)
            # The z for which these roots are exact keeps the eigenvectors orthogonal.
            between = d[:, None] - d
            np.fill_diagonal(between, 1)
            exact = np.sqrt(np.abs((apart / between).prod(axis=1)))
            turn = np.copysign(exact, z[on])[:, None] / apart
            self.basis[:, on] = self.basis[:, on] @ (turn / np.linalg.norm(turn, axis=0))
            values[on] = roots
            order = np.argsort(values, kind="stable")
            self.values, self.basis = values[order], self.basis[:, order]

    def add_vector(self, x: np.ndarray) -> None:
        """Take in one more vector of whole numbers."""
        if self.n:
            self.add_direction((x - self.total / self.n) * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.total += x

    def add_spectrum(self, other: Spectrum) -> None:
        """Take in the vectors behind another spectrum."""
        if self.n and other.n:
            apart = other.total / other.n - self.total / self.n
            self.add_direction(apart * np.sqrt(self.n * other.n / (self.n + other.n)))
        for value, axis in zip(other.values, other.basis.T):
            if value > 0:
                self.add_direction(axis * np.sqrt(value))
        self.n += other.n
        self.total += other.total


_SPECTRUM = "part long, n long, total array<long>, values array<double>, basis array<double>"


def _whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * entries).astype(np.int64).reshape(-1, size) + OFFSET


def _row(spectrum: Spectrum, part: int) -> dict:
    return {"part": [part], "n": [spectrum.n], "total": [spectrum.total.tolist()],
            "values": [spectrum.values.tolist()], "basis": [spectrum.basis.ravel().tolist()]}


def _decompose(size: int):
    def run(batches):
        spectrum = Spectrum(np.zeros(size))
        for batch in batches:
            for x in _whole_numbers(batch.column("embedding"), size):
                spectrum.add_vector(x)
        if spectrum.n:
            yield pa.RecordBatch.from_pydict(_row(spectrum, TaskContext.get().partitionId()))
    return run


def _combine(rows: pd.DataFrame) -> pd.DataFrame:
    spectra = [Spectrum(r.total, r.n, r.values_, r.basis)
               for r in rows.rename(columns={"values": "values_"}).sort_values("part").itertuples()]
    for other in spectra[1:]:
        spectra[0].add_spectrum(other)
    return pd.DataFrame(_row(spectra[0], int(rows["part"].min()) // FAN_IN))


def decompose(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all rows of ``vectors``, combined from those of its partitions."""
    spectra = store(vectors.select("embedding").mapInArrow(_decompose(size), _SPECTRUM), "spectra")
    while spectra.count() > 1:
        spectra = store(spectra.groupBy(F.floor(F.col("part") / FAN_IN).alias("of"))
                        .applyInPandas(_combine, _SPECTRUM), "spectra")
    last = spectra.first()
    return Spectrum(last.total, last.n, last["values"], last.basis)


def _scatter(vectors: DataFrame, fit: Spectrum, axes: np.ndarray) -> np.ndarray:
    """Covariance of the projections of all vectors on ``axes``, about their own mean."""
    n, total, size = fit.n, fit.total, len(fit.total)

    def run(batches):
        products = np.zeros((axes.shape[1] + 1, axes.shape[1]))
        for batch in batches:
            at = (n * _whole_numbers(batch.column("embedding"), size) - total) / n @ axes
            products[:-1] += at.T @ at
            products[-1] += at.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"sums": [products.ravel().tolist()]})

    sums = (vectors.select("embedding").mapInArrow(run, "sums array<double>")
            .select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).toPandas())
    products = sums.sort_values("pos")["sum"].to_numpy().reshape(-1, axes.shape[1]) / n
    return products[:-1] - np.outer(products[-1], products[-1])


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the axes of largest variance, each scaled to variance 1.

    ``embeddings`` has vec_id and embedding; other columns are ignored. Entries
    are first rounded down to steps of 1/1024. Returns a row for each vector and
    component: vec_id, component (from 1, by falling variance), n (vectors in
    the fit), deviation (squared distance from the mean, times n squared),
    whitened, explained (share of the variance) and identity_error (how far the
    covariance of all whitened values is from the identity). Left out are
    vectors that are null or empty, hold a null or non-finite entry, or are of
    another length than most. Repeated rows each count. A direction
    without variance is no component: equal vectors alone give no rows, and so
    does an empty table.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(finite)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().where("size > 0")
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    nothing = embeddings.sparkSession.createDataFrame([], schema)
    if most is None:
        return nothing
    vectors = vectors.where(F.size("embedding") == most["size"])
    fit = decompose(vectors, most["size"])
    values, turn = np.linalg.eigh(_scatter(vectors, fit, fit.basis))
    variance = float(values.sum())
    keep = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * variance]
    if not keep:
        return nothing
    axes = fit.basis @ turn[:, keep] / np.sqrt(values[keep])
    error = float(np.abs(_scatter(vectors, fit, axes) - np.eye(len(keep))).max())
    shares = values[keep] / variance
    n, total, size = fit.n, fit.total, len(fit.total)

    def project(batches):
        for batch in batches:
            apart = n * _whole_numbers(batch.column("embedding"), size) - total
            rows, k = len(apart), len(shares)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * k, n)), pa.array(np.repeat((apart * apart).sum(axis=1), k)),
                 pa.array((apart / n @ axes).ravel()), pa.array(np.tile(shares, rows)),
                 pa.array(np.full(rows * k, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight strongest whitened components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
