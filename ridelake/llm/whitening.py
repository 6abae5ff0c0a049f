"""Whitening of vectors by an incremental eigendecomposition of their covariance.

* Every task keeps the eigenvalues and eigenvectors of the centred scatter of the vectors it has
  read. A further vector raises the scatter by a matrix of rank one. The new eigenvalues are the
  roots of a secular equation; directions that the vector does not touch, and all but one of
  those with equal eigenvalues, are deflated, that is left out of it.
* Two such spectra are combined by adding the directions of one to the other, one at a time.
  This happens in a tree of grouped steps, so that no task holds more than a few.
* A last pass over all vectors refines the result (Rayleigh-Ritz): it projects them on the
  eigenvectors found so far and solves the small remaining problem to double precision.

Tasks and driver hold matrices of ``width * width`` numbers, however many vectors there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .centroid_clusters import largest
from .saved import saved
from .top_k_search import quantized

FAN = 16
"""Partial results that one task combines."""

SPARE = 1e-12
"""Share of the whole variance below which a component holds nothing but rounding errors."""

ROOT = 1e-13
"""Relative error at which a root of the secular equation is good enough; the last pass mends the rest."""

_EPS = np.finfo(float).eps
_PART = "width int, part int, whole binary, real binary"


def _roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``d[i] - root[j]`` for all roots of ``1 + sum(z^2 / (d - root)) = 0``; ``d`` rises strictly.

    Root ``j`` lies between ``d[j]`` and the next one. It is searched as the distance to the
    nearer of the two, by steps that fit a rational function to both sides of the sum.
    """
    n, weight, one = len(d), z * z, np.ones(len(d))
    following = np.append(d[1:], d[-1] + weight.sum())
    other = np.append(weight[1:], 0.0)
    gap = following - d
    lower = np.tri(n)
    terms = weight / (d - (d + gap / 2)[:, None])
    middle = 1 + terms @ one
    right = middle < 0
    right[-1] = False
    origin = np.where(right, following, d)
    poles = d - origin[:, None]
    near, far = d - origin, following - origin
    low, high = np.where(middle < 0, near + gap / 2, near), np.where(middle < 0, far, near + gap / 2)

    def solved(c, p, q):
        """The root of ``c x^2 - p x + q`` between the two poles."""
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            return np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))

    rest = middle + 2 * (weight - other) / gap  # all but the two nearest terms, taken as constant at first
    x = solved(rest, rest * (near + far) + weight + other, rest * near * far + weight * far + other * near)
    x = np.where((x > low) & (x < high), x, (low + high) / 2)
    left = np.arange(n)  # the roots that are not good enough yet
    for _ in range(60):
        at = x[left]
        apart = poles[left] - at[:, None]
        terms = weight / apart
        value = 1 + terms @ one
        still = np.abs(value) > ROOT * (1 + np.abs(terms) @ one)
        if not still.any():
            break
        left, at, value, slopes = left[still], at[still], value[still], terms[still] / apart[still]
        low[left], high[left] = np.where(value < 0, at, low[left]), np.where(value < 0, high[left], at)
        slope, below = slopes @ one, (slopes * lower[left]) @ one
        a, b = near[left] - at, far[left] - at
        moved = at + solved(value - a * below - b * (slope - below), (a + b) * value - a * b * slope, a * b * value)
        x[left] = np.where((moved > low[left]) & (moved < high[left]), moved, (low[left] + high[left]) / 2)
    return (poles - x[:, None]).T


class Spectrum:
    """Number, mean, eigenvalues (rising) and eigenvectors (columns) of the centred scatter of some vectors."""

    def __init__(self, width: int):
        self.n, self.mean = 0, np.zeros(width)
        self.values, self.vectors = np.zeros(width), np.eye(width)

    def add(self, x: np.ndarray) -> None:
        """Take in one vector."""
        self.n += 1
        off = x - self.mean
        self.mean = self.mean + off / self.n
        self.lift(off * math.sqrt((self.n - 1) / self.n))

    def combine(self, other: Spectrum) -> None:
        """Take in all vectors that another spectrum has read."""
        n = self.n + other.n
        if other.n:
            off = other.mean - self.mean
            self.lift(off * math.sqrt(self.n * other.n / n))
            for value, vector in zip(other.values, other.vectors.T):
                self.lift(vector * math.sqrt(max(value, 0.0)))
            self.n, self.mean = n, self.mean + off * (other.n / n)

    def lift(self, v: np.ndarray) -> None:
        """Add ``v v'`` to the scatter."""
        z = v @ self.vectors
        close = 8 * _EPS * (self.values[-1] + z @ z if len(z) else 0.0)
        if close == 0:
            return
        equal = np.flatnonzero(np.diff(self.values) <= close)
        for run in np.split(equal, np.flatnonzero(np.diff(equal) > 1) + 1) if len(equal) else ():
            self._turn(slice(run[0], run[-1] + 2), z)
        live = np.flatnonzero(np.abs(z) * math.sqrt(z @ z) > close)
        # Values of a run differ a little; only its last one is still alive.
        d, z = self.values[live], z[live]
        if not len(live):
            return
        apart = _roots(d, z)
        values = d - np.diagonal(apart)
        # The weights that have exactly these roots keep the eigenvectors at right angles.
        between = d[None, :] - d[:, None]
        np.fill_diagonal(between, 1.0)
        weights = np.sqrt(np.abs(np.prod(-apart / between, axis=1)))
        turn = (np.copysign(weights, z)[:, None]) / apart
        turn /= np.sqrt((turn * turn).sum(axis=0))
        self.values[live] = values
        self.vectors[:, live] = self.vectors[:, live] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _turn(self, run: slice, z: np.ndarray) -> None:
        """Reflect directions with equal eigenvalues so that only the last one has a share in ``z``."""
        part = z[run].copy()
        size = math.sqrt(part @ part)
        if size and np.abs(part[:-1]).max() > 0:
            part[-1] += math.copysign(size, part[-1])
            part /= math.sqrt(part @ part)
            self.vectors[:, run] -= 2 * np.outer(self.vectors[:, run] @ part, part)
            z[run] -= 2 * part * (z[run] @ part)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut into rows of equal vector length, with the vectors as a matrix."""
    for batch in batches:
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(part), width)


def _row(width: int, part: int, whole, real) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([width], pa.int32()), pa.array([part], pa.int32()), pa.array([np.asarray(whole, np.int64).tobytes()], pa.binary()),
         pa.array([np.concatenate([np.ravel(r) for r in real]).tobytes()], pa.binary())], names=["width", "part", "whole", "real"])


def _in_tree(parts: DataFrame, tasks: int, combine: Callable[[int, list], tuple]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """One result per vector length from the partial ones of ``tasks`` tasks, ``FAN`` at a time."""
    def step(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        width = rows[0]["width"]
        found = [(np.frombuffer(r["whole"], np.int64), np.frombuffer(r["real"], float)) for r in rows]
        whole, real = found[0] if len(found) == 1 else combine(width, found)
        return pa.Table.from_batches([_row(width, rows[0]["part"], whole, [real])])

    for _ in range(max(1, math.ceil(math.log(max(tasks, 1), FAN)))):
        parts = (parts.withColumn("group", F.floor(F.col("part") / FAN).cast("int"))
                 .groupBy("width", "group").applyInArrow(step, _PART)
                 .withColumn("part", F.floor(F.col("part") / FAN).cast("int")))
    return {r.width: (np.frombuffer(r.whole, np.int64), np.frombuffer(r.real, float)) for r in parts.collect()}


def _spectra(batches):
    """The spectrum and the exact sums of a task's vectors, one for each vector length."""
    found: dict[int, tuple[Spectrum, np.ndarray]] = {}
    for _, vectors in _matrices(batches):
        width = vectors.shape[1]
        spectrum, total = found.setdefault(width, (Spectrum(width), np.zeros(width, np.int64)))
        total += vectors.sum(axis=0)
        for x in vectors.astype(float):
            spectrum.add(x)
    for width, (s, total) in found.items():
        yield _row(width, TaskContext.get().partitionId(), [s.n, *total], [s.mean, s.values, s.vectors])


def _joined_spectra(width: int, rows: list) -> tuple[np.ndarray, np.ndarray]:
    one = Spectrum(width)
    for whole, real in rows:
        s = Spectrum(width)
        s.n, s.mean, s.values = int(whole[0]), real[:width], real[width:2 * width]
        s.vectors = real[2 * width:].reshape(width, width)
        one.combine(s)
    return sum(whole for whole, _ in rows), np.concatenate([one.mean, one.values, one.vectors.ravel()])


class Whitening:
    """Number of vectors, exact sums, and the leading ``components`` of their covariance."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.base = np.array([s // n for s in sums], dtype=np.int64)
        self.rest = np.array([s % n for s in sums], dtype=np.int64)
        self.axes, self.variances, self.trace = np.eye(len(sums)), np.ones(len(sums)), 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.base) - self.rest / self.n

    def refine(self, scatter: np.ndarray, components: int) -> None:
        """Solve the problem that is left after projecting all vectors on ``axes``."""
        variances, turn = np.linalg.eigh(scatter / self.n)
        self.trace = float(variances.sum())
        lead = np.argsort(-variances, kind="stable")[:components]
        self.axes, self.variances = self.axes @ turn[:, lead], variances[lead]
        self.solid = self.variances > SPARE * self.trace

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (self.centred(vectors) @ self.axes) * np.where(self.solid, 1 / np.sqrt(np.where(self.solid, self.variances, 1)), 0)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """``sum((n * x - sums)^2)`` per vector, exact, whatever its size."""
        off = (vectors - self.base)
        squares, mixed = (off * off).sum(axis=1).astype(object), (off.astype(object) @ self.rest.astype(object))
        return list(self.n * self.n * squares - 2 * self.n * mixed + sum(int(r) ** 2 for r in self.rest))


def fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """One model per vector length; ``vectors`` needs ``width`` and ``vector`` without nulls."""
    tasks = vectors.rdd.getNumPartitions()
    models = {width: (Whitening(int(whole[0]), list(map(int, whole[1:]))), real) for width, (whole, real) in
              _in_tree(vectors.mapInArrow(_spectra, _PART), tasks, _joined_spectra).items()}
    for width, (model, real) in models.items():
        model.axes = np.linalg.qr(real[2 * width:].reshape(width, width))[0]
    models = {width: model for width, (model, _) in models.items()}

    def projected(batches):
        scatter: dict[int, np.ndarray] = {}
        for _, found in _matrices(batches):
            y = models[found.shape[1]].centred(found) @ models[found.shape[1]].axes
            scatter[found.shape[1]] = scatter.get(found.shape[1], 0) + y.T @ y
        for width, total in scatter.items():
            yield _row(width, TaskContext.get().partitionId(), [], [total])

    total = lambda width, rows: (rows[0][0], sum(real for _, real in rows))
    for width, (_, scatter) in _in_tree(vectors.mapInArrow(projected, _PART), tasks, total).items():
        models[width].refine(scatter.reshape(width, width), components)
    return models


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors on the leading eigenvectors of their covariance and scale them to unit variance.

    ``vectors`` needs ``id`` and ``vector`` (array of whole numbers); other columns are ignored.
    Null vectors and those with null components take no part; components beyond
    ``centroid_clusters.largest`` are set to it. Vectors of each length are whitened apart from the others.

    Returns for each row and component (from 1, by falling variance): ``id, component, n`` (vectors
    of that length), ``deviation`` (exact ``sum((n * x - sum of all)^2)``; null beyond 64 bits),
    ``whitened``, ``explained`` (share of the whole variance), ``identity_error`` (largest difference
    of the whitened vectors' covariance from the identity) and ``deviation_text`` (the deviation in
    digits, however large). A component without variance, as when all vectors are equal, has
    the value 0 and does not count for ``identity_error``. An empty table gives an empty result.
    """
    usable = (vectors.select("id", F.col("vector").cast("array<long>").alias("vector"))
              .where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
              .withColumn("width", F.size("vector")))
    bound = F.floor(F.sqrt(F.lit(2.0**62) / F.col("width")) / 2)
    usable = saved(usable.withColumn("vector", F.transform("vector", lambda x: F.greatest(-bound, F.least(bound, x)))), "vectors")
    models = fit(usable, components)

    def project(batches):
        for part, found in _matrices(batches):
            model = models[found.shape[1]]
            exact = model.deviations(found)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("width"), pa.array([d if d < 2**63 else None for d in exact], pa.int64()),
                 pa.array(list(map(str, exact))), pa.array(model.whitened(found).tolist(), pa.list_(pa.float64()))],
                names=["id", "width", "deviation", "deviation_text", "whitened"])

    kind = usable.schema["id"].dataType.simpleString()
    done = saved(usable.mapInArrow(project, f"id {kind}, width int, deviation long, deviation_text string, "
                                            "whitened array<double>"), "whitened-vectors")
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = done.groupBy("width").agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))).alias(f"c{i}_{j}")
                                        for i, j in pairs]).collect()
    rows = []
    for r in found:
        model = models[r.width]
        error = max((abs(r[f"c{i}_{j}"] - (i == j)) for i, j in pairs
                     if i < len(model.solid) and model.solid[i] and model.solid[j]), default=0.0)
        rows += [(r.width, c + 1, model.n, float(v / model.trace) if model.trace else 0.0, float(error))
                 for c, v in enumerate(model.variances)]
    about = done.sparkSession.createDataFrame(rows, "width int, component int, n long, explained double, identity_error double")
    return (done.select("id", "width", "deviation", "deviation_text", F.posexplode("whitened").alias("at", "whitened"))
            .withColumn("component", F.col("at") + 1).join(F.broadcast(about), ["width", "component"])
            .select("id", "component", "n", "deviation", "whitened", "explained", "identity_error", "deviation_text"))


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """The eight leading whitened components of all embeddings."""
    x = F.transform(quantized("embedding", 1024), lambda c: c + 100_000)
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), x.alias("vector"))
    return whiten(vectors, components=8).withColumnRenamed("id", "vec_id")
