"""Whitening of embeddings with the leading eigenvectors of their covariance.

The eigenvectors come from a Jacobi-Davidson iteration that never forms the covariance: it
only asks for products of it with a few vectors, and each product is one pass of centred
rows over the cluster. The driver holds vectors of one row's length, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.tables import kept
from hirelake.plans.jobs import job

COMPONENTS = 16
STEPS, SHIFT = 64, 1_000_000  # a component c becomes the integer floor(STEPS * c) + SHIFT
INNER_STEPS = 8               # of MINRES for each correction
MAX_ROUNDS = 200
WHITENED = "id string, component int, deviation long, whitened double"

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """A basis of what the columns of ``new`` add to the orthonormal ``bases``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(3):
        for basis in bases:
            new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10 * max(1, sizes.max(initial=0))] if len(sizes) else new
    return new


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``right``.

    ``apply`` multiplies column i with the matrix of system i. All systems advance
    together, so that a step needs one product.
    """
    def scaled(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.linalg.norm(v, axis=0)
        return np.divide(v, size, out=np.zeros_like(v), where=size > 0), size

    x = np.zeros_like(right)
    v, beta = scaled(right)
    v_old, w, w_old = (np.zeros_like(right) for _ in range(3))
    rest, cos_old, cos, sin_old, sin = beta, *(np.full(right.shape[1], c) for c in (1.0, 1.0, 0.0, 0.0))
    beta = np.zeros_like(beta)
    for _ in range(steps):
        # One Lanczos step, then the rotations that keep the small system triangular.
        p = apply(v) - beta * v_old
        alpha = (v * p).sum(axis=0)
        v_new, beta_new = scaled(p - alpha * v)
        turned = cos * alpha - cos_old * sin * beta
        upper, far = sin * alpha + cos_old * cos * beta, sin_old * beta
        size = np.hypot(turned, beta_new)
        live = size > 1e-14 * np.abs(alpha).max(initial=0)
        size = np.where(live, size, 1)
        cos_old, sin_old = cos, sin
        cos, sin = np.where(live, turned / size, 1), np.where(live, beta_new / size, 0)
        w, w_old = np.where(live, (v - upper * w - far * w_old) / size, 0), w
        x += np.where(live, cos * rest, 0) * w
        rest = -sin * rest
        v_old, v, beta = v, v_new, beta_new
    return x


def leading_eigenpairs(product: Product, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues, falling, and unit eigenvectors (as columns) of a
    symmetric positive matrix that is known by its products alone.

    Each round takes the best eigenpairs within a growing subspace, locks the leading ones whose
    residual is down to rounding, and extends the subspace with corrections of the others.
    """
    space = orthonormal(np.random.default_rng(0).normal(size=(size, min(size, k + 4))))
    images = product(space)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    for _ in range(MAX_ROUNDS):
        inner = space.T @ images
        found, turn = np.linalg.eigh((inner + inner.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        wanted = k - len(values)
        # What products leave along locked vectors is rounding, not residual.
        residuals = images[:, :wanted] - space[:, :wanted] * found[:wanted]
        residuals -= locked @ (locked.T @ residuals)
        largest = max(values.max(initial=0), found.max(initial=0))
        done = np.linalg.norm(residuals, axis=0) <= 8 * size ** 0.5 * np.finfo(float).eps * largest
        ready = int(np.argmin(done)) if not done.all() else len(done)
        locked, values = np.hstack([locked, space[:, :ready]]), np.append(values, found[:ready])
        space, images, found, residuals = space[:, ready:], images[:, ready:], found[ready:], residuals[:, ready:]
        if len(values) == k:
            break
        if space.shape[1] > 4 * (k + 4):                      # restart with the best
            space, images = space[:, :2 * k], images[:, :2 * k]
        shifts, fixed = found[:residuals.shape[1]], np.hstack([locked, space[:, :residuals.shape[1]]])

        def project(v: np.ndarray) -> np.ndarray:
            return v - fixed @ (fixed.T @ v)

        new = orthonormal(minres(lambda v: project(product(v) - v * shifts), -project(residuals), INNER_STEPS), locked, space)
        if not new.shape[1]:
            # The subspace is the whole space: fresh products remove the rounding that turning them left.
            images = product(space)
            continue
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])
    else:
        raise ArithmeticError("the eigenvectors did not converge")
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


def added_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, number: str) -> np.ndarray:
    """The sum of ``part(x)`` over all rows ``x``, given to it in matrices: ``size`` numbers
    of the SQL type ``number``. A task hands on one sum."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [part(np.stack(batch["x"].to_numpy())) for batch in batches if len(batch)]
        if found:
            yield pd.DataFrame({"i": np.arange(size), "value": sum(found)})

    sums = rows.mapInPandas(add, f"i int, value {number}").groupBy("i").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size, sums["value"].dtype if len(sums) else float)
    out[sums["i"]] = sums["value"]
    return out


class Covariance:
    """The covariance of integer rows of ``size`` numbers (column ``x``), known by its products."""

    def __init__(self, rows: DataFrame, size: int):
        self.rows, self.size = rows, size
        *sums, n = added_up(rows, lambda x: np.append(x.sum(axis=0), len(x)), size + 1, "long").tolist()
        self.sums, self.n = np.array(sums, np.int64), int(n)

    def __getstate__(self) -> dict:
        return {"sums": self.sums, "n": self.n}               # tasks need no more

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the distance of each row from the mean, as exact integers."""
        if self.n * np.abs(x).max(initial=0) >= 2.0 ** 62:
            raise OverflowError("too many rows for exact distances in 64 bits")
        return self.n * x - self.sums

    def product(self, vectors: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = self.centred(x) / self.n
            return (rows.T @ (rows @ vectors)).ravel()

        return added_up(self.rows, part, vectors.size, "double").reshape(vectors.shape) / self.n

    def trace(self) -> float:
        return added_up(self.rows, lambda x: np.array([((self.centred(x) / self.n) ** 2).sum()]), 1, "double")[0] / self.n


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each row of ``table`` and component: the key, ``component`` (from 1),
    ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors are rounded down to steps of 1/64. The covariance is that of the distinct
    rounded vectors, ``n`` in number. ``deviation`` is n squared times a row's squared
    distance from their mean, an exact integer. ``whitened`` is the row's centred projection
    on the component's unit eigenvector, over the root of its eigenvalue; ``explained`` is
    the eigenvalue's share of all variance, and ``identity_error`` how far the covariance
    of the whitened vectors is from the identity.

    Rows whose vector is null or has null or non-finite components are left out. Repeated
    rows and null keys are kept. Shorter vectors are filled with zeros. Components without
    variance are left out, so that equal vectors or an empty table give no rows.
    """
    rows = (table.select(F.col(key).cast("string").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    full = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))
    rows = rows.select("id", F.transform(full, lambda c: F.floor(c * STEPS) + SHIFT).alias("x"))
    fit = Covariance(kept(rows.select("x").distinct(), "distinct-rounded-vectors"), size)
    n, k = fit.n, min(components, size)
    values, vectors = leading_eigenpairs(fit.product, size, k) if n > 1 and k else (np.zeros(0), np.zeros((size, 0)))
    varied = values > size * np.finfo(float).eps * values.max(initial=0)
    values, scaled = values[varied], vectors[:, varied] / np.sqrt(values[varied])
    error = np.abs(scaled.T @ fit.product(scaled) - np.eye(len(values))).max() if len(values) else 0.0

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(values):
                centred = fit.centred(np.stack(batch["x"].to_numpy()))
                if (centred.astype(float) ** 2).sum(axis=1).max() >= 2.0 ** 63:
                    raise OverflowError("a squared distance does not fit 64 bits")
                yield pd.DataFrame({
                    "id": batch["id"].repeat(len(values)), "component": np.tile(np.arange(1, len(values) + 1), len(batch)),
                    "deviation": (centred ** 2).sum(axis=1).repeat(len(values)), "whitened": (centred / n @ scaled).ravel()})

    shares = F.array(*(F.lit(float(v)) for v in values / fit.trace())) if len(values) else F.array(F.lit(0.0))
    return rows.mapInPandas(project, WHITENED).select(
        F.col("id").cast(table.schema[key].dataType).alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("component") - 1].alias("explained"), F.lit(float(error)).alias("identity_error"))


@job
def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, whitened and reduced to their 16 leading components."""
    return whiten(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
