"""Leading principal components of many vectors, and the vectors whitened by them.

The covariance is never built. The distinct vectors are packed into blocks of narrow integers,
written once, and every product of the covariance with a few directions is one Spark job over
those blocks that centres each entry before multiplying. Jacobi-Davidson needs few such products:

* Rayleigh-Ritz on a small subspace gives estimates of the components;
* each estimate's correction equation, projected against all estimates, is solved roughly by a
  few MINRES steps, all estimates sharing one product a step;
* estimates whose residual has reached double precision are locked, until all are.

Only sums of the size of the subspace come back to Spark's driver, one for each of a bounded
number of tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import slot_count, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Directions in the first subspace beyond the wanted ones; they speed up the last of these.
SPARE = 8
MINRES_STEPS = 4
#: The subspace is cut back to its best directions at this many times its first size.
LARGEST_SUBSPACE = 5
#: Residuals count as exact at this many units of rounding of the greatest eigenvalue.
EXACT = 64
MOST_ROUNDS = 60
#: Tasks of one product for each of the cluster's cores, at most.
TASKS_A_CORE = 4
BLOCK = "vectors BIGINT, low BINARY, bytes INT, entries BINARY, sums BINARY"


def _entries(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as blocks: each entry is stored above the least one of its dimension."""
    for batch in batches:
        if batch.num_rows:
            x = _entries(batch.column("x"))
            low = x.min(axis=0)
            above = x - low
            width = next(b for b in (1, 2, 4, 8) if int(above.max()) < 1 << (8 * b - 1))
            row = {"vectors": len(x), "low": low.tobytes(), "bytes": width,
                   "entries": above.astype(f"i{width}").tobytes(),
                   "sums": x.sum(axis=0).tobytes()}
            yield pa.RecordBatch.from_pylist([row], pa.schema(
                [("vectors", pa.int64()), ("low", pa.binary()), ("bytes", pa.int32()),
                 ("entries", pa.binary()), ("sums", pa.binary())]))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of vectors and their sum, as one row a task."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for n, sums in zip(batch.column("vectors").to_pylist(), batch.column("sums").to_pylist()):
            own = np.append(np.frombuffer(sums, np.int64), n)
            total = total + own if len(total) else own
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])


def _multiply(centre: np.ndarray, rest: np.ndarray, directions: np.ndarray):
    """Sums of ``z (z . directions)`` and of all ``z . z`` over the centred vectors ``z``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares = np.zeros(directions.shape), 0.0
        for batch in batches:
            for low, width, entries in zip(*(batch.column(c).to_pylist()
                                             for c in ("low", "bytes", "entries"))):
                above = np.frombuffer(entries, f"i{width}").reshape(-1, len(centre))
                z = above + ((np.frombuffer(low, np.int64) - centre) - rest)
                total += z.T @ (z @ directions)
                squares += float(np.einsum("ij,ij->", z, z))
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.append(total, squares).tobytes()], pa.binary())], ["part"])
    return run


@dataclass
class Centred:
    """Distinct vectors around their mean ``centre + remainder / count``, with exact integers."""

    blocks: DataFrame
    count: int
    centre: np.ndarray
    remainder: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> Centred | None:
        """From the column ``x`` of equally long integer vectors; None if there are none."""
        spark = vectors.sparkSession
        blocks = staged(vectors.select("x").distinct().mapInArrow(_pack, BLOCK), "vector-blocks")
        blocks = blocks.coalesce(TASKS_A_CORE * slot_count(spark))
        parts = [np.frombuffer(r.part, np.int64)
                 for r in blocks.select("vectors", "sums").mapInArrow(_sums, "part BINARY").collect()]
        total = sum(p.astype(object) for p in parts if len(p))
        if isinstance(total, int):
            return None
        count = int(total[-1])
        centre = np.array([int(s) // count for s in total[:-1]], np.int64)
        remainder = np.array([int(s) % count for s in total[:-1]], np.int64)
        return cls(blocks.select("low", "bytes", "entries"), count, centre, remainder)

    def product(self, directions: np.ndarray) -> tuple[np.ndarray, float]:
        """The covariance times some directions, and the covariance's trace."""
        task = _multiply(self.centre, self.remainder / self.count, directions)
        parts = [np.frombuffer(r.part) for r in
                 self.blocks.mapInArrow(task, "part BINARY").collect()]
        total = np.sum(parts, axis=0) / self.count
        return total[:-1].reshape(directions.shape), float(total[-1])


def _orthonormal(new: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``against``."""
    held = np.concatenate(against, axis=1)
    size = np.linalg.norm(new, axis=0)
    new = new[:, size > 0] / size[size > 0]
    for _ in range(2):
        new = new - held @ (held.T @ new)
    basis, sizes, _ = np.linalg.svd(new, full_matrices=False)
    basis = basis[:, sizes > 1e-10][:, :len(held) - held.shape[1]]
    basis = basis - held @ (held.T @ basis)
    return np.linalg.qr(basis)[0]


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions of symmetric systems, one a column, that share each ``apply``."""
    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x, 1.0)

    beta = np.linalg.norm(right, axis=0)
    v, before = right / safe(beta), np.zeros_like(right)
    solution, w, w_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    ones, zeros = np.ones(right.shape[1]), np.zeros(right.shape[1])
    cos, cos_before, sin, sin_before, left, beta = ones, ones, zeros, zeros, beta, zeros
    for _ in range(steps):
        p = apply(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * before
        beta_next = np.linalg.norm(p, axis=0)
        delta = cos * alpha - cos_before * sin * beta
        length = safe(np.hypot(delta, beta_next))
        w, w_before = (v - (sin * alpha + cos_before * cos * beta) * w
                       - sin_before * beta * w_before) / length, w
        cos, cos_before, sin, sin_before = delta / length, cos, beta_next / length, sin
        solution = solution + cos * left * w
        left = -sin * left
        before, v, beta = v, p / safe(beta_next), beta_next
    return solution


def leading_components(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    ``product`` multiplies the matrix, which has no negative eigenvalues, with some columns.
    """
    wanted = min(wanted, size)
    start = min(size, wanted + SPARE)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(size, start)))[0]
    image = product(basis)
    locked, locked_image = np.zeros((size, 0)), np.zeros((size, 0))
    for _ in range(MOST_ROUNDS):
        inner = basis.T @ image
        values, parts = np.linalg.eigh((inner + inner.T) / 2)
        values, parts = values[::-1], parts[:, ::-1]
        if basis.shape[1] > LARGEST_SUBSPACE * start:
            basis, image = basis @ parts[:, :start], image @ parts[:, :start]
            values, parts = values[:start], np.eye(start)
        left = wanted - locked.shape[1]
        estimates, images = basis @ parts[:, :left], image @ parts[:, :left]
        residuals = images - estimates * values[:left]
        residuals -= locked @ (locked.T @ residuals)
        scale = max(values[0], *np.einsum("ij,ij->j", locked, locked_image), 0.0)
        exact = np.linalg.norm(residuals, axis=0) <= EXACT * np.finfo(float).eps * scale
        whole = basis.shape[1] + locked.shape[1] == size
        done = np.ones(left, bool) if whole else exact
        # what is locked leaves the subspace; the rest stays orthogonal to it
        locked = np.concatenate([locked, estimates[:, done]], axis=1)
        locked_image = np.concatenate([locked_image, images[:, done]], axis=1)
        if done.all():
            break
        stays = np.ones(len(values), bool)
        stays[:left] = ~done
        basis, image = basis @ parts[:, stays], image @ parts[:, stays]
        shifts, known = values[:left][~done], np.concatenate([locked, estimates[:, ~done]], axis=1)

        def project(x: np.ndarray, known: np.ndarray = known) -> np.ndarray:
            return x - known @ (known.T @ x)

        corrections = minres(lambda x, s=shifts: project(product(project(x)) - x * s),
                             -project(residuals[:, ~done]), MINRES_STEPS)
        new = _orthonormal(corrections, locked, basis)
        basis, image = (np.concatenate([basis, new], axis=1),
                        np.concatenate([image, product(new)], axis=1))
    else:
        raise ArithmeticError(f"no exact components after {MOST_ROUNDS} rounds")
    inner = locked.T @ locked_image
    values, parts = np.linalg.eigh((inner + inner.T) / 2)
    return values[::-1], locked @ parts[:, ::-1]


def _project(fit: Centred, scaled: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, each = fit_count, scaled.shape[1]
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _entries(batch.column("x")) - centre
            far = n * x - remainder
            # beyond the range of a long the sum has no value
            fits = np.einsum("ij,ij->i", far.astype(float), far.astype(float)) < 2.0 ** 63
            deviation = np.einsum("ij,ij->i", far, far)
            rows = np.repeat(np.arange(len(x)), each)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)),
                 pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(x))),
                 pa.array(deviation[rows], mask=~fits[rows]),
                 pa.array(((x - remainder / n) @ scaled).ravel())],
                ["id", "component", "deviation", "whitened"])

    fit_count, centre, remainder = fit.count, fit.centre, fit.remainder
    return run


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "x",
           components: int = 16) -> DataFrame:
    """Each vector's whitened coordinates on the leading components, one row a component.

    ``vector_column`` holds arrays of whole numbers without nulls. The mean and the covariance
    are those of the distinct vectors. Rows carry the number of distinct vectors (``n``), the
    vector's squared distance from the mean times ``n`` squared (``deviation``, exact, null beyond
    the range of a long), the component's share of the variance (``explained``) and how far the
    whitened covariance is from the identity (``identity_error``).

    Vectors of another length than most are left out, and so are null and empty ones. Components
    without variance are left out, thus equal vectors and empty tables give no rows. Ids may
    repeat; other columns are ignored.
    """
    spark = vectors.sparkSession
    x = F.col(vector_column).cast("array<bigint>")
    rows = vectors.select(F.col(id_column).alias("id"), x.alias("x")).where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), "size").first()
    kind = rows.schema["id"].dataType.simpleString()
    result = (f"id {kind}, component INT, deviation BIGINT, whitened DOUBLE")
    shares = "component INT, n BIGINT, explained DOUBLE, identity_error DOUBLE"
    fit = None
    if usual:
        rows = rows.where(F.size("x") == usual["size"])
        fit = Centred.of(rows)
    kept = np.zeros(0)
    if fit:
        values, directions = leading_components(
            lambda y: fit.product(y)[0], len(fit.centre), components)
        kept = values[values > len(values) * EXACT * np.finfo(float).eps * max(values[0], 0)]
    if not len(kept):
        found, about = spark.createDataFrame([], result), spark.createDataFrame([], shares)
    else:
        scaled = directions[:, :len(kept)] / np.sqrt(kept)
        image, trace = fit.product(scaled)
        error = float(np.abs(scaled.T @ image - np.eye(len(kept))).max())
        found = rows.mapInArrow(_project(fit, scaled), result)
        about = spark.createDataFrame(
            [(i + 1, fit.count, float(v / trace), error) for i, v in enumerate(kept)], shares)
    return found.join(F.broadcast(about), "component").select(
        F.col("id").alias(id_column), "component", "n", "deviation", "whitened", "explained",
        "identity_error")
