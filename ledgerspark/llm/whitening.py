"""Whitening of embeddings by their leading principal components.

Vectors are laid on a grid of whole numbers, so that counts, sums and the
covariance of the distinct ones are exact, however Spark deals out the rows. The
covariance is split by spectral divide and conquer: the polar factor of the shifted
matrix is +1 on the components above the shift and -1 on those below, which gives a
projector onto each side; each side is split again until one component is left.
The few components then go to all tasks, which whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import stored, table

EPS = np.finfo(float).eps
SAFE = 2**53  # whole numbers below are exact as doubles
LARGEST = 2**40  # grid steps of an entry; sums of products then fit DECIMAL(38,0)
SHIFTS = (0.0, 0.03, -0.05, 0.11, -0.17)  # tried away from the median, as parts of the spectrum's width


# ------------------------------------------------------- spectral divide and conquer

def polar_factor(a: np.ndarray) -> np.ndarray | None:
    """The orthogonal polar factor of a symmetric matrix by QDWH; None if the matrix is singular to working precision.

    Dynamically weighted Halley iteration (Nakatsukasa, Bai and Gygi 2010): steps by QR
    while small singular values are far from 1, then by Cholesky.
    """
    n = len(a)
    x = a / np.linalg.norm(a)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))
    except np.linalg.LinAlgError:
        return None
    if not low > 8 * n * EPS:
        return None
    eye = np.eye(n)
    for _ in range(30):
        low = min(low, 1.0)
        root = np.cbrt(4 * (1 - low**2) / low**4)
        h = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        b = (h - 1)**2 / 4
        c = h + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))
            new = b / c * x + (h - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        else:
            new = b / c * x + (h - b / c) * np.linalg.solve(eye + c * x.T @ x, x.T).T
        new = (new + new.T) / 2
        change = np.linalg.norm(new - x)
        low, x = low * (h + b * low**2) / (1 + c * low**2), new
        if change < np.cbrt(EPS) and abs(1 - low) < 10 * EPS:
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the invariant subspace above a shift, and their number."""
    n = len(a)
    diagonal = np.diag(a)
    width = np.linalg.norm(a - np.eye(n) * diagonal.mean())
    for move in SHIFTS:
        factor = polar_factor(a - np.eye(n) * (np.median(diagonal) + move * width))
        if factor is None:
            continue
        above = (factor + np.eye(n)) / 2
        k = round(np.trace(above))
        if not 0 < k < n:
            continue
        mixed = np.random.default_rng(n).standard_normal((n, n))
        basis = np.hstack([above @ mixed[:, :k], mixed[:, k:] - above @ mixed[:, k:]])
        for _ in range(2):  # the second time brings each side closer to its subspace
            basis, _ = np.linalg.qr(basis)
            basis = np.hstack([above @ basis[:, :k], basis[:, k:] - above @ basis[:, k:]])
        return np.linalg.qr(basis)[0], k
    return None


def leading_components(a: np.ndarray, most: int, tolerance: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Sides that hold none of them are not split. Equal eigenvalues get some orthogonal
    basis of their space.
    """
    n = len(a)
    if tolerance is None:
        tolerance = EPS * np.linalg.norm(a)
    if n == 0 or most <= 0:
        return np.zeros(0), np.zeros((n, 0))
    off = np.linalg.norm(a - np.diag(np.diag(a)))
    if n > 2 and off > tolerance and (found := split(a)):
        basis, k = found
        turned = basis.T @ a @ basis
        turned = (turned + turned.T) / 2
        upper, left = leading_components(turned[:k, :k], most, tolerance)
        lower, right = leading_components(turned[k:, k:], most - k, tolerance)
        return np.concatenate([upper, lower]), np.hstack([basis[:, :k] @ left, basis[:, k:] @ right])
    a, vectors = a.copy(), np.eye(n)
    while off > tolerance:  # two dimensions, or a side that no shift parts: plane rotations
        for i in range(n - 1):
            for j in range(i + 1, n):
                turn = np.arctan2(2 * a[i, j], a[i, i] - a[j, j]) / 2
                plane = np.array([[np.cos(turn), -np.sin(turn)], [np.sin(turn), np.cos(turn)]])
                a[:, [i, j]] = a[:, [i, j]] @ plane
                a[[i, j]] = plane.T @ a[[i, j]]
                vectors[:, [i, j]] = vectors[:, [i, j]] @ plane
        before, off = off, np.linalg.norm(a - np.diag(np.diag(a)))
        if off >= before:
            break
    order = np.argsort(-np.diag(a), kind="stable")[:most]
    return np.diag(a)[order], vectors[:, order]


# --------------------------------------------------------------------- in Spark

def on_grid(vectors: DataFrame, steps: int) -> DataFrame:
    """``vec_id`` and ``x``, the entries times ``steps`` rounded down, of the vectors that have only finite entries."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("e"))
    sound = F.forall("e", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float(LARGEST) / steps))
    return rows.where(F.col("e").isNotNull() & (F.size("e") > 0) & sound).select(
        "vec_id", F.transform("e", lambda v: F.floor(v * float(steps)).cast("long")).alias("x"))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` of whole numbers, exactly."""
    if not len(a) or int(np.abs(a).max()) * int(np.abs(b).max()) * len(a) < SAFE:
        return (a.T.astype(float) @ b.astype(float)).astype(np.int64).astype(object)
    return a.T.astype(object) @ b.astype(object)


def summed(rows: DataFrame, partial, kind: str) -> dict[tuple[int, int], object]:
    """Sums over all tasks of the matrix that ``partial`` makes of each batch of ``x``; their number depends on the dimensions only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = partial(batch.column(0))
                total = own if total is None else total + own
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict({"i": pa.array(i.ravel(), pa.int32()), "j": pa.array(j.ravel(), pa.int32()),
                                              "total": pa.array([str(v) for v in total.ravel().tolist()])})

    parts = rows.select("x").mapInArrow(run, "i int, j int, total string")
    return {(r["i"], r["j"]): r["total"] for r in parts.groupBy("i", "j").agg(F.sum(F.col("total").cast(kind)).alias("total")).collect()}


def square(sums: dict[tuple[int, int], object], rows: int, columns: int) -> np.ndarray:
    return np.array([[int(sums[i, j]) for j in range(columns)] for i in range(rows)], object).reshape(rows, columns)


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Each vector's coordinates along the leading principal components, scaled to variance 1.

    ``vectors`` has vec_id and embedding; other columns are ignored. Entries are laid
    on a grid of ``steps`` to 1. Mean, covariance and components are those of the
    distinct vectors, so copies carry no weight. Left out are vectors that are null
    or empty, have a null or non-finite entry or one of 2^40 steps or more, or whose
    length is not the most frequent one (the greater of two as frequent). Repeated rows
    and rows without a vec_id are kept. Components without variance are left out, so
    equal vectors, or no vectors, give no rows.

    Returns vec_id, component (from 1, by falling variance), n (distinct vectors),
    deviation (sum over dimensions of (n*x - S)^2, S the sum of the distinct vectors),
    whitened, explained (share of the variance) and identity_error (largest distance of
    the whitened vectors' covariance from the identity, as measured).
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    spark = vectors.sparkSession
    rows = on_grid(vectors, steps)
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    d = lengths["d"]
    rows = rows.where(F.size("x") == d)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = square(summed(distinct, lambda x: product(np.ones((len(x), 1), np.int64), matrix(x, d)), "decimal(38,0)"), 1, d)[0]
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)  # the mean, rounded
    rest = np.array([s - n * int(m) for s, m in zip(sums, middle)], object)  # sums of what lies off it

    def centred_products(x: pa.Array) -> np.ndarray:
        y = matrix(x, d) - middle
        return product(y, y)

    gram = square(summed(distinct, centred_products, "decimal(38,0)"), d, d)
    exact = n * gram - np.outer(rest, rest)  # n^2 times the covariance
    covariance = np.array([[v / n**2 for v in row] for row in exact])
    variances, axes = leading_components(covariance, components)
    kept = variances > d * EPS * np.trace(covariance)
    variances, axes = variances[kept], axes[:, kept]
    if not len(variances):
        return spark.createDataFrame([], schema)
    scaled, offset = axes / np.sqrt(variances), np.array([r / n for r in rest], float)
    explained, k = variances / np.trace(covariance), len(variances)

    def whitened(x: pa.Array) -> np.ndarray:
        return (matrix(x, d) - middle - offset) @ scaled

    spread = summed(distinct, lambda x: (w := whitened(x)).T @ w, "double")
    error = max(abs(v / n - (i == j)) for (i, j), v in spread.items())
    squares = sum(int(r)**2 for r in rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1)
            x = batch.column(1)
            y = matrix(x, d) - middle
            if int(np.abs(y).max(initial=0)) * max(int(np.abs(y).max(initial=0)), n) * d >= 2**62:
                y = y.astype(object)
            within, across = (y * y).sum(axis=1).tolist(), (y @ rest.astype(y.dtype)).tolist()
            deviation = [str(n * n * a - 2 * n * b + squares) for a, b in zip(within, across)]  # of n*y - rest, squared
            each = np.repeat(np.arange(len(y)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(y))),
                 pa.array(deviation, pa.string()).take(pa.array(each)), pa.array(whitened(x).ravel()), pa.array(np.tile(explained, len(y)))],
                names=["vec_id", "component", "deviation", "whitened", "explained"])

    found = rows.mapInArrow(run, "vec_id long, component int, deviation string, whitened double, explained double")
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                        "whitened", "explained", F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their four leading components."""
    return whiten(table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
