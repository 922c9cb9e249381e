"""Whitening of embeddings along their main directions.

The leading eigenvectors of the covariance are found by the Jacobi-Davidson
method, which needs only products of the covariance with a few vectors. Each is
one distributed pass over the centred entries, so the covariance itself is never
formed. Small dense steps of the size of one embedding run on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import landed

#: Directions followed beyond those wanted, so that none with nearly the same spread is missed.
GUARDS = 4
#: Passes that improve one set of corrections.
INNER_STEPS = 3
#: Width of the search space, in directions followed, at which it shrinks to the best of them.
SPACE = 6
EPS = np.finfo(float).eps
RESULTS = ("component", "n", "deviation", "whitened", "explained", "identity_error")


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate x with ``apply(x) = right`` for a symmetric operator, every column for itself."""
    x = np.zeros_like(right)
    tiny = np.finfo(float).tiny
    beta = np.maximum(np.linalg.norm(right, axis=0), tiny)
    old, now = np.zeros_like(right), right / beta
    w_old, w = np.zeros_like(right), np.zeros_like(right)
    c_old, s_old, c, s = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    left, coupling = beta.copy(), np.zeros_like(beta)
    for _ in range(steps):
        step = apply(now) - coupling * old
        alpha = (now * step).sum(axis=0)
        step -= alpha * now
        following = np.maximum(np.linalg.norm(step, axis=0), tiny)
        # The new column of the tridiagonal matrix under the last two rotations, and the next rotation.
        upper, middle = s_old * coupling, c_old * coupling
        above, diagonal = c * middle + s * alpha, c * alpha - s * middle
        length = np.hypot(diagonal, following)
        c_old, s_old, c, s = c, s, diagonal / length, following / length
        w_old, w = w, (now - above * w - upper * w_old) / length
        x += left * c * w
        left = -s * left
        old, now, coupling = now, step / following, following
    return x


def leading_directions(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(variances, unit directions) of the ``wanted`` largest eigenvalues of a symmetric matrix known by its products.

    Directions whose residual has reached double precision are locked: they stay in the
    search space and get no further corrections.
    """
    block = min(width, wanted + GUARDS)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(width, block)))[0]
    images = product(basis)
    worst, stalled = np.inf, 0
    while True:
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        top, residuals = basis[:, :block], images[:, :block] - basis[:, :block] * values[:block]
        off = np.linalg.norm(residuals, axis=0)
        limit = np.where(np.arange(block) < wanted, 64 * EPS, 1e-3) * max(values[0], 0)
        open_ = off > limit
        # Rounding in very large sums can keep a residual just above the limit.
        stalled = stalled + 1 if off[:wanted].max() > worst / 2 and worst < 1e-12 * values[0] else 0
        worst = min(worst, off[:wanted].max())
        if not open_.any() or stalled == 3 or basis.shape[1] == width:
            return values[:wanted], top[:, :wanted]
        if basis.shape[1] > SPACE * block:
            basis, images = basis[:, :2 * block], images[:, :2 * block]
        away = lambda v, space=top: v - space @ (space.T @ v)
        shift = values[:block][open_]
        new = minres(lambda v: away(product(away(v)) - shift * away(v)), -away(residuals[:, open_]), INNER_STEPS)
        for _ in range(2):
            new /= np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
            new = away(new, basis)
        new = np.linalg.qr(new)[0][:, :width - basis.shape[1]]
        new = np.linalg.qr(away(new, basis))[0]
        basis, images = np.hstack((basis, new)), np.hstack((images, product(new)))


def matrix_blocks(vectors: DataFrame, column: str) -> DataFrame:
    """The distinct vectors as matrices of 64-bit whole numbers, many to a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch[column].flatten().to_numpy().tobytes()], pa.binary())], ["block"])

    return landed(vectors.select(column).distinct().mapInArrow(run, "block binary"), "matrix-blocks")


def total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all matrices: every task adds up its own, and one task these sums."""
    def summed(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for array in arrays:
            found = array if found is None else found + array
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["block"])

    shape = part(np.zeros((1, width), np.int64))
    matrices = lambda batches: (np.frombuffer(b.as_py(), np.int64).reshape(-1, width) for batch in batches for b in batch["block"])
    partial = lambda batches: (np.frombuffer(b.as_py(), shape.dtype) for batch in batches for b in batch["block"])
    sums = (blocks.mapInArrow(lambda batches: summed(part(m) for m in matrices(batches)), "block binary")
            .repartition(1).mapInArrow(lambda batches: summed(partial(batches)), "block binary").collect())
    return np.frombuffer(sums[0].block, shape.dtype).reshape(shape.shape)


def whiten(vectors: DataFrame, column: str = "embedding", scale: int = 256, components: int = 4) -> DataFrame:
    """``vectors`` without ``column``, one row for each of the leading ``components``.

    Entries are rounded down to multiples of ``1 / scale``. The covariance counts each
    distinct vector once: ``n`` of them. Adds ``component`` (from 1, by falling variance), ``n``,
    ``deviation`` (squared distance from the mean, times ``n`` squared, exact; null if it exceeds
    64 bits), ``whitened`` (position along the component in standard deviations), ``explained``
    (its share of the whole variance) and ``identity_error`` (largest deviation of the whitened
    covariance from the identity), in place of columns that have these names. Vectors that are null
    or empty, hold null or non-finite entries, or differ in length from most others are left out,
    and so are components without variance.
    """
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.filter((F.size(column) > 0) & finite)
    others = [c for c in vectors.columns if c not in (column, *RESULTS)]
    longest = usable.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = longest.width if longest else 0
    whole = (usable.filter(F.size(column) == width)
             .select(*others, F.transform(column, lambda v: F.floor(v.cast("double") * scale)).alias(column)))

    values, axes, explained, error, n, sums = np.zeros(0), np.zeros((width, 0)), [], 0.0, 0, np.zeros(width, np.int64)
    if width:
        blocks = matrix_blocks(whole, column)
        counted = total(blocks, width, lambda m: np.concatenate(([len(m)], m.sum(axis=0))))
        n, sums = int(counted[0]), counted[1:]
        mean = sums / n
        spread = float(total(blocks, width, lambda m: np.array([((m - mean) ** 2).sum()]))[0]) / n

        def product(right: np.ndarray) -> np.ndarray:
            def part(m: np.ndarray) -> np.ndarray:
                centred = m - mean
                return centred.T @ (centred @ right)
            return total(blocks, width, part) / n

        if spread > 0:
            values, axes = leading_directions(product, width, min(components, width))
            real = values > width * EPS * spread
            values, axes = values[real], axes[:, real] / np.sqrt(values[real])
            explained = (values / spread).tolist()

            def part(m: np.ndarray) -> np.ndarray:
                z = (m - mean) @ axes
                return np.vstack((z.T @ z, z.sum(axis=0)))
            moments = total(blocks, width, part) / n
            error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def placed(column: pa.Array) -> pa.Array:
        m = column.flatten().to_numpy().reshape(-1, max(width, 1))
        apart = n * m - sums
        too_far = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63
        z = (m - sums / max(n, 1)) @ axes
        lists = pa.ListArray.from_arrays(np.arange(len(m) + 1, dtype=np.int32) * z.shape[1], z.ravel())
        return pa.StructArray.from_arrays([pa.array((apart**2).sum(axis=1), mask=too_far), lists], ["deviation", "whitened"])

    at = F.col("_at")
    return (whole.select(*others, placed(column).alias("_placed"))
            .select(*others, "_placed.deviation", F.posexplode("_placed.whitened").alias("_at", "whitened"))
            .select(*others, (at + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, explained)).cast("array<double>"), at).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four main directions of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
