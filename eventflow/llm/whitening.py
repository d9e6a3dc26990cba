"""Whiten embeddings along the directions in which they vary most.

The covariance matrix is never formed.  Every task reduces its centred vectors
to a small triangle by QR, block after block, and triangles are reduced in
groups until few are left.  The last triangle has the singular values of all
centred vectors: Householder reflections bring it to bidiagonal form, the
quotient-difference algorithm with shifts (dqds) finds the squares of its
singular values to high relative accuracy, and twisted factorisations give the
direction of each one wanted.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.store import materialize

STEPS = 256          # steps per unit that entries are rounded down to
FAN = 64             # triangles that one task, or the driver, reduces to one
ROWS = 4096          # rows reduced at a time
NEGLIGIBLE = (16 * np.finfo(float).eps) ** 2


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U' matrix V`` for a square matrix, and ``V``."""
    work, width = matrix.astype(float), len(matrix)
    right = np.eye(width)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for i in range(width):
        v = reflector(work[i:, i])
        work[i:, i:] -= 2 * np.outer(v, v @ work[i:, i:])
        if i < width - 2:
            v = reflector(work[i, i + 1:])
            work[i:, i + 1:] -= 2 * np.outer(work[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def squared_singular_values(q: np.ndarray, e: np.ndarray) -> list[float]:
    """Squares of all singular values, largest first, of a bidiagonal matrix, given the squares of its entries.

    Each shift is Newton's from below, so it never passes the smallest value.
    """
    found, todo = [], [(q.tolist(), e.tolist(), 0.0)]
    while todo:
        q, e, shifted = todo.pop()
        if len(q) == 1:
            found.append(shifted + q[0])
            continue
        cut = next((i for i in reversed(range(len(e))) if e[i] <= NEGLIGIBLE * (shifted + min(q[i], q[i + 1]))), None)
        if cut is not None:
            todo += [(q[:cut + 1], e[:cut], shifted), (q[cut + 1:], e[cut + 1:], shifted)]
            continue
        inverse = total = 0.0
        if min(q) > 0:
            for i in reversed(range(len(q))):
                inverse = (1 + (e[i] * inverse if i < len(e) else 0)) / q[i]
                total += inverse
        shift = (1 - 1e-14) / total if total else 0.0
        while True:
            new_q, new_e, d = [], [], q[0] - shift
            for i in range(len(e)):
                top = d + e[i]
                ratio = q[i + 1] / top if top else 0.0
                new_q.append(top)
                new_e.append(e[i] * ratio)
                d = d * ratio - shift
                if d < 0:
                    break
            if d >= 0:
                break
            shift = shift / 2 if shift > 1e-3 * q[-1] else 0.0
        todo.append((new_q + [d], new_e, shifted + shift))
    return sorted(found, reverse=True)


def directions(diagonal: np.ndarray, above: np.ndarray, values: list[float]) -> np.ndarray:
    """Unit right singular vectors, as columns, of a bidiagonal matrix for some of its squared singular values.

    The factorisation from the top and that from the bottom are joined where
    the rest is smallest.  Vectors of values that are nearly equal are made
    orthogonal, joining them in another place if they would coincide.
    """
    floor = np.finfo(float).tiny ** 0.5
    q = np.maximum(diagonal**2, floor)
    ratio = above * diagonal[:-1] / q[:-1]
    size, out = len(q), []
    for value in values:
        down, up = np.zeros(size), np.zeros(size)          # multipliers from the top and from the bottom
        s, p = np.full(size, -value), np.full(size, q[-1] - value)
        for i in range(size - 1):
            d = q[i] + s[i] or floor
            down[i] = q[i] * ratio[i] / d
            s[i + 1] = down[i] * ratio[i] * s[i] - value
        for i in reversed(range(size - 1)):
            p[i + 1] = p[i + 1] or floor
            d = q[i] * ratio[i] ** 2 + p[i + 1] or floor
            up[i] = q[i] * ratio[i] / d
            p[i] = p[i + 1] * q[i] / d - value
        near = [v for other, v in zip(values, out) if abs(other - value) <= 1e-3 * value]
        best, best_left = None, -1.0
        for twist in np.argsort(np.abs(s + p + value), kind="stable"):
            z = np.zeros(size)
            z[twist] = 1
            for i in reversed(range(twist)):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, size - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                for v in near:
                    z -= (v @ z) * v
            left = np.linalg.norm(z)
            if left > best_left:
                best, best_left = z / (left or 1), left
            if left > 0.5:
                break
        out.append(best)
    return np.array(out).reshape(-1, size).T


def _reduce_rows(width: int, centre: np.ndarray):
    """One triangle per partition of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, width))
        for batch in batches:
            rows = _matrix(batch["x"], width)
            for start in range(0, len(rows), ROWS):
                triangle = np.linalg.qr(np.concatenate([triangle, rows[start:start + ROWS] - centre]), mode="r")
        if len(triangle):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([triangle.tobytes()])],
                                             ["part", "triangle"])
    return run


def _joined(triangles: list[bytes], width: int) -> np.ndarray:
    return np.linalg.qr(np.concatenate([np.frombuffer(t).reshape(-1, width) for t in triangles]), mode="r")


def _triangle(fit: DataFrame, width: int, centre: np.ndarray) -> np.ndarray:
    """The square triangle with the singular values of all centred rows of ``fit``."""
    left = materialize(fit.mapInArrow(_reduce_rows(width, centre), "part int, triangle binary"), "triangles")

    def join(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()),
                         "triangle": [_joined(table["triangle"].to_pylist(), width).tobytes()]})

    while left.count() > FAN:
        left = materialize(left.groupBy(F.expr(f"int(part / {FAN})").alias("part")).applyInArrow(join, "part int, triangle binary"), "triangles")
    last = _joined([r.triangle for r in left.orderBy("part").collect()], width)
    return np.concatenate([last, np.zeros((width - len(last), width))])


def _sums(width: int):
    """Exact sums per dimension of each batch, in two halves that cannot overflow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(width)), pa.array((x >> 32).sum(axis=0)), pa.array((x & 0xFFFFFFFF).sum(axis=0)),
                 pa.array(np.full(width, len(x)))], ["dimension", "high", "low", "rows"])
    return run


def _deviation(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """``sum((n * x - sums) ** 2)`` of every row, exactly."""
    most = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    kind = np.int64 if most**2 * len(sums) < 2**63 else object
    found = ((n * x.astype(kind) - np.array(sums, kind)) ** 2).sum(axis=1)
    if kind is object:
        return pa.array([Decimal(v) for v in found], pa.decimal128(38, 0))
    return pa.array(found).cast(pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Coordinates of every vector along the ``components`` main directions, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; entries are rounded down to
    steps of 1/256 and counted in steps.  Directions and scales are fitted to
    all distinct rounded vectors, each once, and applied to every row.  Returns
    ``vec_id, component, n, deviation, whitened, explained, identity_error``:
    ``n`` is the number of fitted vectors, ``deviation`` the squared distance of
    ``n`` times the vector to their sum, ``explained`` the component's share of
    the variance, and ``identity_error`` how far the whitened fitted vectors'
    covariance is from the identity.

    Vectors that are null or empty, hold null or non-finite entries, or have
    another length than most are left out.  Components without variance are
    left out, so equal vectors, or a single one, give no rows.  Repeated rows
    and null ids are returned as they are.  Other columns play no part.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (vectors.where((F.size("embedding") > 0) & sound)
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS)).alias("x")))
    out = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], out)
    width = usual["width"]
    rows = rows.where(F.size("x") == width)
    fit = materialize(rows.select("x").distinct(), "fitted")
    found = (fit.mapInArrow(_sums(width), "dimension long, high long, low long, rows long").groupBy("dimension")
             .agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low", "rows")]).orderBy("dimension").collect())
    n, sums = int(found[0]["rows"]), [(int(r["high"]) << 32) + int(r["low"]) for r in found]
    centre = np.array([s / n for s in sums])

    triangle = _triangle(fit, width, centre)
    trace = (triangle**2).sum()
    scale = trace**0.5 or 1.0
    diagonal, above, right = bidiagonal(triangle / scale)
    values = [v for v in squared_singular_values(diagonal**2, above**2)[:components] if trace and v > NEGLIGIBLE]
    if not values:
        return vectors.sparkSession.createDataFrame([], out)
    turn = right @ directions(diagonal, above, values)
    scaled = turn / (np.array(values)**0.5 * scale / n**0.5)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = (_matrix(batch["x"], width) - centre) @ scaled
            # the constant column gives the sums, with which the products are centred
            white = np.concatenate([white, np.ones((len(white), 1))], axis=1)
            products = white.T @ white
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(products.size)), pa.array(products.ravel())], ["cell", "total"])

    cells = fit.mapInArrow(moments, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect()
    products = np.array([r["total"] for r in cells]).reshape(len(values) + 1, -1) / n
    covariance = products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])
    error = float(np.abs(covariance - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                x = _matrix(part["x"], width)
                each = pa.array(np.repeat(np.arange(len(part)), len(values)))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"].take(each), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(part))),
                     pa.array(np.full(len(each), n)), _deviation(x, n, sums).take(each),
                     pa.array(((x - centre) @ scaled).ravel()), pa.array(np.tile(np.array(values), len(part))),
                     pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(project, out)
