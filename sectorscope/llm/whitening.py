"""Whitening of embeddings, with covariances from variances alone.

For two dimensions, var(a + b) = var(a) + var(b) + 2 cov(a, b).  So the
squared centred values of every dimension and of the sum of every two
dimensions are enough for the whole covariance matrix.  Components are whole
numbers after quantisation and are centred on the whole number next to their
mean, which keeps all sums exact; the rest of the mean is taken off exactly
when the sums are complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.staging import finite_vector, staged

#: Rows whose pair sums are squared at once in a task.
ROWS = 2048


@dataclass
class Whitening:
    """Mean ``centre + rest / n``, eigenvectors as columns by falling eigenvalue, and the trace of the covariance."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float


def pair_squares(x: np.ndarray) -> np.ndarray:
    """Sums over the rows of ``(x_i + x_j) ** 2`` for i <= j, where i = j stands for ``x_i ** 2``; zero below."""
    width = x.shape[1]
    total = np.zeros((width, width), np.int64)
    for at in range(0, len(x), ROWS):
        part = np.ascontiguousarray(x[at : at + ROWS].T)
        for i in range(width):
            both = part[i + 1 :] + part[i]
            total[i, i] += part[i] @ part[i]
            total[i, i + 1 :] += np.einsum("ij,ij->i", both, both)
    return total


def covariance(squares: list[list[int]], rest: list[int], n: int) -> np.ndarray:
    """Covariances, with divisor ``n``, from exact sums of squares; ``rest`` is what each dimension's values add up to."""
    variance = lambda square, add: n * square - add * add  # n * n times the variance
    own = [variance(squares[i][i], rest[i]) for i in range(len(rest))]
    out = np.diag([v / (n * n) for v in own])
    for i in range(len(rest)):
        for j in range(i + 1, len(rest)):
            both = variance(squares[i][j], rest[i] + rest[j])
            out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n * n)
    return out


def fit(rows: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of all rows of (x array<long>), which have one length; None for an empty table."""
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("*")).orderBy("pos").collect()
    if not sums:
        return None
    n = sums[0][2]
    centre = np.array([round(total / n) for _, total, _ in sums], np.int64)
    rest = [total - n * int(c) for (_, total, _), c in zip(sums, centre)]

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centre), len(centre)), np.int64)
        for frame in frames:
            if len(frame):
                total += pair_squares(np.stack(frame["x"]) - centre)
        i, j = np.triu_indices(len(centre))
        if total.any():
            yield pd.DataFrame({"i": i, "j": j, "square": total[i, j]})

    squares = [[0] * len(centre) for _ in centre]
    for i, j, square in rows.select("x").mapInPandas(add, "i int, j int, square long").groupBy("i", "j").agg(F.sum("square")).collect():
        squares[i][j] = square
    matrix = covariance(squares, rest, n)
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1], vectors[:, ::-1]
    varies = int((values > 1e-12 * max(values[0], 0)).sum()) if values[0] > 0 else 0
    kept = min(components, varies)
    return Whitening(n, centre, np.array(rest, np.int64), vectors[:, :kept], values[:kept], float(np.trace(matrix)))


def _identity_error(white: DataFrame, components: int, n: int) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    mean = np.array([r[1] for r in white.select(F.posexplode("z")).groupBy("pos").agg(F.avg("col")).orderBy("pos").collect()])

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((components, components))
        for frame in frames:
            if len(frame):
                z = np.stack(frame["z"]) - mean
                total += z.T @ z
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"i": i, "j": j, "product": total.ravel()})

    products = white.select("z").mapInPandas(add, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    error = F.abs(F.col("product") / n - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
    return products.agg(F.max(error)).first()[0]


def whitened(rows: DataFrame, components: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each row and component.

    ``rows`` has vec_id and embedding.  Each component c counts as
    ``floor(scale * c) + shift``.  ``deviation`` is the row's squared distance
    from the mean, times n squared, exact.  ``explained`` is the component's
    share of the variance; ``identity_error`` is measured on the returned values.

    Null vectors and those with null or non-finite entries are left out, and so
    are vectors of another length than the longest.  Components that do not
    vary beyond rounding errors cannot be whitened and are not returned, so a
    table of equal vectors gives no rows.  Repeated rows count as often as they occur.
    """
    empty = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * scale) + shift)
    fit_rows = staged(rows.where(finite_vector(F.col("embedding"))).select("vec_id", whole.alias("x")), "whitening-rows")
    width = fit_rows.agg(F.max(F.size("x"))).first()[0]
    fit_rows = fit_rows.where(F.size("x") == (width or 0))
    model = fit(fit_rows, components) if width else None
    if model is None or not len(model.values):
        return rows.sparkSession.createDataFrame([], empty)
    to_unit = model.vectors / np.sqrt(model.values)

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                y = np.stack(frame["x"]) - model.centre
                z = (y - model.rest / model.n) @ to_unit
                yield pd.DataFrame({"vec_id": frame["vec_id"], "square": (y * y).sum(axis=1), "product": y @ model.rest, "z": list(z)})

    kind = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, square long, product long, z array<double>"
    white = staged(fit_rows.mapInPandas(project, kind), "whitened-vectors")
    error = _identity_error(white, len(model.values), model.n)
    # The sum of (n * y - rest) ** 2 over the dimensions, where y is the value less the whole-number centre.
    number = lambda x: F.lit(Decimal(x)).cast("decimal(38,0)")
    deviation = number(model.n**2) * F.col("square") - number(2 * model.n) * F.col("product") + number(sum(int(r) ** 2 for r in model.rest))
    share = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    return white.select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("z").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
