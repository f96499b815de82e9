"""Whitening of embeddings: distinct vectors are counted, whitened once each and joined back."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seabound.llm.hot_keys import join_counted
from seabound.llm.storage import stored

# Whole-number components are cut to this size, so that their sums stay exact.
LARGEST = 2**31
# At most this many vectors, those that the most rows hold, are sent to the rows.
COMMON = 1000


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def covariance(vectors: DataFrame, column: str, total: int, sums: np.ndarray) -> np.ndarray:
    """The weighted covariance of a vector column, divisor ``total``, centred on ``sums / total``.

    ``weight`` says how often a row counts. Each task multiplies its centred rows and
    passes on one matrix, so what moves depends on the tasks and dimensions alone.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = np.zeros((len(sums), len(sums)))
        for batch in filter(len, batches):
            # Whole numbers are centred before they are rounded.
            centred = (_matrix(batch.column(column)) * total - sums) / total
            result += centred.T @ (centred * batch.column("weight").to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(list(result), pa.list_(pa.float64()))], ["i", "products"])

    rows = vectors.select(column, "weight").mapInArrow(products, "i int, products array<double>")
    added = rows.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("product"))
    result = np.zeros((len(sums), len(sums)))
    for i, j, product in added.collect():
        result[i, j] = product / total
    return result


def _sums(vectors: DataFrame, column: str, size: int) -> np.ndarray:
    """The weighted sum of each component."""
    added = vectors.select(F.posexplode(column).alias("i", "x"), "weight").groupBy("i").agg(F.sum(F.col("x") * F.col("weight")).alias("x")).collect()
    return np.array([x for _, x in sorted(added)]) if added else np.zeros(size)


@dataclass
class Whitener:
    """The fitted directions: what a vector loses, and how the rest is turned and scaled."""

    total: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float]

    def apply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _matrix(batch.column("x")) * self.total - self.sums if len(batch) else np.empty((0, len(self.sums)), int)
            if float(np.abs(away).max(initial=0)) ** 2 * max(1, len(self.sums)) < 2**63:
                deviation = (away**2).sum(axis=1)
            else:
                deviation = np.array([min(2**63 - 1, sum(int(a) ** 2 for a in row)) for row in away], np.int64)
            white = away / max(1, self.total) @ self.directions
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("copies"), batch.column("weight"), pa.array(deviation, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))],
                ["x", "copies", "weight", "deviation", "whitened"],
            )


def fit(vectors: DataFrame, size: int, components: int) -> Whitener:
    """Principal directions of the weighted vectors ``x``, strongest first, scaled to variance 1."""
    total = vectors.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    sums = _sums(vectors, "x", size)
    if not total or not size:
        return Whitener(total, sums, np.empty((size, 0)), [])
    variances, directions = np.linalg.eigh(covariance(vectors, "x", total, sums))
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = min(components, size)
    # What rounding leaves of a direction without variance is not scaled up.
    real = variances > max(variances[0], 0) * size * 1e-14
    scaled = directions * np.where(real, 1 / np.sqrt(np.where(real, variances, 1)), 0)
    share = np.where(real, variances, 0) / (variances[real].sum() or 1)
    return Whitener(total, sums, scaled[:, :kept], share[:kept].tolist())


def whiten(vectors: DataFrame, components: int = 16, scale: float = 64.0, shift: int = 1_000_000, count_copies: bool = False) -> DataFrame:
    """Project every vector on the principal directions of all, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. A component
    c counts as x = ``floor(scale * c) + shift``. The directions are fitted to the
    distinct x vectors, each once or, with ``count_copies``, as often as it occurs.
    Returns per row ``vec_id``, ``n`` (the weights' sum), ``deviation`` (the exact sum of
    (n * x - S) ** 2, where S are the components' sums; cut to 64 bits), ``whitened`` and
    ``explained`` (an element per component) and ``identity_error`` (the largest entry
    by which the whitened vectors' covariance misses the identity).

    Rows that are null, or hold a null or non-finite component, are left out; repeated
    rows and ids all stay. A shorter vector goes on with zeros up to the longest. x is cut to
    31 bits. A component without variance is 0, explains 0 and has no part in the error.
    """
    whole = "embedding IS NOT NULL AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))"
    usable = vectors.select("vec_id", "embedding").where(whole)
    size, rows = usable.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0)), F.count(F.lit(1))).first()
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("embedding")))
    cut = lambda c: F.greatest(F.least(F.floor(F.lit(scale) * c.cast("double")), F.lit(LARGEST)), F.lit(-LARGEST)) + F.lit(shift)
    numbered = usable.select("vec_id", F.transform(padded, cut).alias("x"))

    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    distinct = stored(numbered.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight), "distinct-vectors")
    model = fit(distinct, size, components)
    white = stored(distinct.mapInArrow(model.apply, "x array<long>, copies long, weight long, deviation long, whitened array<double>"), "whitened-vectors")

    error = 0.0
    if model.explained:
        gap = covariance(white, "whitened", model.total, _sums(white, "whitened", size)) - np.eye(len(model.explained))
        real = np.array(model.explained) > 0
        error = float(np.abs(gap[np.ix_(real, real)]).max(initial=0))

    joined = join_counted(numbered, white.select("x", "copies", "deviation", "whitened"), "x", rows, COMMON)
    return joined.select(
        "vec_id",
        F.lit(model.total).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, model.explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
