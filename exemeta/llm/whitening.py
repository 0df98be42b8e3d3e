"""Whitened embeddings: leading principal components scaled to unit variance.

Vectors are taken in steps of 1/256, as whole numbers, so that counts and sums are exact. The components are
those of the distinct vectors. Their covariance matrix is never formed: the Jacobi-Davidson solver asks for its products
with a few columns at a time, and Spark computes each from all vectors, centred first.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta.llm.common import ship, stored
from exemeta.llm.eigen import leading_eigenpairs

#: Steps per unit of a vector's entries.
STEPS = 256

#: Components with less than this share of the largest variance count as constant and are left out.
LEAST_VARIANCE = 1e-10

#: Vectors packed into one row of the table that products read.
PACKED = 8192


def _whole(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def _usable(vector: Column) -> Column:
    """True for a vector without null, non-finite or enormous entries."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < 2.0 ** 53)), F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _packed(batches, width: int):
    """Rows (n, sums, x): vectors packed as bytes of 64-bit numbers, with their exact sums as text."""
    for batch in batches:
        for i in range(0, len(batch), PACKED):
            x = _matrix(batch.column(0).slice(i, PACKED), width)
            small = np.abs(x).max(initial=0) < 2 ** 62 // PACKED
            sums = x.sum(0) if small else x.astype(object).sum(0)
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(x)], pa.int64()), "sums": [[str(s) for s in sums]],
                                              "x": pa.array([x.astype("<i8").tobytes()], pa.binary())})


def _products(batches, mean: np.ndarray, columns: np.ndarray):
    """Rows (dimension, values) per task: the centred vectors' products with ``columns``, and their squares last."""
    total = np.zeros((len(mean), columns.shape[1] + 1))
    for batch in batches:
        for x in batch.column(0):
            centred = np.frombuffer(x.as_buffer(), "<i8").reshape(-1, len(mean)) - mean
            total[:, :-1] += centred.T @ (centred @ columns)
            total[:, -1] += (centred ** 2).sum(0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean), dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))],
                                     ["dimension", "values"])


class Covariance:
    """Covariance of the distinct vectors in a table of packed rows, by its products; divisor n."""

    def __init__(self, packed: DataFrame, width: int):
        self.rows, self.width = packed.select("x"), width
        sums = packed.select(F.posexplode("sums").alias("dimension", "s")).groupBy("dimension").agg(
            F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).orderBy("dimension").collect()
        self.n = packed.agg(F.sum("n")).first()[0]
        self.sums = [int(r.s) for r in sums]
        self.mean = np.array([s / self.n for s in self.sums])
        self.trace = 0.0

    def product(self, columns: np.ndarray) -> np.ndarray:
        k = columns.shape[1]
        found = (self.rows.mapInArrow(partial(_products, mean=self.mean, columns=columns), "dimension int, values array<double>")
                 .groupBy("dimension").agg(*[F.sum(F.col("values")[i]) for i in range(k + 1)]).orderBy("dimension").collect())
        found = np.array([tuple(r)[1:] for r in found]) / self.n
        self.trace = found[:, -1].sum()
        return found[:, :-1]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Exact sums over the dimensions of ``(n * x - sums) ** 2``."""
    most = int(np.abs(x).max(initial=0))
    if max(most, *map(abs, sums)) * max(most, 1) * x.shape[1] < 2 ** 63:
        squares, cross, rest = (x * x).sum(1).tolist(), (x @ np.array(sums)).tolist(), sum(s * s for s in sums)
        return [n * n * a - 2 * n * b + rest for a, b in zip(squares, cross, strict=True)]
    return ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(1).tolist()


def _whitened(batches, n: int, sums: list[int], mean: np.ndarray, scaled: np.ndarray):
    """Rows (id, deviation, whitened) with all components of a vector in one array."""
    for batch in batches:
        for i in range(0, len(batch), PACKED):
            x = _matrix(batch.column(1).slice(i, PACKED), len(mean))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, PACKED), pa.array([str(d) for d in _deviations(x, n, sums)], pa.string()),
                 pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])


def whitened_embeddings(vectors: DataFrame, components: int = 4, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` per vector and component.

    Vectors that are null or empty, or hold null, non-finite or enormous (2^53 and more) entries, are dropped.
    ``deviation`` is a vector's exact squared distance from the mean, times n squared, or null beyond 38 digits.
    ``explained`` is the component's share of the variance, and ``identity_error`` how far the covariance of the whitened distinct
    vectors is from the identity. Repeated vectors count once in the fit and each get their rows. Vectors of
    another length have a fit of their own, and components without variance are left out, so a table
    of equal vectors gives no rows. Per dimension one row reaches the driver.
    """
    spark = vectors.sparkSession
    ship(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where(_usable(F.col("x")))
    rows = rows.select("id", _whole(F.col("x")).alias("x"))
    fits = []
    for width in sorted(r[0] for r in rows.select(F.size("x")).where(F.size("x") > 0).distinct().collect()):
        some = rows.where(F.size("x") == width)
        covariance = Covariance(stored(some.select("x").distinct().mapInArrow(
            partial(_packed, width=width), "n long, sums array<string>, x binary"), "distinct-vectors"), width)
        values, axes = leading_eigenpairs(covariance.product, width, components)
        real = values > LEAST_VARIANCE * max(values[0], 0)
        if not real.any():
            continue
        values, scaled = values[real], axes[:, real] / np.sqrt(values[real])
        error = np.abs(scaled.T @ covariance.product(scaled) - np.eye(len(values))).max()
        explained = F.array(*[F.lit(float(v / covariance.trace)) for v in values])
        found = some.mapInArrow(partial(_whitened, n=covariance.n, sums=covariance.sums, mean=covariance.mean, scaled=scaled),
                                f"id {dict(rows.dtypes)['id']}, deviation string, whitened array<double>")
        fits.append(found.select("id", F.col("deviation").try_cast("decimal(38,0)").alias("deviation"),
                                 F.posexplode("whitened").alias("at", "whitened"), explained.alias("explained")).select(
            "id", (F.col("at") + 1).alias("component"), F.lit(covariance.n).cast("long").alias("n"), "deviation",
            "whitened", F.col("explained")[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")))
    if not fits:
        return spark.createDataFrame([], f"id {dict(rows.dtypes)['id']}, component int, n long, deviation decimal(38,0), "
                                     "whitened double, explained double, identity_error double")
    return reduce(DataFrame.unionByName, fits)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    found = whitened_embeddings(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
                        "whitened", "explained", "identity_error")
